"""Sales feed analysis beyond yearly averages. Duplicate and revised rows are included."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import (
    is_positive,
    is_present,
    positive_or_null,
    nan_to_null,
)
from gablemart.operators.quantiles import (
    compute_weighted_quantiles,
    with_median_and_mad,
)
from gablemart.operators.screening import with_valid_keys
from gablemart.operators.temporal import asof_join, period_join
from gablemart.plans.warehouse.inputs import kept_listings, kept_sales
from gablemart.plans.warehouse.keys import REGION_ZIP, ZIP_MONTH, ZIP_YEAR
from gablemart.sources.tables import read_input

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Scale factor and standard threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_TO_SCORE = 0.6745
OUTLIER_SCORE = 3.5
MIN_GROUP_PRICES = 8


def _read_sales_with_zip(spark: SparkSession, data_dir: str, *filled: str) -> DataFrame:
    sales_df = read_input(spark, data_dir, "sale_periods")
    return with_valid_keys(
        sales_df.filter(" AND ".join(f"{c} IS NOT NULL" for c in filled)), REGION_ZIP
    )


def sales_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by ZIP, year and property type, with prices weighted by homes sold.

    Only rows with homes sold are included. Property types are trimmed and lowercased to merge
    spelling variants, and a missing type becomes ``unknown``.
    """
    lowercase_sql = (
        f"translate(trim(property_type), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    normalized_type = F.expr(
        f"coalesce(nullif({lowercase_sql}, ''), 'unknown') AS property_type"
    )
    raw_type_totals_df = (
        kept_sales(spark, data_dir)
        .filter(is_positive("homes_sold"))
        .withColumn("price", positive_or_null("median_sale_price"))
        .groupBy("zip", F.expr("year(period_end) AS year"), "property_type")
        .agg(
            F.expr("sum(homes_sold) AS homes"),
            F.expr("sum(IF(price IS NULL, NULL, homes_sold)) AS priced_homes"),
            F.expr("sum(price * homes_sold) AS turnover"),
        )
    )
    # Repartition so the aggregation by normalized type and the share window use one shuffle.
    return (
        raw_type_totals_df.repartition(*ZIP_YEAR)
        .groupBy(*ZIP_YEAR, normalized_type)
        .agg(
            F.expr("sum(homes) AS homes_sold"),
            F.expr("sum(turnover) / sum(priced_homes) AS sale_price"),
        )
        .selectExpr(
            "* EXCEPT (sale_price)",
            "homes_sold / sum(homes_sold) OVER (PARTITION BY zip, year) AS sold_share",
            "sale_price",
        )
    )


def weighted_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per state and year, weighting each row by homes sold.

    A quartile is the lowest price whose cumulative share of homes sold reaches the target
    fraction. No interpolation is applied.
    """
    prices_df = (
        read_input(spark, data_dir, "sale_periods")
        .filter("state_code IS NOT NULL AND period_end IS NOT NULL")
        .filter(is_positive("median_sale_price") & is_positive("homes_sold"))
        .withColumn("year", F.year("period_end"))
    )
    keys = ["state_code", "year"]
    return compute_weighted_quantiles(
        prices_df, keys, "median_sale_price", "homes_sold", QUARTILES
    )


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each ZIP, property type and year.

    Distance from the median is measured in median absolute deviations (MAD), which are robust to
    outliers. Groups that are too small or have a zero MAD are excluded.
    """
    keys = ["zip", "property_type", "year"]
    prices_df = (
        _read_sales_with_zip(spark, data_dir, "property_type", "period_end")
        .filter(is_present("median_sale_price"))
        .withColumn("year", F.year("period_end"))
        .select("line_no", *keys, "median_sale_price")
    )
    score_sql = (
        f"try_divide({MAD_TO_SCORE}D * (median_sale_price - group_median), group_mad)"
    )
    return (
        with_median_and_mad(prices_df, keys, "median_sale_price")
        .withColumn("robust_score", F.expr(score_sql))
        .filter(
            f"group_rows >= {MIN_GROUP_PRICES} AND abs(robust_score) > {OUTLIER_SCORE}D"
        )
        .select(*prices_df.columns, "group_median", "group_mad", "robust_score")
    )


def sales_asof_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sales release to the latest listing month available for its ZIP.

    Listings that landed after the release are never used, and a late-arriving restatement of an
    older month does not override a newer month.
    """
    releases_df = _read_sales_with_zip(spark, data_dir, "last_updated").select(
        "line_no", "zip", "last_updated"
    )
    listings_df = kept_listings(spark, data_dir).select(
        "zip",
        "landed_at",
        F.expr("month_start AS listing_month"),
        F.expr("landed_at AS listing_landed_at"),
        F.expr("line_no AS listing_line_no"),
        *nan_to_null("median_listing_price"),
    )
    return asof_join(
        releases_df, listings_df, ["zip"], "last_updated", "landed_at", "line_no"
    ).select(
        *releases_df.columns, "listing_line_no", "listing_month", "median_listing_price"
    )


def sale_period_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sales period's price with the mean listing price of the months it covers.

    A month is covered if its first day falls in the period. Only positive listing prices are used.
    Listings are pre-aggregated by ZIP and month so duplicate rows do not cause join fan-out.
    """
    periods_df = _read_sales_with_zip(
        spark, data_dir, "period_begin", "period_end"
    ).select(
        "line_no",
        "zip",
        "period_begin",
        "period_end",
        *nan_to_null("median_sale_price"),
    )
    monthly_listings_df = (
        kept_listings(spark, data_dir)
        .filter(is_positive("median_listing_price"))
        .groupBy(*ZIP_MONTH)
        .agg(F.expr("count(*) AS prices"), F.expr("sum(median_listing_price) AS asked"))
    )
    return (
        period_join(
            periods_df,
            monthly_listings_df,
            ["zip"],
            "period_begin",
            "period_end",
            "month_start",
        )
        .groupBy("line_no", "zip", "period_end")
        .agg(
            F.expr("coalesce(sum(prices), 0) AS listing_rows"),
            F.expr("sum(asked) / sum(prices) AS list_price"),
            F.expr(
                "max(median_sale_price) / (sum(asked) / sum(prices)) AS sale_to_list"
            ),
        )
    )
