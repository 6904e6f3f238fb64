"""Compare the fact table's four price sources with each other and over time.

Each report is a function of the fact table. Its job reads that table from ``warehouse_dir``, or
builds it from the input tables if no warehouse is given. Only positive prices are used.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablemart.functions.values import positive_or_null
from gablemart.operators.joins import lookup_join, cross_join_periods
from gablemart.operators.quantiles import compute_medians
from gablemart.plans.warehouse.dimension import get_first_place_per_zip
from gablemart.plans.warehouse.fact import PRICE_COLUMNS
from gablemart.plans.warehouse.keys import ZIP_YEAR
from gablemart.plans.warehouse.store import read_fact
from gablemart.sources.tables import read_input
from gablemart.storage.workspace import materialize

# Price sources in priority order, most trusted first.
SOURCE_PREFERENCE = ("index", "sale", "appraisal", "listing")

# For each source, a fact column that is non-null whenever the source covers the ZIP and year.
COVERAGE_COLUMNS = {
    "has_appraisals": "value_count_uad",
    "has_sales": "homes_sold_redfin",
    "has_listings": "active_list_count_realtor",
    "has_index": "zhvi_usd_dominated_zillow",
}


def source_prices(fact_df: DataFrame) -> DataFrame:
    """Select the prices per ZIP and year, with one column named after each source."""
    price_cols = [
        positive_or_null(column).alias(source)
        for source, column in PRICE_COLUMNS.items()
    ]
    return fact_df.select(*ZIP_YEAR, *price_cols)


def compute_source_coverage(fact_df: DataFrame) -> DataFrame:
    """Compute the yearly count and share of ZIPs for each exact combination of sources."""
    flags = [
        F.expr(f"{name} IS NOT NULL AS {flag}")
        for flag, name in COVERAGE_COLUMNS.items()
    ]
    return (
        fact_df.groupBy("year", *flags)
        .agg(F.expr("count(*) AS zip_count"))
        .withColumn(
            "zip_share", F.expr("zip_count / sum(zip_count) OVER (PARTITION BY year)")
        )
    )


def compute_price_growth(fact_df: DataFrame) -> DataFrame:
    """Compute growth per ZIP, year and source: year over year, and annualized from the first year."""
    stack_args = ", ".join(f"'{source}', {source}" for source in PRICE_COLUMNS)
    window = Window.partitionBy("zip", "price_source").orderBy("year")
    year_price = F.struct("year", "price")
    return (
        source_prices(fact_df)
        .selectExpr(
            *ZIP_YEAR,
            f"stack({len(PRICE_COLUMNS)}, {stack_args}) AS (price_source, price)",
        )
        .filter("price IS NOT NULL")
        .withColumns(
            {
                "prior": F.lag(year_price).over(window),
                "base": F.first(year_price).over(window),
            }
        )
        .selectExpr(
            *ZIP_YEAR,
            "price_source",
            "price",
            "IF(prior.year + 1 = year, price / prior.price, NULL) AS ratio_1y",
            "base.year AS base_year",
            "power(price / base.price, try_divide(1, year - base.year)) AS annual_ratio",
        )
    )


def compute_price_agreement(fact_df: DataFrame) -> DataFrame:
    """Compute the exact median ratio and log price correlation per year and source pair."""
    keys = ["year", "source_a", "source_b"]
    pairs = [
        f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(PRICE_COLUMNS), 2)
    ]
    stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (source_a, source_b, a, b)"
    pairs_df = (
        materialize(source_prices(fact_df).drop("zip"))
        .selectExpr("year", stack_sql)
        .dropna()
    )
    correlation_sql = """CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b)
                          THEN try_divide(covar_pop(ln(a), ln(b)),
                                          stddev_pop(ln(a)) * stddev_pop(ln(b))) END"""
    summary_df = pairs_df.groupBy(*keys).agg(
        F.expr("count(*) AS zip_count"), F.expr(f"{correlation_sql} AS log_correlation")
    )
    ratios_df = compute_medians(
        pairs_df.selectExpr(*keys, "a / b AS ratio"), keys, "ratio", "median_ratio"
    )
    return summary_df.join(ratios_df, keys).select(
        *keys, "zip_count", "median_ratio", "log_correlation"
    )


def impute_prices(fact_df: DataFrame, places: DataFrame) -> DataFrame:
    """Return a price for every year and every ZIP in ``places``, which must be unique by ZIP.

    Missing prices are imputed with the exact city median, falling back to the state median.
    """
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in SOURCE_PREFERENCE
    )
    observed_df = materialize(
        source_prices(fact_df).selectExpr(
            *ZIP_YEAR,
            f"coalesce({', '.join(SOURCE_PREFERENCE)}) AS price",
            f"CASE {when_clauses} END AS basis",
        )
    )
    zip_years_df = cross_join_periods(
        places.select("zip", "state", "city"), observed_df, "year"
    )
    grid_df = materialize(zip_years_df.join(observed_df, ZIP_YEAR, "left"))
    priced_df = grid_df.filter("price IS NOT NULL")

    area_keys = ["year", "state", "is_town", "city"]
    area_prices_df = priced_df.selectExpr(
        "year", "state", "price", "stack(2, true, city, false, '') AS (is_town, city)"
    )
    medians_df = materialize(
        compute_medians(area_prices_df.dropna(), area_keys, "price", "median")
    )
    city_medians_df = medians_df.filter("is_town").selectExpr(
        "year", "state", "city", "median AS of_town"
    )
    state_medians_df = medians_df.filter("NOT is_town").selectExpr(
        "year", "state", "median AS of_state"
    )
    unpriced_df = grid_df.filter("price IS NULL").join(
        city_medians_df, ["year", "state", "city"], "left"
    )
    imputed_df = lookup_join(
        unpriced_df, state_medians_df, ["year", "state"], "left"
    ).selectExpr(
        *ZIP_YEAR,
        "coalesce(of_town, of_state) AS price",
        """CASE WHEN of_town IS NOT NULL THEN 'city' WHEN of_state IS NOT NULL THEN 'state'
                ELSE 'none' END AS basis""",
    )
    return priced_df.select(imputed_df.columns).unionByName(imputed_df)


def source_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the ZIPs covered by each combination of the four price sources per year."""
    return compute_source_coverage(read_fact(spark, data_dir, warehouse_dir))


def zip_price_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report year-over-year and long-run price growth per ZIP and source."""
    return compute_price_growth(read_fact(spark, data_dir, warehouse_dir))


def source_price_agreement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how closely appraisal, index, listing and sale prices agree in each year."""
    return compute_price_agreement(read_fact(spark, data_dir, warehouse_dir))


def best_price_estimate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each postal ZIP's yearly price from its best source, or the city or state median."""
    places_df = get_first_place_per_zip(read_input(spark, data_dir, "postal_places"))
    return impute_prices(read_fact(spark, data_dir, warehouse_dir), places_df)
