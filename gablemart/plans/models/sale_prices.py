"""Sale price models: a mix-adjusted price index and predictions from other price sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import month_start, month_index
from gablemart.functions.values import is_positive
from gablemart.operators.fixed_effects import estimate_period_effects
from gablemart.plans.markets.prices import source_prices
from gablemart.plans.warehouse.store import read_fact
from gablemart.sources.tables import read_input
from gablemart.storage.workspace import materialize

PREDICTORS = ("appraisal", "listing", "index")

# Lower bound on the interquartile range of a source's log error, which caps its weight.
MIN_SPREAD = 0.01

# Shrink each ZIP's effect toward zero with a prior worth this many years of observations.
PRIOR_YEARS = 0.5


def two_way_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly sale price index per state, adjusted for area and property type mix.

    Log prices are fitted by least squares with fixed effects for series (market area and property
    type) and month. The index starts at 100, and is null for months not connected to the first
    month by shared series, either directly or through other months.
    """
    series_keys = ["table_id", "property_type"]
    prices_df = (
        read_input(spark, data_dir, "sale_periods")
        .dropna(subset=["state_code", *series_keys, "period_end"])
        .filter(is_positive("median_sale_price"))
        .withColumns(
            {"month_no": month_index("period_end"), "level": F.ln("median_sale_price")}
        )
    )
    return estimate_period_effects(
        prices_df, "state_code", series_keys, "month_no", "level"
    ).select(
        "state_code",
        month_start("month_no").alias("month_start"),
        "row_count",
        F.expr("100 * exp(effect) AS price_index"),
    )


def _blended_log_price_sql(train_df: DataFrame) -> str:
    """Build SQL for the log sale price as a bias-corrected, precision-weighted mean of sources."""
    quartiles = train_df.selectExpr(
        *[
            f"approx_percentile(ln(sale / {s}), array(0.25, 0.5, 0.75))"
            for s in PREDICTORS
        ]
    ).first()
    terms, weights = [], []
    for source, source_quartiles in zip(PREDICTORS, quartiles):
        q1, bias, q3 = source_quartiles or (-1.0, 0.0, 1.0)
        weight = max(q3 - q1, MIN_SPREAD) ** -2
        terms.append(f"coalesce({weight}D * (ln({source}) + {bias}D), 0D)")
        weights.append(f"IF({source} IS NULL, 0D, {weight}D)")
    return f"({' + '.join(terms)}) / ({' + '.join(weights)})"


def predict_sale_prices(fact_df: DataFrame, first_year: int) -> DataFrame:
    """Predict sale prices from ``first_year`` onward, training only on earlier years.

    Each prediction blends the other sources' prices and adds the ZIP's historical residual. The
    fit uses medians, so it is robust to order-of-magnitude data entry errors.
    """
    count_sql = " + ".join(f"int({source} IS NOT NULL)" for source in PREDICTORS)
    sum_sql = " + ".join(f"coalesce({source}, 0D)" for source in PREDICTORS)
    prices_df = materialize(
        source_prices(fact_df)
        .withColumn("baseline_price", F.expr(f"try_divide({sum_sql}, {count_sql})"))
        .filter("baseline_price IS NOT NULL")
    )
    train_df = prices_df.filter(f"year < {first_year} AND sale IS NOT NULL")
    scoring_df = prices_df.filter(f"year >= {first_year}")
    prediction_sql = "baseline_price"
    if not train_df.isEmpty():
        blend_sql = _blended_log_price_sql(train_df)
        effect_sql = f"median(ln(sale) - {blend_sql}) * count(*) / (count(*) + {PRIOR_YEARS}D) AS effect"
        scoring_df = scoring_df.join(
            train_df.groupBy("zip").agg(F.expr(effect_sql)), "zip", "left"
        )
        prediction_sql = f"exp({blend_sql} + coalesce(effect, 0D))"
    return scoring_df.selectExpr(
        "zip",
        "year",
        "sale AS sale_price",
        "baseline_price",
        f"{prediction_sql} AS predicted_price",
    )


def sale_price_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_year: int = 2021,
) -> DataFrame:
    """Estimate sale prices from appraisals, listings and the index, even where no sale is known."""
    return predict_sale_prices(read_fact(spark, data_dir, warehouse_dir), first_year)
