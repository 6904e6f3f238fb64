"""Listing gaps and seasonality. Rows are deduplicated by ZIP and month before any window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import month_start, month_index
from gablemart.operators.ordering import first_per_key
from gablemart.plans.warehouse.inputs import kept_listings
from gablemart.plans.warehouse.keys import ZIP_MONTH
from gablemart.storage.workspace import materialize


def listing_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ZIP's ranges of consecutive missing months, which understate its yearly sums.

    A gap is open if the ZIP has not reported since; it then ends with the feed's latest month.
    """
    gap_boundaries = materialize(
        kept_listings(spark, data_dir)
        .select("zip", month_index("month_start").alias("reported"))
        .distinct()
        .selectExpr(
            "*", "lead(reported) OVER (PARTITION BY zip ORDER BY reported) AS resumed"
        )
        .filter("resumed IS NULL OR resumed > reported + 1")
    )
    latest_month = gap_boundaries.agg(F.max("reported")).scalar()
    return (
        gap_boundaries.withColumn(
            "last_missing", F.coalesce(F.expr("resumed - 1"), latest_month)
        )
        .filter("last_missing > reported")
        .select(
            "zip",
            month_start(F.expr("reported + 1")).alias("gap_start"),
            month_start("last_missing").alias("gap_end"),
            F.expr("last_missing - reported AS month_count"),
            F.expr("resumed IS NULL AS is_open"),
        )
    )


def listing_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ZIP's seasonality of new listings as twelve monthly factors that sum to 12.

    Uses only the latest revision of each month, and only years with a count for all twelve months.
    """
    listings = kept_listings(spark, data_dir)
    latest = first_per_key(
        listings, ZIP_MONTH, [F.desc("landed_at"), F.desc("line_no")]
    )
    monthly_counts_sql = ", ".join(
        f"max(IF(month_no = {month}, listed, NULL))" for month in range(1, 13)
    )
    return (
        latest.filter("new_listing_count >= 0 AND NOT isnan(new_listing_count)")
        .selectExpr(
            "*", "month(month_start) AS month_no", "new_listing_count AS listed"
        )
        .repartition("zip")
        .groupBy("zip", F.year("month_start"))
        .agg(
            F.expr("count(*) AS months"),
            F.expr("avg(listed) AS usual"),
            F.expr(f"array({monthly_counts_sql}) AS counts"),
        )
        .filter("months = 12 AND usual > 0")
        .selectExpr("zip", "usual", "posexplode(counts) AS (place, listed)")
        .groupBy("zip", F.expr("place + 1 AS month_no"))
        .agg(
            F.expr("avg(listed / usual) AS seasonal_factor"),
            F.expr("int(count(*)) AS year_count"),
        )
    )
