"""Detect distribution drift in a feed, which can occur even if the table passes the quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import nan_to_null
from gablemart.operators.quantiles import compute_ks_distances
from gablemart.plans.warehouse.inputs import kept_listings
from gablemart.sources.tables import LISTING_COLUMNS
from gablemart.storage.workspace import materialize

_KEYS = ["month_start", "measure"]


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing measure's drift from the same month of the previous year.

    ``ks_distance`` is the Kolmogorov-Smirnov distance: 0 for identical distributions, 1 if they do
    not overlap (e.g. after a unit change), and null if either month has no values. A month is
    reported only if both it and its baseline have rows. The measures are scanned once.
    """
    unpivoted_df = kept_listings(spark, data_dir).unpivot(
        "month_start", list(LISTING_COLUMNS), "measure", "value"
    )
    frequencies_df = materialize(
        unpivoted_df.groupBy(*_KEYS, *nan_to_null("value")).count()
    ).selectExpr(
        "measure",
        "value",
        """stack(2, month_start, count, 0L, add_months(month_start, 12), 0L, count)
           AS (month_start, in_month, in_base)""",
    )
    counts_df = frequencies_df.groupBy(*_KEYS).agg(
        F.expr("sum(in_month) AS month_rows"),
        F.expr("sum(in_base) AS base_rows"),
        F.expr("sum(IF(value IS NULL, 0, in_month)) AS value_count"),
        F.expr("sum(IF(value IS NULL, 0, in_base)) AS base_count"),
    )
    non_null_df = frequencies_df.filter("value IS NOT NULL")
    return (
        counts_df.filter("month_rows > 0 AND base_rows > 0")
        .join(
            compute_ks_distances(non_null_df, _KEYS, "value", "in_month", "in_base"),
            _KEYS,
            "left",
        )
        .withColumn("filled_share", F.expr("value_count / month_rows"))
        .select(*_KEYS, "value_count", "base_count", "filled_share", "ks_distance")
    )
