"""Streaming jobs over listing rows.

A stream cannot identify a file's last row, so footers are filtered out by their unparseable keys.
The latest row is selected with a max over structs, allowing partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import positive_or_null, nan_to_null
from gablemart.plans.warehouse.keys import ZIP_MONTH
from gablemart.storage.tables import KeyedTable
from gablemart.storage.workspace import resolve_output_folder
from gablemart.streaming.runner import (
    batch_label,
    upsert_stream,
    read_keyed_stream,
    run_batches,
)

# A drop of 20% or more. Integer factors keep rounding errors from excluding exactly 20%.
IS_PRICE_DROP = "coalesce(5 * price <= 4 * previous_price, false)"


def stream_latest_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each ZIP's listing metrics for its latest month; the state is one row per ZIP."""
    metrics = nan_to_null(
        "median_listing_price", "active_listing_count", "median_days_on_market"
    )
    latest = (
        read_keyed_stream(spark, data_dir, "listing_months")
        .groupBy("zip")
        .agg(
            F.max(F.struct("month_start", "landed_at", "line_no", *metrics)).alias(
                "row"
            )
        )
        .selectExpr(
            "zip",
            "row.month_start",
            "row.line_no",
            "row.* EXCEPT (month_start, line_no)",
        )
    )
    return upsert_stream(
        latest, ["zip"], resolve_output_folder(spark, out_dir), "latest_listings"
    )


def _with_previous_month_price(listings: DataFrame) -> DataFrame:
    """Return the latest reported ``price`` per ZIP and month, along with the previous month's.

    Each row is exploded into its own month and the next, so a restatement updates both affected
    comparisons and only one stateful aggregation is needed.
    """
    price_record = F.struct(
        "landed_at", "line_no", positive_or_null("median_listing_price").alias("price")
    )
    return (
        listings.select("zip", "month_start", price_record.alias("statement"))
        .withColumn("age", F.expr("explode(array(0, 1))"))
        .groupBy("zip", F.expr("add_months(month_start, age) AS month_start"))
        .agg(
            F.expr("max(IF(age = 0, statement, NULL)).price AS price"),
            F.expr("max(IF(age = 1, statement, NULL)).price AS previous_price"),
        )
    )


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on monthly listing price drops of 20% or more; restatements update or retract alerts."""
    out_dir = resolve_output_folder(spark, out_dir)
    alerts = KeyedTable(spark, f"{out_dir}/price_drop_alerts", ZIP_MONTH)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if alerts.exists():
            active_alerts = alerts.read().selectExpr(*ZIP_MONTH, "true AS was_raised")
            batch_df = batch_df.join(active_alerts, ZIP_MONTH, "left").filter(
                f"{IS_PRICE_DROP} OR was_raised"
            )
        else:
            batch_df = batch_df.filter(IS_PRICE_DROP)
        changes = batch_df.selectExpr(
            *ZIP_MONTH,
            "price",
            "previous_price",
            "price / previous_price AS price_ratio",
            f"NOT {IS_PRICE_DROP} AS {alerts.REMOVED}",
        )
        alerts.upsert(changes, batch_label(batch_id))

    prices = _with_previous_month_price(
        read_keyed_stream(spark, data_dir, "listing_months")
    )
    run_batches(prices, upsert_alerts, out_dir, "price_drop_alerts")
    return alerts.read()
