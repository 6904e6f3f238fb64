"""Streaming jobs for sales releases."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.operators.joins import lookup_join
from gablemart.plans.warehouse.keys import ZIP_YEAR
from gablemart.plans.warehouse.yearly import aggregate_yearly_sales
from gablemart.sources.tables import stream_input
from gablemart.storage.workspace import materialize, resolve_output_folder
from gablemart.streaming.runner import (
    MonthlyLog,
    batch_label,
    upsert_stream,
    run_batches,
)

LATE_AFTER_DAYS = 45


def stream_sales_zip_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate yearly sales per ZIP, keeping one state row per ZIP and year."""
    sales = stream_input(spark, data_dir, "sale_periods")
    agg_df = aggregate_yearly_sales(sales, F.expr("count(*) AS row_count"))
    return upsert_stream(
        agg_df, ZIP_YEAR, resolve_output_folder(spark, out_dir), "sales_zip_year"
    )


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the sales feed's volume, lateness and missing prices per release day and state.

    Delay is measured from period end to release, and rows delayed more than 45 days are late.
    Out-of-order rows are still counted under their own release day.
    """
    keys = ["release_day", "state_code"]
    report = (
        stream_input(spark, data_dir, "sale_periods")
        .filter("last_updated IS NOT NULL")
        .withColumn("release_day", F.expr("date(last_updated)"))
        .withColumn("delay", F.datediff("release_day", "period_end"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                "count_if(nanvl(median_sale_price, NULL) IS NULL) AS missing_price_rows"
            ),
            F.expr(f"count_if(delay > {LATE_AFTER_DAYS}) AS late_rows"),
            F.expr("max(delay) AS max_delay_days"),
        )
    )
    return upsert_stream(
        report, keys, resolve_output_folder(spark, out_dir), "sales_feed_report"
    )


def _exclude_stored_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``stored_df``, shuffling only stored rows from the same releases."""
    release_expr = "xxhash64(last_updated) AS release"
    releases_df = df.selectExpr(release_expr).distinct()
    prior_df = lookup_join(
        stored_df.selectExpr("*", release_expr), releases_df, ["release"], "semi"
    )
    condition = reduce(
        Column.__and__, (df[name].eqNullSafe(prior_df[name]) for name in df.columns)
    )
    return df.join(prior_df, condition, "anti")


def stream_dedup_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the sales stream, regardless of how often or how late a row is redelivered.

    The output table doubles as the deduplication state. A streaming ``dropDuplicates`` would
    keep a second copy of the whole feed as state and shuffle all duplicates of a row to one task.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sales = stream_input(spark, data_dir, "sale_periods").drop("line_no")
    table = MonthlyLog(sales, f"{out_dir}/distinct_sales", "last_updated")

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.distinct()
        label = batch_label(batch_id)
        if batch_id:
            deduped_df = materialize(deduped_df)
            deduped_df = _exclude_stored_rows(
                deduped_df, table.around(deduped_df, label)
            )
        table.add(deduped_df, label)

    run_batches(
        sales.replace(float("nan"), None), append_new_rows, out_dir, "distinct_sales"
    )
    return table.read()
