"""Streaming jobs that join a stream to the static crosswalks or to another stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gablemart.functions.values import is_present
from gablemart.operators.joins import union_all
from gablemart.operators.temporal import band_join
from gablemart.plans.crosswalks.first_listed import read_crosswalks, tract_routes
from gablemart.plans.warehouse.keys import ZIP_MONTH
from gablemart.session import run_concurrently
from gablemart.sources.tables import stream_input
from gablemart.storage.tables import AppendTable
from gablemart.storage.workspace import materialize, resolve_output_folder
from gablemart.streaming.runner import (
    MonthlyLog,
    batch_label,
    read_keyed_stream,
    run_batches,
)

MATCH_WINDOW = timedelta(days=31)


def stream_appraisal_remap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map streaming appraisal values to ZIP codes, writing unmatched rows to ``rejected/``."""
    out_dir = resolve_output_folder(spark, out_dir)
    crosswalk_df = materialize(tract_routes(*read_crosswalks(spark, data_dir)))
    output = AppendTable(spark, f"{out_dir}/zip_appraisals")
    rejects = AppendTable(spark, f"{out_dir}/rejected/appraisals")

    def remap_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = batch_df.join(crosswalk_df, "tract", "left")
        matched_df = joined_df.filter("zip IS NOT NULL").selectExpr(
            "tract AS tract_20",
            "tract_10",
            "zip",
            "seriesid",
            "purpose",
            "year",
            "value",
        )
        unmatched_df = joined_df.filter("zip IS NULL").selectExpr(
            *batch_df.columns,
            "IF(tract_10 IS NULL, 'no_2010_tract', 'no_zip') AS reason",
        )
        label = batch_label(batch_id)
        run_concurrently(
            spark,
            lambda: output.append(matched_df, label),
            lambda: rejects.append(unmatched_df, label),
        )

    appraisals_df = stream_input(spark, data_dir, "appraisals").filter(
        is_present("value")
    )
    run_batches(appraisals_df, remap_batch, out_dir, "zip_appraisals")
    return output.read()


def _to_price_events(
    df: DataFrame, feed: str, time_col: str, price_col: str
) -> DataFrame:
    return df.filter(f"{time_col} IS NOT NULL").selectExpr(
        f"'{feed}' AS feed",
        "line_no",
        *ZIP_MONTH,
        f"{time_col} AS at",
        f"nanvl({price_col}, NULL) AS price",
    )


def _pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Band join the sale events in ``left_df`` to the listing events in ``right_df``."""
    sales, listings = (
        df.filter(f"feed = '{feed}'").selectExpr(
            *ZIP_MONTH,
            f"line_no AS {feed}_line_no",
            f"at AS {feed}_at",
            f"price AS median_{feed}_price",
        )
        for df, feed in ((left_df, "sale"), (right_df, "listing"))
    )
    return band_join(
        sales, listings, ZIP_MONTH, "sale_at", "listing_at", MATCH_WINDOW
    ).select(
        "sale_line_no",
        "listing_line_no",
        *ZIP_MONTH,
        "median_sale_price",
        "median_listing_price",
    )


def stream_sales_listing_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join sales releases to listings of the same ZIP and month published within 31 days.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict state.
    Instead, events are logged to a narrow Parquet table and each micro-batch is joined only to the
    partitions within its match window. This is a batch join, so Spark can split skewed keys.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sales = read_keyed_stream(spark, data_dir, "sale_periods")
    listings = read_keyed_stream(spark, data_dir, "listing_months")
    events_df = _to_price_events(
        sales, "sale", "last_updated", "median_sale_price"
    ).unionByName(
        _to_price_events(listings, "listing", "landed_at", "median_listing_price")
    )
    event_log = MonthlyLog(events_df, f"{out_dir}/sales_listing_arrivals", "at")
    matches = AppendTable(spark, f"{out_dir}/sales_listing_matches")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        event_log.add(batch_df, label)
        new_df = event_log.read_load(label)
        pairs_df = _pairs(new_df, new_df)
        if batch_id:
            history_df = event_log.around(new_df, label, MATCH_WINDOW)
            pairs_df = union_all(
                [pairs_df, _pairs(new_df, history_df), _pairs(history_df, new_df)]
            )
        matches.append(pairs_df, label)

    run_batches(events_df, match_batch, out_dir, "sales_listing_matches")
    return matches.read()
