"""Stage feeds that arrive as one very large full-history file into tables partitioned by year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.operators.joins import union_all
from gablemart.plans.warehouse.keys import SOURCE_KEYS
from gablemart.session import run_concurrently
from gablemart.sources.scans import scan_feed
from gablemart.storage.tables import Table
from gablemart.storage.workspace import resolve_output_folder, scratch_scope

# The price column that is summed as a control total for each feed.
CONTROL_PRICES = {
    "sale_periods": "median_sale_price",
    "listing_months": "median_listing_price",
}


def _stage_feed(
    spark: SparkSession, data_dir: str, out_dir: str, feed: str
) -> DataFrame:
    zip_code, month = (key.parse(key.source) for key in SOURCE_KEYS[feed])
    with scratch_scope(spark):
        records = scan_feed(spark, feed, data_dir, out_dir)
        keyed_records = records.withColumns({"zip": zip_code, "year": F.year(month)})
        return Table(spark, f"{out_dir}/{feed}_by_year").write(
            keyed_records, folder_by=["year"]
        )


def _compute_control_totals(feed: str, staged: DataFrame) -> DataFrame:
    price_col = CONTROL_PRICES[feed]
    return staged.groupBy(F.lit(feed).alias("feed"), "year").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(row_no) AS first_row_no"),
        F.expr("max(row_no) AS last_row_no"),
        F.expr("count(DISTINCT zip) AS zip_count"),
        F.expr(
            f"sum(IF(abs({price_col}) < double('inf'), {price_col}, NULL)) AS price_total"
        ),
    )


def stage_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales and listings downloads as Parquet partitioned by year; return control totals.

    Each run overwrites ``<feed>_by_year``. Records with an unparseable ZIP or period are kept with
    a null ``zip`` or ``year``. Unusable files yield no records and are listed in ``rejected_files``.
    Each file is decompressed once, then parsed and written in parallel without a shuffle.
    """
    stage = partial(_stage_feed, spark, data_dir, resolve_output_folder(spark, out_dir))
    staged = run_concurrently(spark, *[partial(stage, feed) for feed in CONTROL_PRICES])
    return union_all(map(_compute_control_totals, CONTROL_PRICES, staged))
