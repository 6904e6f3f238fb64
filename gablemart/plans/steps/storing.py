"""Steps that read, write and validate whole tables."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gablemart.plans.crosswalks.first_listed import read_crosswalks, tract_routes
from gablemart.plans.quality.audits import NATURAL_KEYS
from gablemart.plans.quality.gate import check_tables, count_rows
from gablemart.plans.warehouse.jobs import value_index_zip_year
from gablemart.session import run_concurrently, create_report_df
from gablemart.sources.tables import read_as_stored
from gablemart.storage.tables import SnapshotTable, Table
from gablemart.storage.workspace import resolve_output_folder


def stored_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all appraisal Parquet files as one table with a merged schema."""
    return read_as_stored(spark, data_dir, "appraisals")


def value_index_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the yearly value index with the current timestamp and read it back."""
    history_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/value_index_history"
    )
    history_table.write(
        value_index_zip_year(spark, data_dir), datetime.now(timezone.utc)
    )
    return history_table.read_latest()


def stored_tract_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Return the stored 2020 tract-to-ZIP mapping, writing it if missing, incomplete or forced."""
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/tract_routes")
    table.write_if_absent(
        lambda: tract_routes(*read_crosswalks(spark, data_dir)), force
    )
    return table.read()


def _source_paths(data_dir: str) -> list[str]:
    return [f"{data_dir}/{table}.parquet" for table in NATURAL_KEYS]


def readable_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all files are readable for each of the seven sources."""
    checks = check_tables(spark, _source_paths(data_dir))
    rows = [(table, not check.read_error) for table, check in zip(NATURAL_KEYS, checks)]
    return create_report_df(spark, rows, "table_name string, is_readable boolean")


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each of the seven sources and whether it is non-empty."""
    counts = run_concurrently(
        spark, *[partial(count_rows, spark, p) for p in _source_paths(data_dir)]
    )
    rows = list(zip(NATURAL_KEYS, counts))
    report = create_report_df(spark, rows, "table_name string, row_count bigint")
    return report.selectExpr("*", "row_count > 0 AS has_rows")
