"""Data quality reports for inspecting raw downloads before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.cells import double_cell, integer_cell, is_null_marker
from gablemart.sources.decoding import IS_OK, read_validated_chunks, explode_records
from gablemart.sources.downloads import read_downloads
from gablemart.sources.feeds import FEEDS

TEXT_FEED_NAMES = [
    name for name, feed in FEEDS.items() if feed.layout.container != "workbook"
]
TEXT_FEED_NAMES_WITH_HEADER = [
    name for name in TEXT_FEED_NAMES if not FEEDS[name].layout.fixed_header
]

# Ordered from narrowest to widest. A column is inferred as the widest type among its cells.
CELL_TYPES = ("bigint", "double", "string")


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download is complete, can be decoded and has its required columns."""
    file_status_df = read_validated_chunks(
        read_downloads(spark, data_dir), with_records=False
    )
    return file_status_df.select(
        "file_id", "feed", "file_name", "status", "missing_columns"
    )


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null markers that ingestion converts to nulls, per feed and column.

    Covers the required columns of all valid text files, including footer rows.
    """
    downloads = read_downloads(spark, data_dir, *TEXT_FEED_NAMES)
    positions_sql = """transform(needed, name -> named_struct(
                    'column_name', name, 'place', int(array_position(names, name)) - 1))"""
    valid_df = (
        read_validated_chunks(downloads)
        .filter(IS_OK)
        .withColumn("places", F.expr(positions_sql))
    )
    return (
        explode_records(valid_df)
        .filter("row_no > 0")
        .selectExpr("feed", "file_id", "cells", "inline(places)")
        .withColumn("mark", F.expr("get(cells, place)"))
        .filter(is_null_marker(F.col("mark")))
        .groupBy("feed", "column_name", "mark")
        .agg(
            F.expr("count(*) AS cell_count"),
            F.expr("count(DISTINCT file_id) AS file_count"),
        )
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each text file's column types from all its cells to detect malformed numeric values.

    Integer columns with missing values are inferred as ``double``, and dates as ``string``.
    Inferred types are null for files with no data records.
    """
    downloads = read_downloads(spark, data_dir, *TEXT_FEED_NAMES_WITH_HEADER)
    cell = F.col("cell")
    is_data_row = F.expr("row_no > 0")
    is_missing = cell.isNull() | is_null_marker(cell)
    type_index = (
        F.when(integer_cell(cell, signed=True).isNotNull(), CELL_TYPES.index("bigint"))
        .when(is_missing | double_cell(cell).isNotNull(), CELL_TYPES.index("double"))
        .otherwise(CELL_TYPES.index("string"))
    )
    return (
        explode_records(read_validated_chunks(downloads))
        .selectExpr("*", "posexplode(header) AS (place, column_name)")
        .withColumn("cell", F.expr("get(cells, place)"))
        .groupBy("file_id", F.expr("place + 1 AS column_no"), "feed", "column_name")
        .agg(
            F.count_if(is_data_row & is_missing).alias("missing_count"),
            F.get(
                F.lit(list(CELL_TYPES)), F.max(F.when(is_data_row, type_index))
            ).alias("inferred_type"),
        )
    )
