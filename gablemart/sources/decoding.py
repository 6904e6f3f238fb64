"""Decode downloaded files into typed rows.

All feeds share the same parsing rules. Text is UTF-8, with or without a byte order mark. Empty
lines are skipped, and quoted fields may contain delimiters, line breaks and doubled quotes. Columns
are matched by name, case-insensitively, using the first match. Missing fields, null markers and
unparseable numbers become null. Each file is accepted or rejected as a whole, as recorded in its
``status``: ``incomplete``, ``unknown_feed``, ``unreadable``, ``missing_columns`` or ``ok``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.functions.cells import double_cell
from gablemart.functions.dates import parse_date
from gablemart.functions.delimited import split_fields
from gablemart.operators.joins import lookup_join
from gablemart.sources.feeds import FEEDS
from gablemart.sources.unpacking import read_record_chunks
from gablemart.storage.workspace import materialize

IS_OK = "status = 'ok'"

# Limit row groups to a few chunks so that many tasks can read one file's chunks in parallel.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def _required_columns_sql() -> str:
    map_entries = (
        f"'{name}', array{tuple(feed.needed)}" for name, feed in FEEDS.items()
    )
    return f"map({', '.join(map_entries)})[feed]"


def _drop_corrupt_file_records(chunks: DataFrame) -> DataFrame:
    """Materialize the chunks, then drop those read from a corrupt file before its error."""
    materialized_df = materialize(chunks, _SMALL_ROW_GROUPS)
    corrupt_files_df = materialized_df.filter("damage IS NOT NULL").selectExpr(
        "file_id", "false AS is_last"
    )
    return lookup_join(
        materialized_df, corrupt_files_df, ["file_id", "is_last"], "anti"
    )


def read_validated_chunks(downloads: DataFrame, with_records: bool = True) -> DataFrame:
    """Read downloads into record chunks, each with its file's validation status.

    Each file is decompressed once, and even a single large archive is parsed in parallel without
    shuffling any text. ``header`` holds the file's column names, ``names`` their lowercase forms,
    and ``needed`` the feed's required columns. If ``with_records`` is false, return one row per file.
    """
    files_df = downloads.selectExpr(
        "file_id",
        "feed",
        "file_name",
        "is_complete",
        "byte_count",
        "IF(is_complete, content, NULL) AS content",
        "IF(is_complete, uri, NULL) AS uri",
    )
    chunks = read_record_chunks(
        files_df, {name: feed.layout for name, feed in FEEDS.items()}, with_records
    )
    if with_records:
        chunks = _drop_corrupt_file_records(chunks)
    return (
        chunks.withColumn("header", split_fields("header", "separator"))
        .selectExpr(
            "*",
            "transform(header, name -> lower(name)) AS names",
            f"{_required_columns_sql()} AS needed",
        )
        .withColumn(
            "missing_columns",
            F.expr(
                "nullif(array_join(sort_array(array_except(needed, names)), ','), '')"
            ),
        )
        .withColumn(
            "status",
            F.expr("""CASE WHEN NOT is_complete THEN 'incomplete'
                        WHEN needed IS NULL THEN 'unknown_feed'
                        WHEN damage IS NOT NULL THEN 'unreadable'
                        WHEN missing_columns IS NOT NULL THEN 'missing_columns'
                        ELSE 'ok' END"""),
        )
    )


def explode_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into records with ``row_no`` and ``cells``. An empty chunk yields one row."""
    records_df = chunks.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (offset, record)"
    )
    return records_df.withColumns(
        {
            "row_no": F.expr("first_row_no + offset"),
            "cells": split_fields("record", "separator"),
        }
    )


def _parse_month_headers() -> Column:
    """Parse each column name as a date. Non-dates and repeats of an earlier name become null."""
    return F.transform(
        "header",
        lambda name, index: F.when(
            F.array_position("header", name) == index + 1, parse_date(name)
        ),
    )


def _parse_month_cells() -> Column:
    def to_month_struct(month_end: Column, cell: Column) -> Column:
        return F.struct(
            month_end.alias("month_end"), double_cell(cell).alias("home_value")
        )

    cells = F.zip_with("month_headings", "cells", to_month_struct)
    return F.filter(
        cells, lambda cell: cell.month_end.isNotNull() & cell.home_value.isNotNull()
    )


def decode_feed(chunks: DataFrame, feed_name: str) -> DataFrame:
    """Decode one feed's valid files from ``read_validated_chunks`` into typed, numbered records.

    For feeds with month columns, the monthly values are returned in the ``months`` array.
    """
    feed = FEEDS[feed_name]
    positions_sql = ", ".join(
        f"int(array_position(names, '{column}')) - 1" for column in feed.columns
    )
    chunk_columns = {"places": F.expr(f"array({positions_sql})")}
    typed_columns = [
        parser(F.expr(f"get(cells, places[{index}])")).alias(column)
        for index, (column, parser) in enumerate(feed.columns.items())
    ]
    if feed.has_footer:
        chunk_columns["records"] = F.expr(
            "IF(is_last, slice(records, 1, size(records) - 1), records)"
        )
    if feed.has_month_columns:
        chunk_columns["month_headings"] = _parse_month_headers()
        typed_columns.append(_parse_month_cells().alias("months"))
    valid_df = chunks.filter(f"feed = '{feed_name}' AND {IS_OK}").withColumns(
        chunk_columns
    )
    return (
        explode_records(valid_df)
        .filter("row_no > 0")
        .select("file_id", "file_name", "row_no", *typed_columns)
    )


def get_rejected_files(chunks: DataFrame) -> DataFrame:
    """Return one row per file rejected by ``read_validated_chunks``, with the reason."""
    rejected_df = chunks.filter(f"is_last AND NOT {IS_OK}")
    return rejected_df.select(
        "file_id", "feed", "file_name", "status", "missing_columns", "damage"
    )
