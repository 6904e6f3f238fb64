"""Read plain or gzip-compressed delimited text with Spark's built-in CSV source.

This is a fast path for files known to be valid. It needs no Python workers, and uncompressed files
without multiline fields are split across tasks. However, all files in one read must share a header,
and a corrupt file fails the read instead of being quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.cells import double_cell
from gablemart.functions.values import quoted
from gablemart.operators.joins import drop_last_row
from gablemart.operators.reshape import find_date_columns
from gablemart.sources.feeds import FEEDS


def with_row_order(scan_df: DataFrame) -> DataFrame:
    """Add ``line_no``, a sort key that orders rows by file path and then position in the file.

    Call this directly on the scan, before any filter or shuffle. Spark reads the largest splits
    first, so ``monotonically_increasing_id`` alone would not preserve file order.
    """
    return scan_df.selectExpr(
        """named_struct('file', _metadata.file_path, 'offset', _metadata.file_block_start,
                        'row', monotonically_increasing_id()) AS line_no""",
        "*",
    )


def read_text_feed(
    spark: SparkSession, path: str, feed_name: str, cells_span_lines: bool = False
) -> DataFrame:
    """Read a feed's text file or folder into typed columns, with ``line_no`` as the sort key.

    Columns are read as strings and selected by name because Spark applies a CSV schema by position.
    ``cells_span_lines`` allows line breaks in quoted fields, but limits each file to one task.
    """
    feed = FEEDS[feed_name]
    fixed_header = feed.layout.fixed_header
    raw_df = spark.read.csv(
        path,
        schema=(
            ", ".join(f"{column} string" for column in fixed_header)
            if fixed_header
            else None
        ),
        sep=feed.layout.separator,
        header=not fixed_header,
        escape='"',
        multiLine=cells_span_lines,
        enforceSchema=False,
    )
    source_columns = {column.lower() for column in raw_df.columns}
    if missing_columns := sorted(set(feed.needed) - source_columns):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    parsers = dict(feed.columns)
    if feed.has_month_columns:
        parsers |= dict.fromkeys(find_date_columns(raw_df).values(), double_cell)
    typed_columns = [
        parser(
            F.expr(quoted(column) if column in source_columns else "string(NULL)")
        ).alias(column)
        for column, parser in parsers.items()
    ]
    typed_df = with_row_order(raw_df).select("line_no", *typed_columns)
    return (
        drop_last_row(typed_df, "line_no.file", "line_no")
        if feed.has_footer
        else typed_df
    )
