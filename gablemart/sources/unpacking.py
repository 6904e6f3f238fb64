"""Unpack downloads into chunks of records that can be parsed independently.

Spark's readers can neither open archives and workbooks nor roll back the rows of a file that turns
out to be corrupt, so this step runs in Python on the executors. It only decompresses files and
finds record boundaries; Spark does the rest. Each compressed file is streamed by a single task.
Large plain files are split into byte ranges and read in parallel.
"""

import gzip
import io
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gablemart.errors import StorageError
from gablemart.functions.delimited import record_pattern
from gablemart.sources.folders import open_file
from gablemart.sources.workbook import read_sheet_records

# Approximate amount of text a task holds in memory, regardless of the uncompressed file size.
CHUNK_CHARACTERS = 2**20
CHUNK_SHEET_ROWS = 10_000

# A plain file larger than this is read in ranges of about this size.
RANGE_BYTES = 16 * 2**20

# The maximum size of a Java array, and therefore of a single value in Spark.
_MAX_VALUE_SIZE = 2**31 - 1

_CHUNK_SCHEMA = pa.schema(
    {
        "is_last": pa.bool_(),
        "damage": pa.string(),
        "separator": pa.string(),
        "header": pa.string(),
        "first_row_no": pa.int64(),
        "records": pa.list_(pa.string()),
    }
)

_SCAN_STATS_SCHEMA = (
    "struct<records: bigint, first_end: bigint, ends_quoted: boolean, damage: string>"
)
_RANGE_STATS_SCHEMA = f"struct<start: bigint, end: bigint, unquoted: {_SCAN_STATS_SCHEMA}, quoted: {_SCAN_STATS_SCHEMA}>"
_SPLIT_SCHEMA = """struct<start: bigint, end: bigint, records_before: bigint, is_last: boolean,
    damage: string>"""

_UNCLOSED_QUOTE_MESSAGE = "a quoted cell is never closed"
_NO_RECORDS_MESSAGE = "the file holds no record"

# Exceptions the standard library raises on corrupt or malformed input.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zlib.error,
)


@dataclass(frozen=True)
class FileLayout:
    """A file's format: ``plain``, ``gzip`` or ``zip`` text, or a ``workbook``.

    For files without a header line, ``fixed_header`` lists the column names in order.
    """

    container: str
    separator: str = ","
    fixed_header: tuple[str, ...] = ()


def _read_text_blocks(
    open_bytes: Callable[[], BinaryIO], container: str
) -> Iterator[str]:
    """Yield a file's decompressed text in fixed-size blocks."""
    with open_bytes() as stream:
        if container == "gzip":
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        elif container == "zip":
            archive = ZipFile(stream)
            members = [member for member in archive.infolist() if not member.is_dir()]
            if len(members) != 1:
                raise ValueError(f"the archive holds {len(members)} files, not one")
            stream = archive.open(members[0])
        text = io.TextIOWrapper(stream, "utf-8-sig", newline="")
        yield from iter(partial(text.read, CHUNK_CHARACTERS), "")


def _quote_state(partial_record: str, separator: str) -> str:
    """Encode a partial record's quote state as an equivalent prefix of at most one character."""
    record_regex = re.compile(record_pattern(separator))
    if not record_regex.fullmatch(partial_record):
        return '"' if partial_record else ""
    return "x" if record_regex.fullmatch(partial_record + '"') else separator


def _read_text_records(
    open_bytes: Callable[[], BinaryIO], layout: FileLayout
) -> Iterator[list[str]]:
    """Yield the records that end in each text block of a file.

    Blocks in which no record ends are not buffered, so an unclosed quote cannot exhaust memory. If
    the record does end later, a second reader replays the skipped blocks.
    """
    record_or_remainder = re.compile(
        rf"({record_pattern(layout.separator)})[\r\n]++|(.+)", re.DOTALL
    )
    replay_reader = _read_text_blocks(open_bytes, layout.container)
    replay_position = 0
    partial_record, state, skipped_blocks = "", "", 0
    for block_index, block in enumerate(
        chain(_read_text_blocks(open_bytes, layout.container), "\n")
    ):
        matches = record_or_remainder.findall((state + block).lstrip("\r\n"))
        remainder = matches.pop()[1] if matches and matches[-1][1] else ""
        if records := [record for record, _ in matches]:
            if skipped_blocks * CHUNK_CHARACTERS > _MAX_VALUE_SIZE:
                raise ValueError("a record is longer than any value in Spark can be")
            if skipped_blocks:
                offset = block_index - skipped_blocks - replay_position
                partial_record += "".join(
                    islice(replay_reader, offset, offset + skipped_blocks)
                )
                replay_position = block_index
            records[0] = partial_record + records[0][len(state) :]
            yield records
        if records or not state:
            partial_record, skipped_blocks = remainder, 0
        else:
            skipped_blocks += 1
        state = _quote_state(remainder, layout.separator)
    if state:
        raise ValueError(_UNCLOSED_QUOTE_MESSAGE)


def _read_workbook_records(
    open_bytes: Callable[[], BinaryIO], layout: FileLayout
) -> Iterator[list[str]]:
    with open_bytes() as stream:
        records = read_sheet_records(stream, layout.separator)
        yield from iter(lambda: list(islice(records, CHUNK_SHEET_ROWS)), [])


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _read_file_chunks(
    open_bytes: Callable[[], BinaryIO], layout: FileLayout
) -> Iterator[dict]:
    """Yield one or more chunks, deferring the last until the whole file has been read."""
    read_records = (
        _read_workbook_records if layout.container == "workbook" else _read_text_records
    )
    header = layout.separator.join(layout.fixed_header)
    row_no, chunk = 1 if header else 0, None
    try:
        for records in read_records(open_bytes, layout):
            if chunk:
                yield {**chunk, "is_last": False}
            header = header or records[0]
            chunk = {
                "separator": layout.separator,
                "header": header,
                "first_row_no": row_no,
                "records": records,
            }
            row_no += len(records)
    except _CORRUPT_FILE_ERRORS as error:
        chunk = {"damage": _format_error(error)}
    yield {**(chunk or {"damage": _NO_RECORDS_MESSAGE}), "is_last": True}


class _ByteRangeReader(io.RawIOBase):
    """A raw stream of ``prefix`` followed by a file's bytes in ``[start, end)``."""

    def __init__(self, file: BinaryIO, start: int, end: int, prefix: bytes):
        file.seek(start)
        self._file = file
        self._end = end
        self._lead = io.BytesIO(prefix)
        self.readable = file.readable
        self.close = file.close

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._end - self._file.tell()
        return self._lead.readinto(buffer) or self._file.readinto(
            memoryview(buffer)[:remaining]
        )


def _open_range(uri: str, start: int, end: int, quoted: bool = False) -> BinaryIO:
    """Open a byte range as a stream. A byte order mark past the file's start is ordinary text."""
    prefix = b'"' if quoted else b"\n" if start else b""
    return io.BufferedReader(_ByteRangeReader(open_file(uri), start, end, prefix))


def _find_line_start(file: BinaryIO, offset: int, limit: int) -> int:
    """Return the position of the first line start at or after ``offset``, capped at ``limit``."""
    if offset == 0:
        return 0
    position = file.seek(offset - 1)
    while position < limit and (block := file.read(2**16)):
        if match := re.search(rb"[\r\n]", block):
            return min(position + match.end(), limit)
        position += len(block)
    return limit


def _scan_range(
    uri: str, start: int, end: int, layout: FileLayout, quoted: bool
) -> tuple:
    """Return a ``_SCAN_STATS_SCHEMA`` tuple for the records that end in a byte range.

    If ``quoted`` is set, the range is assumed to start inside a quoted cell.
    """
    record_count, first_end = 0, None
    try:
        for records in _read_text_records(
            partial(_open_range, uri, start, end, quoted), layout
        ):
            if quoted and not record_count:
                first_end = start + len(records[0].encode()) - len(b'"')
            record_count += len(records)
    except _CORRUPT_FILE_ERRORS as error:
        ends_quoted = error.args == (_UNCLOSED_QUOTE_MESSAGE,)
        return (
            record_count,
            first_end,
            ends_quoted,
            None if ends_quoted else _format_error(error),
        )
    return record_count, first_end, False, None


def _compute_range_stats(
    uri: str, low: int, high: int, file_size: int, layout: FileLayout
) -> tuple | None:
    """Scan the lines that start in ``[low, high)``, if any, under both initial quote states."""
    try:
        with open_file(uri) as file:
            if file.seek(0, io.SEEK_END) != file_size:
                raise ValueError("the file's size has changed since it was listed")
            if (start := _find_line_start(file, low, high)) == high:
                return None
            end = _find_line_start(file, high, file_size)
    except _CORRUPT_FILE_ERRORS as error:
        error_stats = (0, None, False, _format_error(error))
        return low, high, error_stats, error_stats
    return (
        start,
        end,
        *(_scan_range(uri, start, end, layout, quoted) for quoted in (False, True)),
    )


class _FileSplit(NamedTuple):
    """A byte range of one or more complete records, or the error for a corrupt file."""

    start: int = 0
    end: int = 0
    records_before: int = 0
    is_last: bool = True
    damage: str | None = None


def _plan_splits(subtotals: list[Row]) -> list[_FileSplit | None]:
    """Track the quote state across a file's ranges and split at each range's first record start."""
    boundaries, record_count, quoted = [], 0, False
    for range_stats in subtotals:
        scan_stats = range_stats.quoted if quoted else range_stats.unquoted
        if scan_stats.damage:
            return [_FileSplit(damage=scan_stats.damage)]
        if scan_stats.records + scan_stats.ends_quoted > quoted:
            boundaries.append(
                (scan_stats.first_end, record_count + 1)
                if quoted
                else (range_stats.start, record_count)
            )
        record_count = record_count + scan_stats.records
        quoted = scan_stats.ends_quoted
    if quoted or not boundaries:
        return [
            _FileSplit(
                damage=(
                    _format_error(ValueError(_UNCLOSED_QUOTE_MESSAGE))
                    if quoted
                    else _NO_RECORDS_MESSAGE
                )
            )
        ]
    file_size = subtotals[-1].end
    ends = [*(start for start, _ in boundaries[1:]), file_size]
    splits = [
        _FileSplit(start, end, n, end == file_size)
        for (start, n), end in zip(boundaries, ends)
    ]
    # Fall back to streaming the whole file: only that shows whether such a long record fits in Spark.
    return [None] if any(s.end - s.start > _MAX_VALUE_SIZE for s in splits) else splits


def _with_splits(files: DataFrame, layouts: Mapping[str, FileLayout]) -> DataFrame:
    """Return one row per split (``section``) of each plain file, repartitioned for parallel reads."""
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    range_size = RANGE_BYTES

    @F.udf(returnType=_RANGE_STATS_SCHEMA, useArrow=True)
    def range_stats_udf(feed: str, uri: str, low: int, file_size: int) -> tuple | None:
        return _compute_range_stats(
            uri, low, min(low + range_size, file_size), file_size, layouts[feed]
        )

    plan_splits_udf = F.udf(
        _plan_splits, f"array<{_SPLIT_SCHEMA}>", useArrow=True
    ).asNondeterministic()
    return (
        files.withColumn(
            "low", F.expr(f"explode(sequence(0L, byte_count - 1, {range_size}L))")
        )
        .repartition(num_partitions)
        .withColumn("subtotal", range_stats_udf("feed", "uri", "low", "byte_count"))
        .groupBy(files.columns)
        .agg(F.sort_array(F.collect_set("subtotal")).alias("subtotals"))
        .select(
            *files.columns, F.explode(plan_splits_udf("subtotals")).alias("section")
        )
        .repartition(num_partitions)
    )


def _read_split_chunks(
    uri: str, split: _FileSplit, layout: FileLayout
) -> Iterator[dict]:
    """Yield the chunks of one split, with the file's header and file-level row numbers."""
    if split.damage:
        yield {"damage": split.damage, "is_last": True}
        return
    header = layout.separator.join(layout.fixed_header)
    header = header or next(_read_text_records(partial(open_file, uri), layout))[0]
    for chunk in _read_file_chunks(
        partial(_open_range, uri, split.start, split.end), layout
    ):
        if "damage" in chunk:
            raise StorageError(f"{uri} changed while it was read: {chunk['damage']}")
        yield chunk | {
            "header": header,
            "first_row_no": chunk["first_row_no"] + split.records_before,
            "is_last": chunk["is_last"] and split.is_last,
        }


def read_record_chunks(
    files: DataFrame, layouts: Mapping[str, FileLayout], with_records: bool
) -> DataFrame:
    """Expand each file's ``content`` or ``uri`` into one or more rows of complete ``records``.

    ``layouts`` is keyed by ``feed``. Every row repeats the file's other columns, its ``separator``
    and its ``header``, which is row number 0 among the records. If a file cannot be fully decoded,
    its ``is_last`` row reports the error in ``damage``. Only that last row is returned for files
    without bytes or a layout, and for all files if ``with_records`` is false. A plain file at a
    ``uri`` is read in parallel if its ``byte_count`` exceeds ``RANGE_BYTES``; that column is dropped.
    """
    columns_to_drop = ["content", "uri", "byte_count", "section"]

    def read_chunks(
        feed: str, content: bytes | None, uri: str | None, split: dict | None
    ) -> Iterator[dict]:
        if feed not in layouts or (content is None and uri is None):
            return iter([{"is_last": True}])
        if split is None:
            opener = (
                partial(open_file, uri)
                if content is None
                else partial(io.BytesIO, content)
            )
            chunks = _read_file_chunks(opener, layouts[feed])
        elif with_records or split["is_last"]:
            chunks = _read_split_chunks(uri, _FileSplit(**split), layouts[feed])
        else:
            return iter([])
        return (
            chunks if with_records else iter([{**deque(chunks, 1)[0], "records": None}])
        )

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], chunks: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.drop_columns(columns_to_drop).take(
            pa.array(row_indices, pa.int32())
        )
        chunk_batch = pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
        return pa.record_batch(
            passthrough.columns + chunk_batch.columns,
            passthrough.schema.names + _CHUNK_SCHEMA.names,
        )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, chunks, buffered_chars = [], [], 0
            sources = zip(
                batch["feed"], batch["content"], batch["uri"], batch["section"]
            )
            for row_index, file in enumerate(sources):
                for chunk in read_chunks(*(scalar.as_py() for scalar in file)):
                    row_indices.append(row_index)
                    chunks.append(chunk)
                    buffered_chars += sum(map(len, chunk.get("records") or ()))
                    if buffered_chars >= CHUNK_CHARACTERS:
                        yield build_output_batch(batch, row_indices, chunks)
                        row_indices, chunks, buffered_chars = [], [], 0
            yield build_output_batch(batch, row_indices, chunks)

    plain_feeds = [
        feed for feed, layout in layouts.items() if layout.container == "plain"
    ]
    is_large = F.col("uri").isNotNull() & (F.col("byte_count") > RANGE_BYTES)
    should_split = F.coalesce(is_large & F.col("feed").isin(plain_feeds), F.lit(False))
    unsplit_files = files.where(~should_split).withColumn(
        "section", F.lit(None).cast(_SPLIT_SCHEMA)
    )
    input_splits = unsplit_files.unionByName(
        _with_splits(files.where(should_split), layouts)
    )
    fields = (
        files.drop(*columns_to_drop).schema.fields
        + from_arrow_schema(_CHUNK_SCHEMA).fields
    )
    return input_splits.mapInArrow(unpack_batches, StructType(fields))
