"""List, open and copy downloaded files on the executors.

Spark's built-in file sources load a file as a single value of at most 2 GiB and skip names starting
with ``_`` or ``.``. This module instead references files by URI and streams their bytes through
PyArrow filesystems (local or mounted folders, HDFS, S3, GCS and Azure).
"""

import io
import re
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gablemart.errors import StorageError
from gablemart.session import create_report_df
from gablemart.storage import files
from gablemart.storage.workspace import materialize

# Sidecar file suffix: ``sales.gz.size`` contains the expected size of ``sales.gz`` in bytes.
SIZE_SUFFIX = ".size"

_BUFFER_BYTES = 2**20

_FILE_LIST_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "file_name": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "content_length": pa.int64(),
        "byte_count": pa.int64(),
        "uri": pa.string(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class _StorageReader(io.RawIOBase):
    """A reader that wraps I/O errors in ``StorageError`` to distinguish them from corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.close = file.close
        self.readable = file.readable
        self.seekable = file.seekable

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error


def open_file(uri: str) -> io.BufferedReader:
    """Open a file as a seekable binary stream."""
    filesystem, path = _resolve_filesystem(uri)
    try:
        return io.BufferedReader(
            _StorageReader(filesystem.open_input_file(path)), _BUFFER_BYTES
        )
    except (FileNotFoundError, PermissionError):
        raise
    except OSError as error:
        raise StorageError(error) from error


def _read_expected_size(uri: str) -> int:
    """Read the size from a sidecar file. If malformed, return -1, which no download can match."""
    with open_file(uri) as stream:
        size_match = re.fullmatch(rb"\s*([0-9]{1,18})\s*", stream.read(_BUFFER_BYTES))
    return int(size_match[1]) if size_match else -1


def _walk_files(feed: str, uri: str) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    files_by_uri = {
        uri + quote(file.path.removeprefix(root)): file
        for file in entries
        if file.is_file
    }
    for file_uri, file in files_by_uri.items():
        if (
            file_uri.endswith(SIZE_SUFFIX)
            and file_uri.removesuffix(SIZE_SUFFIX) in files_by_uri
        ):
            continue
        sidecar_uri = file_uri + SIZE_SUFFIX
        yield {
            "feed": feed,
            "file_name": file.base_name,
            "fetched_at": file.mtime_ns // 1000,
            "content_length": (
                _read_expected_size(sidecar_uri)
                if sidecar_uri in files_by_uri
                else None
            ),
            "byte_count": file.size,
            "uri": file_uri,
        }


def _list_folder_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(_walk_files(**folder)), _FILE_LIST_SCHEMA
            )


def list_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Recursively list each feed's folder, returning one row per file, partitioned by ``file_id``.

    ``file_id`` is a hash of the URI, modification time and sizes, so a file overwritten in place is
    a new download. ``content_length`` is null if there is no size sidecar. The listing is
    materialized so that all consumers see the same files and sizes.
    """
    feed_uris = [
        (feed, files.to_absolute_uri(spark, folder)) for feed, folder in folders.items()
    ]
    files_df = create_report_df(spark, feed_uris, "feed string, uri string").mapInArrow(
        _list_folder_batches,
        from_arrow_schema(_FILE_LIST_SCHEMA, prefer_timestamp_ntz=True),
    )
    file_id = F.xxhash64("uri", "fetched_at", "byte_count", "content_length").alias(
        "file_id"
    )
    materialized_df = materialize(files_df.select(file_id, "*"))
    return materialized_df.repartition(spark.sparkContext.defaultParallelism, "file_id")


def _copy(source: str | None, target: str | None) -> int | None:
    if source is None or target is None:
        return None
    try:
        input_stream = open_file(source)
    except FileNotFoundError:
        return None
    filesystem, path = _resolve_filesystem(target)
    folder = path.rpartition("/")[0]
    # Use a unique temporary path so that two attempts of a task never write to the same file.
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with input_stream, filesystem.open_output_stream(
        temp_path, compression=None
    ) as output_stream:
        shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
        size = output_stream.tell()
    filesystem.move(temp_path, path)
    return size


def copy_file(source: Column, target: Column) -> Column:
    """Copy a file and return its size, or null if the source is missing or either URI is null."""

    def copy_batch(sources: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_copy, sources.to_pylist(), targets.to_pylist()), pa.int64()
        )

    return F.arrow_udf(copy_batch, "bigint").asNondeterministic()(source, target)
