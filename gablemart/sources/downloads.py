"""Read downloads as one row per file, with its feed, name, arrival time and size.

A data folder stores downloads in one of two forms. Rows in the ``raw_files.parquet`` table hold
their bytes in ``content``. Files in a feed's subfolder, such as ``appraisals/tracts.zip``, are
referenced by ``uri`` instead and have no size limit.

``is_complete`` is true when a download's size matches its expected size. For files, the expected
size comes from a sidecar file such as ``tracts.zip.size``. Without a sidecar, truncation cannot be
detected and the file is assumed to be complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.sources.feeds import FEEDS
from gablemart.sources.folders import list_files
from gablemart.sources.tables import SCHEMAS, read_input, stream_input
from gablemart.storage import files

_TABLE = "raw_files"

DOWNLOAD_SCHEMA = (
    f"{SCHEMAS[_TABLE]}, uri string, byte_count bigint, is_complete boolean"
)


def _from_table(raw_files_df: DataFrame) -> DataFrame:
    return raw_files_df.selectExpr(
        "*",
        "string(NULL) AS uri",
        "bigint(length(content)) AS byte_count",
        "length(content) = content_length AS is_complete",
    )


def _from_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    return list_files(spark, folders).selectExpr(
        "*",
        "binary(NULL) AS content",
        "coalesce(byte_count = content_length, true) AS is_complete",
    )


def has_downloads_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the downloads table exists. It takes precedence over feed subfolders."""
    return bool(files.glob_paths(spark, f"{data_dir}/{_TABLE}.parquet"))


def read_downloads(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the downloads in a data folder, optionally filtered to the given feeds.

    For a single feed, ``data_dir`` may also be a folder containing only that feed's files.
    """
    if has_downloads_table(spark, data_dir):
        downloads = _from_table(read_input(spark, data_dir, _TABLE))
        return downloads.filter(F.col("feed").isin(*feeds)) if feeds else downloads
    if available_feeds := [
        feed for feed in FEEDS if files.exists(spark, f"{data_dir}/{feed}")
    ]:
        selected_feeds = [feed for feed in available_feeds if feed in (feeds or FEEDS)]
        return _from_folders(
            spark, {feed: f"{data_dir}/{feed}" for feed in selected_feeds}
        )
    if len(feeds) == 1 and files.exists(spark, str(data_dir)):
        return _from_folders(spark, {feeds[0]: str(data_dir)})
    raise FileNotFoundError(
        f"{data_dir} has neither {_TABLE}.parquet nor the folder of a feed"
    )


def stream_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data folder's downloads table as a stream."""
    return _from_table(stream_input(spark, data_dir, _TABLE))
