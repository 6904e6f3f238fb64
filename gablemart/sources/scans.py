"""Jobs that decode a feed's downloads into typed rows in file order, one job per file format.

``data_dir`` is either a data folder with downloads or a folder of the feed's files. Rejected files
are recorded, with the reason, in ``rejected_files/<feed>`` under ``out_dir``. Rows are keyed by
``file_id`` and ``row_no``, the 1-based position of the data record in its file.
"""

from pyspark.sql import DataFrame, SparkSession

from gablemart.sources.decoding import (
    read_validated_chunks,
    decode_feed,
    get_rejected_files,
)
from gablemart.sources.downloads import read_downloads
from gablemart.storage.tables import Table
from gablemart.storage.workspace import resolve_output_folder


def scan_feed(
    spark: SparkSession, feed: str, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Decode a feed's downloads and record its rejected files."""
    chunks = read_validated_chunks(read_downloads(spark, data_dir, feed))
    rejected_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/rejected_files/{feed}"
    )
    rejected_table.write(get_rejected_files(chunks))
    return decode_feed(chunks, feed).drop("file_name")


def scan_delimited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the pipe-separated files that map 2020 tracts to 2010 tracts."""
    return scan_feed(spark, "tract_map", data_dir, out_dir)


def scan_csv_with_footer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the listing CSV files, dropping the summary footer row from each."""
    return scan_feed(spark, "listing_months", data_dir, out_dir)


def scan_gzip_tsv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the gzip-compressed, tab-separated sales files."""
    return scan_feed(spark, "sale_periods", data_dir, out_dir)


def scan_zip_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the appraisal CSV files from single-member ZIP archives."""
    return scan_feed(spark, "appraisals", data_dir, out_dir)


def scan_headerless(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the zipped worldwide postal files, whose twelve columns are named by position."""
    return scan_feed(spark, "postal_places", data_dir, out_dir)


def scan_xlsx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the tract-to-ZIP crosswalk from each workbook's first sheet, dropping blank rows."""
    crosswalk_df = scan_feed(spark, "tract_zip", data_dir, out_dir)
    return crosswalk_df.dropna("all", subset=["tract", "zip", "res_ratio"])


def scan_wide_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the home value index files and unpivot each file's month columns into long format."""
    return (
        scan_feed(spark, "home_values", data_dir, out_dir)
        .selectExpr("*", "inline(months)", "regionname AS zip", "countyname AS county")
        .select(
            "file_id",
            "row_no",
            "month_end",
            "zip",
            "city",
            "metro",
            "county",
            "home_value",
        )
    )
