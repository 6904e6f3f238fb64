"""Steps that select columns, filter rows, and parse keys and dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import parse_date, parse_yyyymm, format_snapshot_label
from gablemart.functions.keys import cast_key, labelled_key
from gablemart.functions.values import is_present
from gablemart.operators.ordering import first_per_key
from gablemart.plans.warehouse.dimension import normalize_postal_places
from gablemart.plans.warehouse.inputs import filter_us_places
from gablemart.plans.warehouse.yearly import ALL_PURPOSES, APPRAISAL_SERIES
from gablemart.sources.decoding import IS_OK, read_validated_chunks
from gablemart.sources.downloads import read_downloads
from gablemart.sources.tables import SALE_COLUMNS, read_input

# Publisher metadata columns in the value index.
INDEX_METADATA_COLUMNS = ("regionid", "sizerank", "regiontype", "statename", "state")


def used_sale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sales feed columns used by the warehouse."""
    sales = read_input(spark, data_dir, "sale_periods")
    return sales.select(
        "line_no", "region", "property_type", "period_end", *SALE_COLUMNS
    )


def index_without_bookkeeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop publisher metadata from the value index, keeping place names and all month columns."""
    return read_input(spark, data_dir, "home_values").drop(*INDEX_METADATA_COLUMNS)


def renamed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US postal rows with columns renamed to match the dimension."""
    return normalize_postal_places(read_input(spark, data_dir, "postal_places"))


def appraisals_with_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the appraisal rows whose value was suppressed."""
    return read_input(spark, data_dir, "appraisals").filter(is_present("value"))


def selected_appraisals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter appraisals to the five staged series, for all loan purposes combined."""
    appraisals = read_input(spark, data_dir, "appraisals")
    return appraisals.filter(ALL_PURPOSES).filter(
        F.col("seriesid").isin(*APPRAISAL_SERIES)
    )


def first_tract_zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crosswalk by 2010 tract, keeping the first row in file order."""
    crosswalk = read_input(spark, data_dir, "tract_zip").filter("tract IS NOT NULL")
    return first_per_key(crosswalk, ["tract"], ["line_no"])


def postal_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each US postal code as a ZIP; null if invalid."""
    places = filter_us_places(read_input(spark, data_dir, "postal_places"))
    return places.select("line_no", "postal_code", cast_key("postal_code").alias("zip"))


def region_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ZIP from each sale row's region; null if it has none."""
    sales = read_input(spark, data_dir, "sale_periods")
    return sales.select("line_no", "region", labelled_key("region").alias("zip"))


def listing_month_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing row's month to its start date; null if invalid."""
    listings = read_input(spark, data_dir, "listing_months")
    month_column = "month_date_yyyymm"
    return listings.select(
        "line_no", month_column, parse_yyyymm(month_column).alias("month_start")
    )


def index_file_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headers of each value index download as dates; null for non-month columns."""
    return (
        read_validated_chunks(
            read_downloads(spark, data_dir, "home_values"), with_records=False
        )
        .filter(IS_OK)
        .selectExpr("file_id", "posexplode(header) AS (place, heading)")
        .select(
            "file_id",
            F.expr("place + 1 AS column_no"),
            "heading",
            parse_date("heading").alias("month_end"),
        )
    )


def sale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sales period's reporting year from its end date."""
    sales = read_input(spark, data_dir, "sale_periods")
    return sales.select("line_no", "period_end", F.year("period_end").alias("year"))


def download_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each download's timestamp as a snapshot label for comparison with stored snapshots."""
    downloads = read_downloads(spark, data_dir)
    return downloads.select(
        "file_id", "feed", format_snapshot_label("fetched_at").alias("snapshot_label")
    )
