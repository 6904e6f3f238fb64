"""Audits that find where source data violates the warehouse's assumptions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.operators.joins import union_all
from gablemart.operators.profile import profile_columns, profile_keys
from gablemart.plans.warehouse.dimension import normalize_postal_places
from gablemart.plans.warehouse.inputs import listing_rows, filter_us_places
from gablemart.plans.warehouse.keys import quarantine
from gablemart.plans.warehouse.store import read_fact
from gablemart.session import run_concurrently
from gablemart.sources.tables import read_as_stored, read_input
from gablemart.storage.workspace import resolve_output_folder

# The columns expected to uniquely identify a row in each source.
NATURAL_KEYS = {
    "appraisals": ("tract", "seriesid", "purpose", "year"),
    "tract_map": ("geoid_tract_20", "geoid_tract_10"),
    "tract_zip": ("tract", "zip"),
    "listing_months": ("postal_code", "month_date_yyyymm"),
    "sale_periods": ("table_id", "property_type", "period_end"),
    "home_values": ("regionname",),
    "postal_places": ("country_code", "postal_code", "place_name"),
}

# Ingestion metadata, as opposed to business data.
INGESTION_COLUMNS = ("line_no", "source_file", "landed_at")


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    read_tasks = [
        partial(read_as_stored, spark, data_dir, table) for table in NATURAL_KEYS
    ]
    return dict(zip(NATURAL_KEYS, run_concurrently(spark, *read_tasks)))


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        reports[name].selectExpr(f"'{name}' AS table_name", "*") for name in reports
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and NaN values in every column of the seven sources."""
    profiles = {
        name: profile_columns(df) for name, df in _read_sources(spark, data_dir).items()
    }
    return _union_table_reports(profiles).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled_count AS null_count",
        "try_divide(row_count - filled_count, row_count) AS null_share",
        "row_count > 0 AND filled_count = 0 AS all_null",
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys in each source, and how many have conflicting values.

    The warehouse does not deduplicate, so exact duplicates inflate its sums, and conflicting ones
    also distort its means. Values are compared as stored, ignoring ingestion metadata.
    """
    return _union_table_reports(
        {
            name: profile_keys(df, NATURAL_KEYS[name], INGESTION_COLUMNS)
            for name, df in _read_sources(spark, data_dir).items()
        }
    )


def rejected_key_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine the rows whose ZIP or period cannot be read, and list them with the reason."""
    sources = {
        "listing_months": listing_rows(spark, data_dir),
        "sale_periods": read_input(spark, data_dir, "sale_periods"),
        "postal_places": filter_us_places(read_input(spark, data_dir, "postal_places")),
    }
    rejected = quarantine(spark, sources, resolve_output_folder(spark, out_dir), strict)
    return _union_table_reports(rejected).select(
        "table_name", "line_no", "reason", "raw_value"
    )


def find_join_key_violations(fact_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Find ZIPs with missing or duplicate dimension rows, or no fact rows, without a join."""
    tagged_dfs = [
        fact_df.selectExpr("zip", "1 AS fact"),
        dimension_df.selectExpr("zip", "1 AS place"),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("zip")
        .agg(
            F.expr("count(fact) AS fact_rows"), F.expr("count(place) AS dimension_rows")
        )
        .filter("fact_rows = 0 OR dimension_rows <> 1")
        .selectExpr(
            "zip",
            """CASE WHEN fact_rows = 0 THEN 'no_fact_row'
                    WHEN dimension_rows = 0 THEN 'no_dimension_row'
                    ELSE 'several_dimension_rows' END AS problem""",
            "fact_rows",
            "dimension_rows",
            "fact_rows * greatest(dimension_rows - 1, 0) AS extra_rows",
        )
    )


def fact_dimension_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the ZIPs for which the fact-to-dimension join would drop or duplicate rows."""
    places_df = normalize_postal_places(read_input(spark, data_dir, "postal_places"))
    return find_join_key_violations(
        read_fact(spark, data_dir, warehouse_dir), places_df
    )
