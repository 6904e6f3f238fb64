"""Jobs that build the full warehouse or individual tables.

``force`` rebuilds the staged appraisals even if a complete table exists. ``strict`` fails on an
invalid ZIP or period instead of only quarantining the row under ``rejected/``. ``enforce``
fails on a table that does not pass the quality gate instead of only reporting it.
"""

from pyspark.sql import DataFrame, SparkSession

from gablemart.operators.profile import diff_rows
from gablemart.plans.quality.gate import build_gate_report
from gablemart.plans.warehouse.dimension import dimension_rows
from gablemart.plans.warehouse.fact import build_monthly_fact
from gablemart.plans.warehouse.inputs import Inputs, listing_rows, value_cells
from gablemart.plans.warehouse.keys import ZIP_YEAR
from gablemart.plans.warehouse.store import FACT_TABLE, STAGING_TABLE, Warehouse
from gablemart.plans.warehouse.yearly import (
    load_listings,
    load_sales,
    aggregate_yearly_index,
)
from gablemart.sources.tables import read_input
from gablemart.storage.tables import Table
from gablemart.storage.workspace import materialize, resolve_output_folder
from gablemart.streaming.landing import LandingArea


def appraisal_zip_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, force: bool = False
) -> DataFrame:
    """Stage the tract appraisal statistics per ZIP and year as ``zip_uad_table``."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    sources = (
        read_input(spark, data_dir, t) for t in ("appraisals", "tract_map", "tract_zip")
    )
    warehouse.stage_appraisals(*sources, force=force)
    return warehouse.read(STAGING_TABLE)


def listings_zip_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Aggregate the monthly listings by ZIP and year, excluding footer rows."""
    return load_listings(
        listing_rows(spark, data_dir), resolve_output_folder(spark, out_dir), strict
    )


def sales_zip_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Aggregate the three-month sales periods by ZIP and year."""
    sales = read_input(spark, data_dir, "sale_periods")
    return load_sales(sales, resolve_output_folder(spark, out_dir), strict)


def value_index_zip_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the wide monthly home value index per ZIP and year."""
    return aggregate_yearly_index(
        value_cells(read_input(spark, data_dir, "home_values"))
    )


def house_price_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    strict: bool = False,
    enforce: bool = False,
) -> DataFrame:
    """Write and validate ``house_price_table``: all four price sources per ZIP and year."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir), strict, enforce)
    warehouse.build_fact(Inputs.from_tables(spark, data_dir), force)
    return warehouse.read(FACT_TABLE)


def zip_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    enforce: bool = False,
    legacy_labels: bool = False,
) -> DataFrame:
    """Write and validate ``zipcode_table``; return its rows with both current and legacy labels."""
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir), strict, enforce, legacy_labels
    )
    postal_places = read_input(spark, data_dir, "postal_places")
    dimension_df = materialize(
        dimension_rows(postal_places, read_input(spark, data_dir, "home_values"))
    )
    warehouse.build_dimension(postal_places, dimension_df)
    return dimension_df


def zip_month_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``zip_month_table``: sales, listings and the value index per ZIP and month."""
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/zip_month_table")
    return table.write(build_monthly_fact(Inputs.from_tables(spark, data_dir)))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Write the fact and dimension tables and report the quality gate result for each."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir), enforce=enforce)
    build_result = warehouse.build(Inputs.from_tables(spark, data_dir))
    return build_gate_report(spark, build_result.checks.values())


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    strict: bool = False,
    enforce: bool = False,
    legacy_labels: bool = False,
) -> DataFrame:
    """Build, write and validate all three tables from the input tables; report control totals."""
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, out_dir), strict, enforce, legacy_labels
    )
    return warehouse.control_totals(
        warehouse.build(Inputs.from_tables(spark, data_dir), force)
    )


def warehouse_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replace: bool = False,
    strict: bool = False,
    enforce: bool = False,
    legacy_labels: bool = False,
) -> DataFrame:
    """Run the monthly pipeline: ingest and decode new downloads, build and validate the warehouse.

    Previously ingested file names are skipped unless ``replace`` is set. The staging table is
    always rebuilt because new appraisal files may have been ingested. Returns the fact table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    landing = LandingArea(spark, out_dir, replace)
    landing.ingest(data_dir)
    warehouse = Warehouse(spark, out_dir, strict, enforce, legacy_labels)
    warehouse.build(Inputs.from_feeds(landing.records()), force=True)
    return warehouse.read(FACT_TABLE)


def warehouse_replace_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    enforce: bool = False,
    legacy_labels: bool = False,
) -> DataFrame:
    """Rebuild with new downloads replacing files of the same name, and diff the fact table.

    The result has the new values and ``change_type`` for every ZIP-year present before or after
    the run. If no fact table exists yet, a baseline is first built from the earliest download of
    each file name.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    fact_table = Warehouse(spark, out_dir).tables[FACT_TABLE]
    options = {"strict": strict, "legacy_labels": legacy_labels}
    if not fact_table.exists():
        warehouse_from_raw_files(spark, data_dir, out_dir, **options)
    before_df = materialize(fact_table.read())
    after_df = warehouse_from_raw_files(
        spark, data_dir, out_dir, replace=True, enforce=enforce, **options
    )
    return diff_rows(before_df, after_df, ZIP_YEAR)
