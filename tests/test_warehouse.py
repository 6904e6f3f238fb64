"""Tests for the warehouse using small datasets with hand-computed expected results."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gablemart.errors import TableContentError, InvalidKeyError, UnreadableTableError
from gablemart.plans.markets.prices import zip_price_growth
from gablemart.plans.warehouse import jobs
from gablemart.plans.warehouse.inputs import Inputs
from gablemart.plans.warehouse.store import (
    DIMENSION_TABLE,
    FACT_TABLE,
    STAGING_TABLE,
    Warehouse,
)
from gablemart.sources.tables import LISTING_COLUMNS, POSTAL_COORDINATES, SALE_COLUMNS
from gablemart.statements import build_statement
from gablemart.storage.tables import Table
from tests.building import NAN, records, write_tables
from tests.comparing import assert_matches_sql, assert_rows


def fill_missing_columns(columns: tuple[str, ...], rows: list[dict]) -> list[dict]:
    return [dict.fromkeys(columns, 1.0) | row for row in rows]


SOURCES = {
    "appraisals": records(
        "tract seriesid purpose year value",
        (101, "COUNT", "Both", 2020, 10),
        (102, "COUNT", "Both", 2020, 30),
        (101, "MEAN", "Both", 2020, 100),
        (101, "MEAN", "Both", 2020, 100),
        (102, "MEAN", "Both", 2020, 400),
        (101, "MEDIAN", "Both", 2020, 90),
        (102, "MEDIAN", "Both", 2020, NAN),
        (101, "P25", "Both", 2020, 50),
        (101, "P75", "Both", 2020, 150),
        (101, "COUNT", "Purchase", 2020, 999),
        (101, "OTHER", "Both", 2020, 999),
        (103, "MEAN", "Both", 2020, 500),
        (104, "COUNT", "Both", 2020, 7),
        (105, "COUNT", "Both", 2020, 7),
    ),
    "tract_map": records(
        "geoid_tract_20 geoid_tract_10",
        (101, 11),
        (101, 13),
        (102, 12),
        (103, 13),
        (104, 14),
    ),
    "tract_zip": records(
        "tract zip",
        (11, 601),
        (11, 501),
        (11, 701),
        (12, 601),
        (13, 2134),
        (14, None),
        (14, 601),
    ),
    "listing_months": fill_missing_columns(
        LISTING_COLUMNS,
        records(
            "month_date_yyyymm postal_code median_listing_price pending_listing_count",
            ("202001", "00601", 100, None),
            ("202002", "601", 200, NAN),
            ("202013", "601", 999, 999),
            ("202101", "10001", None, 2),
            ("202101", "10001", 999, 999),
        ),
    ),
    "sale_periods": fill_missing_columns(
        SALE_COLUMNS,
        records(
            "period_end region property_type median_sale_price homes_sold",
            (date(2020, 3, 31), "Zip Code: 00601", "House", 100, 5),
            (date(2020, 3, 31), "Zip Code: 00601", "Condo", 300, 2),
            (date(2019, 12, 31), "Zip Code: 02134", "House", 400, None),
            (None, "Somewhere", "House", 999, 999),
        ),
    ),
    "home_values": records(
        "regionname city metro countyname d_2020_01_31 d_2020_02_29 d_2021_01_31",
        (601, "Alpha", "Metro A", "County A", 10, 20, None),
        (94105, "Beta", None, "County B", None, NAN, 70),
        (601, "Later", "Later", "Later", 30, None, None),
    ),
    "postal_places": fill_missing_columns(
        POSTAL_COORDINATES,
        records(
            "country_code postal_code place_name admin_code1",
            ("US", "00601", "Alpha", "PR"),
            ("US", "10001", "Gamma", "NY"),
            ("US", "10001", "Gamma East", "NY"),
            ("US", "1000I", "Misprint", "NY"),
            ("DE", "10001", "Delta", "BE"),
            ("GB", "AB1", "Epsilon", "SCT"),
        ),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **SOURCES)


def get_file_mtimes(directory: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def assert_plain_parquet_tables(spark, warehouse_dir: str) -> None:
    for name, row_count in ((STAGING_TABLE, 1), (FACT_TABLE, 4), (DIMENSION_TABLE, 3)):
        assert spark.read.parquet(f"{warehouse_dir}/{name}").count() == row_count
        assert pq.read_table(f"{warehouse_dir}/{name}").num_rows == row_count


def test_appraisals_map_to_first_listed_zip_and_require_count(spark, data_dir):
    assert_rows(
        jobs.appraisal_zip_year(spark, data_dir), [(601, 2020, 40, 200, 90, 50, 150)]
    )


def test_sum_is_zero_for_missing_values_and_null_for_missing_rows(spark, data_dir):
    fact_df = jobs.house_price_fact(spark, data_dir).select(
        "zip",
        "year",
        "value_count_uad",
        "median_sale_price_redfin",
        "homes_sold_redfin",
        "median_list_price_realtor",
        "pending_list_count_realtor",
        "zhvi_usd_dominated_zillow",
    )
    assert_rows(
        fact_df,
        [
            (601, 2020, 40, 200, 7, 150, 0, 20),
            (2134, 2019, None, 400, 0, None, None, None),
            (10001, 2021, None, None, None, None, 2, None),
            (94105, 2021, None, None, None, None, None, 70),
        ],
    )


@pytest.mark.parametrize(
    ("legacy_labels", "names"),
    [(False, ("Metro A", "County A")), (True, ("Alpha", "Metro A"))],
)
def test_zip_dimension_writes_expected_rows(
    spark, data_dir, out_dir, legacy_labels, names
):
    jobs.zip_dimension(spark, data_dir, out_dir, legacy_labels=legacy_labels)
    assert_rows(
        Warehouse(spark, out_dir).read(DIMENSION_TABLE),
        [
            (601, "Alpha", "PR", 1, 1, 1, *names),
            (10001, "Gamma", "NY", 1, 1, 1, None, None),
            (10001, "Gamma East", "NY", 1, 1, 1, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "source", "fault"),
    [
        (jobs.listings_zip_year, "listing_months", (3, "bad_period", "202013")),
        (jobs.sales_zip_year, "sale_periods", (4, "bad_zip", "Somewhere")),
        (jobs.zip_dimension, "postal_places", (4, "bad_zip", "1000I")),
    ],
)
def test_rows_with_invalid_keys_are_quarantined_or_raise_in_strict_mode(
    spark, data_dir, out_dir, job, source, fault
):
    job(spark, data_dir, out_dir)
    rejected_df = Table(spark, f"{out_dir}/rejected/{source}").read()
    assert (
        rejected_df.columns[:-2]
        == spark.read.parquet(f"{data_dir}/{source}.parquet").columns
    )
    assert_rows(rejected_df.select("line_no", "reason", "raw_value"), [fault])
    with pytest.raises(
        InvalidKeyError, match="{} line {}: {} '{}'".format(source, *fault)
    ):
        job(spark, data_dir, out_dir, strict=True)


def test_strict_build_writes_no_tables_if_any_source_has_invalid_key(
    spark, tmp_path, out_dir
):
    trimmed_sources = {
        name: SOURCES[name][:3] for name in ("listing_months", "sale_periods")
    }
    data_dir = write_tables(tmp_path / "data", **SOURCES | trimmed_sources)
    with pytest.raises(InvalidKeyError, match="postal_places"):
        jobs.build_warehouse(spark, data_dir, out_dir, strict=True)
    assert not any(
        table.exists() for table in Warehouse(spark, out_dir).tables.values()
    )


def test_rebuild_is_idempotent_and_reuses_staging(spark, data_dir, out_dir):
    initial_totals = [
        tuple(row) for row in jobs.build_warehouse(spark, data_dir, out_dir).collect()
    ]
    staging_mtimes = get_file_mtimes(f"{out_dir}/{STAGING_TABLE}")
    assert_rows(
        jobs.build_warehouse(spark, data_dir, out_dir, enforce=True), initial_totals
    )
    assert get_file_mtimes(f"{out_dir}/{STAGING_TABLE}") == staging_mtimes
    assert_plain_parquet_tables(spark, out_dir)

    warehouse = Warehouse(spark, out_dir)
    assert warehouse.is_finished()
    warehouse.register_views()
    joined_df = spark.sql(
        f"SELECT city, year FROM {FACT_TABLE} JOIN {DIMENSION_TABLE} USING (zip)"
    )
    assert_rows(joined_df, [("Alpha", 2020), ("Gamma", 2021), ("Gamma East", 2021)])


def test_report_can_read_stored_fact_table(spark, data_dir, empty_dir, out_dir):
    jobs.house_price_fact(spark, data_dir, out_dir)
    report_df = zip_price_growth(spark, empty_dir, warehouse_dir=out_dir)
    assert_matches_sql(report_df, build_statement("zip_price_growth"), data_dir)


def test_restart_reuses_staging_unless_forced(spark, data_dir, out_dir):
    inputs = Inputs.from_tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    failing_expr = F.expr("IF(zip = 94105, raise_error('stopped'), home_value)")
    failing_inputs = replace(
        inputs,
        appraisals=inputs.appraisals.filter("tract = 101"),
        value_cells=inputs.value_cells.withColumn("home_value", failing_expr),
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.build(failing_inputs)
    assert not warehouse.is_finished()
    with pytest.raises(UnreadableTableError):
        warehouse.read(FACT_TABLE)

    for force, action, total in ((False, "kept", 10), (True, "built", 40)):
        assert warehouse.build(inputs, force).actions[STAGING_TABLE] == action
        totals_df = warehouse.read(FACT_TABLE).selectExpr(
            "count(*)", "sum(value_count_uad)"
        )
        assert_rows(totals_df, [(4, total)])
        assert_plain_parquet_tables(spark, out_dir)
        assert warehouse.is_finished()


def test_run_is_incomplete_when_table_fails_quality_gate(
    spark, data_dir, tmp_path, out_dir
):
    jobs.build_warehouse(spark, data_dir, out_dir)
    nan_accuracy_rows = [{**row, "accuracy": NAN} for row in SOURCES["postal_places"]]
    invalid_data_dir = write_tables(
        tmp_path / "data", **SOURCES | {"postal_places": nan_accuracy_rows}
    )
    assert_rows(
        jobs.quality_gate(spark, invalid_data_dir, out_dir),
        [
            (FACT_TABLE, 4, 28, "", "pass"),
            (DIMENSION_TABLE, 3, 8, "accuracy", "all_null_column"),
        ],
    )
    assert not Warehouse(spark, out_dir).is_finished()
    with pytest.raises(
        TableContentError, match="zipcode_table has no value in: accuracy"
    ):
        jobs.zip_dimension(spark, invalid_data_dir, out_dir, enforce=True)
