"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gablemart.catalog import JOBS
from gablemart.operators.joins import lookup_join
from gablemart.operators.ordering import first_per_key
from gablemart.plans.series.comparisons import comoving_zips, top_appreciating_zips
from gablemart.plans.series.paths import (
    value_drawdown,
    value_gap_fill,
    value_rolling_stats,
)
from gablemart.plans.warehouse import yearly
from gablemart.plans.warehouse.fact import build_yearly_fact
from gablemart.plans.warehouse.inputs import Inputs, listing_rows
from gablemart.sources.tables import read_input
from gablemart.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.planning import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, from last to first."""
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffle_keys]


def test_appraisals_use_filter_pushdown_and_aggregate_before_joins(spark, sample_dir):
    inputs = Inputs.from_tables(spark, sample_dir)
    plan = get_physical_plan(
        yearly.aggregate_yearly_appraisals(
            inputs.appraisals, inputs.tract_map, inputs.tract_zip
        )
    )
    (scan,) = re.findall(r"FileScan.*appraisals.*", plan)
    assert (
        "EqualTo(purpose,Both)" in scan
        and "In(seriesid" in scan
        and "statepostal" not in scan
    )
    assert "tract, year" in get_shuffle_keys(plan)


def test_sales_are_parsed_once_and_shuffled_once(spark, sample_dir):
    plan = get_physical_plan(
        yearly.aggregate_yearly_sales(read_input(spark, sample_dir, "sale_periods"))
    )
    assert plan.count("regexp_extract") == 1
    assert get_shuffle_keys(plan) == ["zip, year"]


def test_fact_table_shuffles_each_source_once(spark, sample_dir):
    plan = get_physical_plan(build_yearly_fact(Inputs.from_tables(spark, sample_dir)))
    assert get_shuffle_keys(plan).count("zip, year") == 4


@pytest.mark.parametrize(
    ("job", "table", "widths"),
    [
        ("build_warehouse", "sale_periods", [17]),
        ("build_warehouse", "listing_months", [2, 19]),
        ("zip_dimension", "home_values", [5]),
        ("write_snapshot_history", "sale_periods", [11]),
        ("snapshot_diff", "sale_periods", [11]),
    ],
)
def test_source_is_scanned_once(spark, sample_dir, monkeypatch, job, table, widths):
    """Only listings need a second scan, which reads the two columns that identify footer rows."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(JOBS[job](spark, sample_dir)))
    read_schemas = re.findall(
        rf"FileScan.*/{table}\.parquet.*ReadSchema: (.*)", "\n".join(plans)
    )
    assert sorted(schema.count(":") for schema in read_schemas) == widths


def test_footers_are_dropped_without_shuffling_listings(
    spark, sample_dir, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", 5000)
    monkeypatch.setattr("gablemart.operators.joins.SMALL_SIDE_BYTES", 5000)
    listings_df = listing_rows(spark, sample_dir)
    assert get_shuffle_keys(get_physical_plan(listings_df)) == []
    assert_matches_sql(listings_df, build_statement("listing_rows"), sample_dir)


def test_large_lookup_is_not_broadcast(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", 5000)
    monkeypatch.setattr("gablemart.operators.joins.SMALL_SIDE_BYTES", 5000)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10**6), spark.range(10**5), ["id"])
    )


def test_first_per_key_applies_group_limit_before_shuffle(spark, sample_dir):
    deduplicated_df = first_per_key(
        read_input(spark, sample_dir, "tract_zip"), ["zip"], ["line_no"]
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(deduplicated_df)
    )


@pytest.mark.parametrize("job", [value_gap_fill, value_rolling_stats, value_drawdown])
def test_time_series_is_shuffled_as_one_row(spark, sample_dir, job):
    assert get_shuffle_keys(get_physical_plan(job(spark, sample_dir))) == ["zip"]


def test_unused_month_columns_are_pruned(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema.*", get_physical_plan(top_appreciating_zips(spark, sample_dir))
    )
    assert set(re.findall(r"d_\d{4}_(\d\d)", read_schema)) == {"12"}


def test_metro_tiles_are_distributed_across_tasks(spark, sample_dir, as_on_a_cluster):
    assert "metro, low, high" in get_shuffle_keys(
        get_physical_plan(comoving_zips(spark, sample_dir))
    )
