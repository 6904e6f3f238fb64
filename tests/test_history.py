"""Tests that incrementally updated tables match a full rebuild."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gablemart.operators.profile import diff_measures
from gablemart.plans.history.deliveries import split_into_batches
from gablemart.plans.history.refresh import (
    MONTHLY_CUTOFFS,
    IncrementalFactTable,
    fact_monthly_refresh,
)
from gablemart.plans.history.revisions import CurrentSales, listing_revision_history
from gablemart.plans.history.snapshots import write_snapshot_history
from gablemart.session import create_report_df
from gablemart.sources.tables import read_input
from gablemart.statements import build_statement
from gablemart.storage.tables import KeyedTable, Table
from tests.awkward import TIMES
from tests.building import add_file, make_arrow_table, records, write_tables
from tests.comparing import assert_matches_sql, assert_rows
from tests.planning import get_physical_plan


def test_interrupted_refresh_resumes_without_double_counting(
    spark, awkward_dir, out_dir, monkeypatch
):
    upsert = KeyedTable.upsert

    def upsert_then_interrupt(*args):
        upsert(*args)
        raise InterruptedError

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(KeyedTable, "upsert", upsert_then_interrupt)
            fact_monthly_refresh(spark, awkward_dir, out_dir)
    for _ in range(2):
        resumed_df = fact_monthly_refresh(spark, awkward_dir, out_dir, enforce=True)
        assert_matches_sql(
            resumed_df, build_statement("fact_monthly_refresh"), awkward_dir
        )


def test_monthly_batch_writes_only_affected_rows(spark, tmp_path, out_dir):
    may, june, july = (datetime(2022, month, 1) for month in (5, 6, 7))
    sales = records(
        "region period_end median_sale_price last_updated",
        ("Zip: 1", date(2016, 1, 31), 10, may),
        ("Zip: 1", date(2016, 2, 29), 20, may),
        ("Zip: 2", date(2016, 1, 31), 50, may),
        ("Zip: 1", date(2016, 3, 31), 60, june),
        ("Zip: 2", date(2016, 3, 31), 99, july),
    )
    data_dir = write_tables(tmp_path / "data", sale_periods=sales)
    fact = IncrementalFactTable(spark, out_dir)
    fact.catch_up(data_dir, [june], closed_only=True)
    fact.catch_up(data_dir, [june, july], closed_only=True)
    columns = ["zip", "median_sale_price_redfin", "last_batch"]
    assert_rows(fact.read().select(columns), [(1, 30.0, 1), (2, 50.0, 0)])
    assert spark.read.parquet(fact.table.live_paths()[-1]).count() == 1

    backdated_sale = sales[2] | {"median_sale_price": 70}
    write_tables(tmp_path / "data", sale_periods=[sales[2], backdated_sale, sales[4]])
    fact.catch_up(data_dir, [june, july], closed_only=True)
    assert_rows(fact.read().select(columns), [(2, 60.0, 0)])


def test_incremental_runs_merge_new_and_backdated_files(spark, tmp_path, out_dir):
    data_path = tmp_path / "data"
    late = datetime(2023, 2, 9)
    early = datetime(2021, 1, 1)
    for table in ("appraisals", "tract_map", "tract_zip", "home_values"):
        data_dir = add_file(data_path, table, make_arrow_table(table, []))

    def add_source_files(*rows: tuple) -> None:
        sales = [
            (n, f"Zip: {z}", date(2020, 3, 31), value, ts) for n, z, value, ts in rows
        ]
        listings = [(n, str(z), "202003", value, ts) for n, z, value, ts in rows]
        for table, columns, table_rows in (
            ("sale_periods", "region period_end homes_sold last_updated", sales),
            (
                "listing_months",
                "postal_code month_date_yyyymm pending_ratio landed_at",
                listings,
            ),
        ):
            add_file(
                data_path,
                table,
                make_arrow_table(table, records(f"line_no {columns}", *table_rows)),
            )

    add_source_files((1, 7, 1, early), (2, 7, 10, late))
    fact_monthly_refresh(spark, data_dir, out_dir)
    add_source_files((3, 7, 100, early), (4, 8, 5, late), (5, 9, 2, early))
    home_values = records("regionname d_2020_12_31", (7, 300))
    add_file(data_path, "home_values", make_arrow_table("home_values", home_values))
    refreshed_df = fact_monthly_refresh(spark, data_dir, out_dir)
    assert_matches_sql(refreshed_df, build_statement("fact_monthly_refresh"), data_dir)

    paths_before = set(Path(out_dir).rglob("*"))
    fact_monthly_refresh(spark, data_dir, out_dir)
    assert set(Path(out_dir).rglob("*")) == paths_before
    cutoffs = [*MONTHLY_CUTOFFS, datetime(2023, 2, 1)]
    extra_cutoff_df = fact_monthly_refresh(spark, data_dir, out_dir, cutoffs)
    assert_rows(
        extra_cutoff_df.select(
            "zip", "homes_sold_redfin", "pending_ratio_realtor", "last_batch"
        ),
        [(7, 111, 37, 4), (8, 5, 5, 4), (9, 2, None, 0)],
    )


def test_large_merge_distributes_keys_across_tasks(
    spark, tmp_path, out_dir, monkeypatch
):
    rows_per_task = 50
    upsert = KeyedTable.upsert
    plans = {}

    def capture_plan_and_upsert(table, changes, label):
        plans[label] = get_physical_plan(changes)
        upsert(table, changes, label)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    for limit_name in ("SUBTOTALS_PER_TASK", "MAX_BROADCAST_KEYS"):
        monkeypatch.setattr(
            f"gablemart.plans.history.refresh.{limit_name}", rows_per_task
        )
    fact = IncrementalFactTable(spark, out_dir)
    all_zips = range(3 * rows_per_task * spark.sparkContext.defaultParallelism)
    for zips, price in ((all_zips, 100.0), (all_zips[::2], 200.0)):
        data_dir = write_tables(
            tmp_path / "data",
            home_values=records(
                "regionname d_2020_12_31", *((n, price + n) for n in zips)
            ),
        )
        fact.catch_up(data_dir, [], closed_only=False)
        result_df = fact.read().select("zip", "zhvi_usd_dominated_zillow")
        assert_rows(result_df, [(n, price + n) for n in zips])

        part_files = Path(fact.table.live_paths()[-1].removeprefix("file:")).glob(
            "*.parquet"
        )
        assert (
            max(pq.read_metadata(file).num_rows for file in part_files)
            < 2 * rows_per_task
        )
        after_shuffle, _, before_shuffle = plans["batch-0"].partition("Exchange")
        assert "partial_sum" in after_shuffle and "partial_sum" not in before_shuffle
        assert "BroadcastHashJoin [zip" not in plans["batch-0"]


def test_sales_upsert_handles_out_of_order_duplicate_and_failed_loads(
    spark, awkward_dir, out_dir
):
    sales_df = read_input(spark, awkward_dir, "sale_periods")
    batches = split_into_batches(
        sales_df, "last_updated", [datetime(2022, 2, 1), datetime(2022, 11, 1)]
    )
    current_sales = CurrentSales(spark, out_dir)
    for batch_id in (2, 0, 1, 0):
        current_sales.load(batches[batch_id], f"load-{batch_id}")
    with pytest.raises(Exception, match="stopped"):
        current_sales.load(
            sales_df.withColumn("region", F.expr("string(raise_error('stopped'))")),
            "bad",
        )
    assert_matches_sql(
        current_sales.table.read(),
        build_statement("sales_revision_upsert"),
        awkward_dir,
    )

    rejected_df = Table(spark, f"{out_dir}/rejected/sale_revisions/load-2").read()
    reasons = [("no_period_end",), ("no_property_type",), ("no_table_id",)]
    assert_rows(rejected_df.select("reason").distinct(), reasons)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_listing_files_are_merged_into_history(
    spark, awkward_dir, tmp_path, out_dir, order
):
    listings = pq.read_table(f"{awkward_dir}/listing_months.parquet")
    for batch_id in order:
        in_batch = pc.field("landed_at").isin(
            sorted(TIMES)[3 * batch_id : 3 * batch_id + 3]
        )
        data_dir = add_file(
            tmp_path / "data", "listing_months", listings.filter(in_batch)
        )
        listing_revision_history(spark, data_dir, out_dir)
    rerun_df = listing_revision_history(spark, data_dir, out_dir)
    assert_matches_sql(
        rerun_df, build_statement("listing_revision_history"), awkward_dir
    )


def test_write_snapshot_history_is_idempotent(spark, awkward_dir, out_dir):
    write_snapshot_history(spark, awkward_dir, out_dir)
    rerun_df = write_snapshot_history(spark, awkward_dir, out_dir)
    assert_matches_sql(rerun_df, build_statement("write_snapshot_history"), awkward_dir)


def test_diff_ignores_rounding_errors_and_reports_removed_keys(spark):
    schema = "key int, value double"
    old_df = create_report_df(
        spark, [(1, 1.0), (2, 1.0), (3, None), (4, None), (5, 5.0)], schema
    )
    new_df = create_report_df(
        spark, [(1, 1 + 1e-12), (2, 1.001), (3, 0.0), (4, None), (6, 6.0)], schema
    )
    assert_rows(
        diff_measures(old_df, new_df, ["key"]).drop("measure"),
        [
            (2, "changed", 1.0, 1.001),
            (3, "changed", None, 0.0),
            (5, "removed", 5.0, None),
            (6, "added", None, 6.0),
        ],
    )
