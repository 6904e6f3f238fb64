"""Tests that tables survive failed writes and scratch data is written to the shared folder."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gablemart.errors import UnreadableTableError
from gablemart.session import run_concurrently, create_report_df
from gablemart.storage.tables import AppendTable, KeyedTable, SnapshotTable, Table
from gablemart.storage.workspace import materialize, scratch_scope, get_shared_folder
from gablemart.streaming.runner import MonthlyLog
from tests.comparing import assert_rows
from tests.planning import get_physical_plan


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_report_df(spark, pairs, "key string, value int")


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose write fails in the last task."""
    value_expr = "IF(id < 7, int(id), raise_error('stopped')) AS value"
    return spark.range(0, 8, 1, 4).selectExpr("string(id) AS key", value_expr)


def test_second_write_overwrites_table(spark, out_dir, rows):
    Table(spark, out_dir).write(rows(("a", 1)))
    Table(spark, out_dir).write(rows(("b", 2)))
    assert_rows(Table(spark, out_dir).read(), [("b", 2)])


def test_failed_write_preserves_previous_version(spark, out_dir, rows, failing):
    table = Table(spark, out_dir)
    table.write(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.write(failing)
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.write(rows(("c", 3))), [("c", 3)])


def test_plain_parquet_readers_see_only_current_version(spark, out_dir, rows, failing):
    def assert_current_row(key: str, value: int) -> None:
        assert_rows(spark.read.parquet(out_dir), [(key, value)])
        assert pq.read_table(out_dir).to_pylist() == [{"key": key, "value": value}]

    table = Table(spark, out_dir)
    table.write(rows(("a", 1)))
    table.write(rows(("b", 2)))
    assert_current_row("b", 2)
    with pytest.raises(Exception, match="stopped"):
        table.write(failing)
    assert_current_row("b", 2)
    table.write(table.read().selectExpr("key", "value + 1 AS value"))
    assert_current_row("b", 3)
    assert_rows(
        spark.read.parquet(f"{table.versions_path}/*_replaced"), [("a", 1), ("b", 2)]
    )


def test_table_without_success_marker_is_treated_as_absent(spark, out_dir, rows):
    writer = rows(("a", 1)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    table = Table(spark, out_dir)
    writer.parquet(table.path)
    writer.parquet(f"{table.versions_path}/000001_stopped")
    with pytest.raises(UnreadableTableError):
        table.read()
    assert table.write_if_absent(lambda: rows(("b", 2)))
    assert_rows(table.read(), [("b", 2)])


def test_committed_table_is_rebuilt_only_when_forced(spark, out_dir, rows):
    Path(out_dir).mkdir(parents=True)
    table = Table(spark, out_dir)
    assert table.write_if_absent(lambda: rows(("a", 1)))
    assert not table.write_if_absent(lambda: pytest.fail("the table was built again"))
    assert table.write_if_absent(lambda: rows(("b", 2)), force=True)
    assert_rows(table.read(), [("b", 2)])


def test_snapshots_are_ordered_by_run_time_and_replaced_by_label(spark, out_dir, rows):
    table = SnapshotTable(spark, out_dir)
    table.write(rows(("a", 2)), datetime(2023, 1, 1, 6, 30))
    table.write(rows(("a", 0)), datetime(2022, 1, 1))
    table.write(rows(("a", 1)), datetime(2022, 1, 1))
    assert_rows(table.read_latest(), [("a", 2)])
    assert_rows(
        table.read_history(),
        [("2022-01-01_00-00-00", "a", 1, False), ("2023-01-01_06-30-00", "a", 2, True)],
    )


def test_latest_snapshot_can_be_empty(spark, out_dir, rows):
    table = SnapshotTable(spark, out_dir)
    table.write(rows(("a", 1)), datetime(2022, 1, 1))
    table.write(rows(), datetime(2023, 1, 1))
    assert_rows(table.read_latest(), [])
    assert_rows(table.read_history().select("is_latest"), [(False,)])


def test_append_is_idempotent_per_label(spark, out_dir, rows):
    table = AppendTable(spark, out_dir)
    for label in ("first", "second", "first"):
        table.append(rows((label, 1)), label)
    assert_rows(table.read(), [("first", 1), ("second", 1)])


def test_monthly_log_prunes_partitions_when_reading_other_batches(spark, out_dir):
    def make_batch(name: str, *months: int | None):
        batch_rows = [(name, month and datetime(2023, month, 15)) for month in months]
        return create_report_df(spark, batch_rows, "name string, at timestamp_ntz")

    new_df = make_batch("new", 2, None)
    log = MonthlyLog(new_df, out_dir, "at")
    log.add(make_batch("empty"), "empty")
    assert_rows(log.around(new_df, "new"), [])
    log.add(make_batch("first", 1, 2), "first")
    log.add(make_batch("second", 2, 3, None), "second")
    log.add(new_df, "new")
    same_month_df = log.around(new_df, "new")
    february = datetime(2023, 2, 15)
    assert_rows(
        same_month_df, [("first", february), ("second", february), ("second", None)]
    )
    assert_rows(log.around(make_batch("empty"), "new"), [])
    assert "PartitionFilters: [month" in get_physical_plan(same_month_df)


def test_upserts_update_delete_and_trigger_compaction(spark, out_dir, rows):
    table = KeyedTable(spark, out_dir, ["key"], max_upserts=2)
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)), "first")
    table.upsert(rows(("a", None), (None, 2)), "second")
    assert_rows(table.read(), [("a", None), ("b", 1), (None, 2)])
    table.upsert(rows(("b", 3)).withColumn(table.REMOVED, F.lit(True)), "third")
    assert len(table.live_paths()) == 1
    table.upsert(rows(("c", 4)), "fourth")
    assert_rows(table.read(), [("a", None), ("c", 4), (None, 2)])
    assert_rows(table.read(only=rows(("c", 0), ("b", 0))), [("c", 4)])


def test_precedence_columns_override_upsert_order(spark, out_dir, rows):
    table = KeyedTable(spark, out_dir, ["key"], ["value"])
    table.upsert(rows(("a", 5), ("b", 1)), "first")
    table.upsert(rows(("a", 4), ("b", 2)), "second")
    assert_rows(table.read(), [("a", 5), ("b", 2)])


def test_scratch_tables_are_written_to_shared_folder(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [("a", 1)])


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    paths_before = set(Path(get_shared_folder(spark)).iterdir())
    with scratch_scope(spark):
        assert_rows(materialize(outer_df), [("a", 1)])
    assert set(Path(get_shared_folder(spark)).iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
