"""Tests that the quality gate distinguishes between failure types."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gablemart.errors import TableContentError, UnreadableTableError
from gablemart.plans.quality.gate import check_rows, check_table, check_tables
from gablemart.plans.steps.storing import readable_sources
from gablemart.storage.tables import AppendTable, KeyedTable, SnapshotTable
from tests.building import NAN, write_tables
from tests.comparing import assert_rows


def store(table_dir, **columns) -> str:
    table_dir.mkdir(exist_ok=True)
    table = pa.table(
        {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(table_dir)


@pytest.mark.parametrize("values", [[1.0], [1.0, 1.0], [None, 1.0]])
def test_passes_with_at_least_one_non_null_row(spark, tmp_path, values):
    check = check_table(spark, store(tmp_path, a=values, b=values), enforce=True)
    assert (check.verdict, check.row_count, check.all_null_columns) == (
        "pass",
        len(values),
        "",
    )


def test_empty_table_fails(spark, tmp_path):
    check = check_table(spark, store(tmp_path, a=[]))
    assert (check.verdict, check.column_count, check.all_null_columns) == (
        "empty",
        1,
        "",
    )
    with pytest.raises(TableContentError, match="has no rows"):
        check.enforce()


def test_reports_all_null_columns_with_special_characters_in_names(spark, tmp_path):
    columns = {"Zip": [None, None], "kept": [1.0, None], "it's a.`b`": [NAN, None]}
    check = check_table(spark, store(tmp_path, **columns))
    assert (check.verdict, check.all_null_columns) == (
        "all_null_column",
        "it's a.`b`,zip",
    )


def test_merges_rows_and_schemas_across_part_files(spark, tmp_path):
    store(tmp_path, a=[None])
    check = check_table(spark, store(tmp_path, a=[1.0], b=[None]))
    assert (check.row_count, check.column_count, check.all_null_columns) == (2, 2, "b")


def test_unreadable_tables_do_not_abort_other_checks(spark, tmp_path):
    names = ("good", "stray_file", "bad_page", "empty_folder", "missing")
    for name in names[:3]:
        store(tmp_path / name, a=[float(n) for n in range(500)])
    (tmp_path / "empty_folder").mkdir()
    # Simulate corruption in these two tables.
    (tmp_path / "stray_file" / "part-9.parquet").write_text("not a table")
    part_file = tmp_path / "bad_page" / "part-0.parquet"
    part_file.write_bytes(
        part_file.read_bytes()[:4] + b"\xff" * 60 + part_file.read_bytes()[64:]
    )

    checks = check_tables(spark, [str(tmp_path / name) for name in names])
    assert [check.verdict for check in checks] == ["pass"] + ["unreadable"] * 4
    assert [check.row_count for check in checks] == [500] + [None] * 4
    with pytest.raises(UnreadableTableError, match="missing cannot be read"):
        checks[-1].enforce()


@pytest.mark.parametrize(
    ("add", "live_rows"),
    [
        (lambda args, df, n: AppendTable(*args).append(df, f"load-{n}"), 25),
        (lambda args, df, n: KeyedTable(*args, ["id"]).upsert(df, f"load-{n}"), 13),
        (
            lambda args, df, n: SnapshotTable(*args).write(
                df, datetime(2020, min(n, 2), 1)
            ),
            15,
        ),
    ],
    ids=["append", "keyed", "snapshots"],
)
def test_checks_every_live_write(spark, out_dir, add, live_rows):
    for batch_id, id_range in enumerate([(0, 10), (2, 12), (8, 13)], start=1):
        add((spark, out_dir), spark.range(*id_range, 1, 1), batch_id)
    check = check_table(spark, out_dir)
    assert (check.verdict, check.row_count) == ("pass", live_rows)

    # Simulate corruption in the first write.
    next(Path(out_dir).glob("000001_*/*.parquet")).write_text("not a table")
    assert check_table(spark, out_dir).verdict == "unreadable"


def test_table_is_unreadable_when_its_only_write_failed(spark, out_dir):
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS a")
    with pytest.raises(Exception, match="stopped"):
        AppendTable(spark, out_dir).append(failing_df, "first")
    assert check_table(spark, out_dir).verdict == "unreadable"


def test_unrelated_errors_propagate(spark):
    with pytest.raises(Exception, match="unrelated"):
        check_rows(
            "table",
            lambda: spark.range(1).selectExpr("int(raise_error('unrelated')) AS a"),
        )


def test_detects_corrupt_source_before_build(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    (tmp_path / "tract_zip.parquet").write_text("not a table")
    assert_rows(
        readable_sources(spark, data_dir).filter("NOT is_readable"),
        [("tract_zip", False)],
    )
