"""Tests that the published directories expose a single complete, valid release."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gablemart.errors import TableContentError
from gablemart.plans.warehouse.releases import publish_release
from gablemart.plans.warehouse.store import DIMENSION_TABLE, FACT_TABLE
from gablemart.storage import files
from tests.building import write_tables
from tests.comparing import assert_rows
from tests.test_warehouse import SOURCES


@pytest.fixture
def release(tmp_path):
    """Return a function that writes a data directory with optional row limits per source."""

    def write_sources(name: str, **row_limits: int) -> str:
        return write_tables(
            tmp_path / name, **{t: SOURCES[t][: row_limits.get(t)] for t in SOURCES}
        )

    return write_sources


def count_stored_rows(out_dir: str) -> list[int]:
    table_files = (
        Path(out_dir, name).rglob("*.parquet") for name in (FACT_TABLE, DIMENSION_TABLE)
    )
    return [
        sum(pq.read_metadata(path).num_rows for path in paths) for paths in table_files
    ]


def test_publishes_only_valid_releases_without_duplicating_rows(
    spark, release, out_dir
):
    assert_rows(
        publish_release(spark, release("no_sales", sale_periods=0), out_dir),
        [
            (1, FACT_TABLE, "all_null_column", "held", None, None, None),
            (1, DIMENSION_TABLE, "pass", "held", None, None, None),
        ],
    )
    assert count_stored_rows(out_dir) == [0, 0]
    for release_no in (2, 3):
        assert_rows(
            publish_release(spark, release("whole"), out_dir),
            [
                (release_no, FACT_TABLE, "pass", "published", release_no, 4, 7),
                (release_no, DIMENSION_TABLE, "pass", "published", release_no, 3, None),
            ],
        )
    with pytest.raises(TableContentError, match="has no rows"):
        publish_release(
            spark, release("no_places", postal_places=0), out_dir, enforce=True
        )
    assert count_stored_rows(out_dir) == [4, 3]
    assert pq.read_table(f"{out_dir}/{FACT_TABLE}").num_rows == 4


@pytest.mark.parametrize(
    "side", [0, 1], ids=["before_the_old_leaves", "before_the_new_arrives"]
)
def test_restart_completes_partially_published_release(
    spark, release, out_dir, monkeypatch, side
):
    publish_release(spark, release("whole"), out_dir)
    original_rename = files.rename

    def fail_on_dimension_rename(session, *paths):
        if paths[side] == f"{out_dir}/{DIMENSION_TABLE}":
            raise OSError("stopped")
        original_rename(session, *paths)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", fail_on_dimension_rename)
        publish_release(
            spark, release("smaller", sale_periods=1, postal_places=1), out_dir
        )

    restart_df = publish_release(spark, release("no_sales", sale_periods=0), out_dir)
    assert_rows(
        restart_df.drop("verdict"),
        [(3, FACT_TABLE, "held", 2, 3, 5), (3, DIMENSION_TABLE, "held", 2, 1, None)],
    )
    assert count_stored_rows(out_dir) == [3, 1]
