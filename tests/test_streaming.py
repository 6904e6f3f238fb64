"""Tests that streaming results match batch results regardless of order, batching or restarts."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gablemart.catalog import JOBS
from gablemart.sources.folders import open_file
from gablemart.sources.tables import FILES_PER_BATCH_SETTING
from gablemart.statements import build_statement
from gablemart.storage.tables import AppendTable, CommitFolder
from gablemart.streaming.landing import LandingArea
from tests.building import add_file, make_arrow_table, records
from tests.comparing import assert_matches_sql, assert_rows

STREAMED_TABLES = {
    "stream_sales_zip_year": ["sale_periods"],
    "stream_feed_monitor": ["sale_periods"],
    "stream_dedup_sales": ["sale_periods"],
    "stream_latest_listing": ["listing_months"],
    "stream_price_drop_alerts": ["listing_months"],
    "stream_appraisal_remap": ["appraisals"],
    "stream_sales_listing_match": ["sale_periods", "listing_months"],
    "ingest_new_files": ["raw_files"],
}

PARTS = 3


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_after_failure(
    spark, awkward_dir, tmp_path, out_dir, setting, monkeypatch, name
):
    setting(FILES_PER_BATCH_SETTING, 1)
    data_dir = tmp_path / "data"
    for table in ("tract_map", "tract_zip"):
        add_file(data_dir, table, pq.read_table(f"{awkward_dir}/{table}.parquet"))

    def add_input_files(part: int) -> None:
        for table in STREAMED_TABLES[name]:
            add_file(
                data_dir,
                table,
                pq.read_table(f"{awkward_dir}/{table}.parquet")[part::PARTS],
            )

    original_write = CommitFolder._write

    def fail_after_write(*args):
        original_write(*args)
        raise InterruptedError

    add_input_files(0)
    JOBS[name](spark, str(data_dir), out_dir)
    add_input_files(1)
    add_input_files(2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitFolder, "_write", fail_after_write)
        JOBS[name](spark, str(data_dir), out_dir)
    JOBS[name](spark, str(data_dir), out_dir)

    output_files = set(Path(out_dir).rglob("*.parquet"))
    assert_matches_sql(
        JOBS[name](spark, str(data_dir), out_dir), build_statement(name), awkward_dir
    )
    assert set(Path(out_dir).rglob("*.parquet")) == output_files


def test_alert_is_raised_updated_retracted_and_raised_again(spark, tmp_path, out_dir):
    steps = [
        ("202002", 1, 80, []),
        ("202001", 2, 100, [(80, 100)]),
        ("202002", 4, 70, [(70, 100)]),
        ("202002", 3, 99, [(70, 100)]),
        ("202001", 5, None, []),
        ("202001", 6, 90, [(70, 90)]),
    ]
    for month, day, price, expected in steps:
        columns = "postal_code month_date_yyyymm landed_at median_listing_price"
        rows = records(columns, ("417", month, datetime(2021, 1, day), price))
        data_dir = add_file(
            tmp_path / "data",
            "listing_months",
            make_arrow_table("listing_months", rows),
        )
        alerts_df = JOBS["stream_price_drop_alerts"](spark, data_dir, out_dir)
        assert_rows(alerts_df.select("price", "previous_price"), expected)


def test_every_appraisal_value_is_mapped_or_rejected(spark, awkward_dir, out_dir):
    mapped_df = JOBS["stream_appraisal_remap"](spark, awkward_dir, out_dir)
    rejected_df = AppendTable(spark, f"{out_dir}/rejected/appraisals").read()
    appraisals_df = JOBS["appraisals_with_value"](spark, awkward_dir)
    assert mapped_df.count() + rejected_df.count() == appraisals_df.count()
    assert_rows(
        rejected_df.select("reason").distinct(), [("no_2010_tract",), ("no_zip",)]
    )


@pytest.mark.parametrize(
    ("replace", "landed"),
    [
        (False, [None, b"third", b"third", b"second"]),
        (True, [None, b"third", b"\0\xff", b"\0\xff"]),
    ],
)
def test_fetch_time_determines_which_file_version_lands(
    spark, tmp_path, out_dir, replace, landed
):
    area = LandingArea(spark, out_dir, replace)
    downloads = [(1, b"cut", 9), (3, b"third", 5), (4, b"\0\xff", 2), (2, b"second", 6)]
    for (day, content, length), expected in zip(downloads, landed):
        rows = records(
            "file_id feed file_name fetched_at content content_length",
            (day, "tract_map", "a.txt", datetime(2023, 1, day), content, length),
        )
        area.ingest(
            add_file(
                tmp_path / "data", "raw_files", make_arrow_table("raw_files", rows)
            )
        )
        assert_rows(area.files().select("content"), [(expected,)] if expected else [])


def download(
    path: Path, content: bytes, mtime: float, announced: int | None = None
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))
    if announced:
        Path(f"{path}.size").write_text(str(announced))


def read_landed_files(area: LandingArea) -> dict[str, bytes]:
    return {
        file.file_name: open_file(file.uri).read() for file in area.files().collect()
    }


def test_ingests_files_from_directory(spark, tmp_path, out_dir, caplog):
    for name, content, mtime in (
        ("tract_map/a b.txt", b"old", 1.6e9),
        ("tract_map/february/a b.txt", b"new", 1.7e9),
        ("sale_periods/b.gz", b"published long ago", 1e9),
    ):
        download(tmp_path / "downloads" / name, content, mtime)
        LandingArea(spark, out_dir).ingest(str(tmp_path / "downloads"))
    assert "1 files have no .size file" in caplog.text
    for replace, expected in ((False, b"old"), (True, b"new")):
        area = LandingArea(spark, out_dir, replace)
        area.ingest(str(tmp_path / "downloads"))
        assert read_landed_files(area) == {
            "a b.txt": expected,
            "b.gz": b"published long ago",
        }
    assert (
        len(area.log.labels())
        == len(list(Path(out_dir).glob("landing_files/*/*/*")))
        == 3
    )


def test_truncated_download_does_not_block_retry(spark, tmp_path, out_dir):
    area = LandingArea(spark, out_dir)
    for content, mtime in ((b"cut", 1.6e9), (b"cut short", 1.7e9)):
        download(tmp_path / "downloads/tract_map/a.txt", content, mtime, announced=9)
        area.ingest(str(tmp_path / "downloads"))
    assert_rows(
        area.statuses().select("byte_count", "status"),
        [(3, "incomplete"), (9, "landed")],
    )
    assert read_landed_files(area) == {"a.txt": b"cut short"}


def test_overwritten_file_takes_effect_only_in_replace_mode(spark, tmp_path, out_dir):
    def load_index_value(replace: bool) -> float:
        fact_df = JOBS["warehouse_from_raw_files"](
            spark, f"{tmp_path}/in", out_dir, replace=replace
        )
        (row,) = fact_df.collect()
        return row.zhvi_usd_dominated_zillow

    header = b"regionname,city,metro,countyname,2020-01-31\n"
    path = tmp_path / "in/home_values/a"
    download(path, header + b"7,,,,100", 1.6e9)
    assert load_index_value(replace=True) == 100
    download(path, header + b"7,,,,200", 1.7e9)
    assert load_index_value(replace=False) == 100
    assert load_index_value(replace=True) == 200


def test_replacing_downloads_reports_all_change_types(spark, tmp_path, out_dir):
    header = b"regionname,city,metro,countyname,2020-01-31\n"
    feed_dir = tmp_path / "in/home_values"
    download(feed_dir / "a", header + b"1,,,,10\n2,,,,20", 1.6e9)
    download(feed_dir / "_b", header + b"3,,,,30", 1.6e9)
    download(feed_dir / "c", header + b"5,,,,50", 1.6e9)
    JOBS["warehouse_from_raw_files"](spark, f"{tmp_path}/in", out_dir)

    # A revised file, a synthetic error page, and a truncated download.
    download(feed_dir / "a", header + b"1,,,,10\n2,,,,21\n4,,,,40", 1.7e9)
    download(feed_dir / "_b", b"<html>try later</html>", 1.7e9)
    download(feed_dir / "c", header + b"5,,,,5", 1.7e9, announced=999)
    changes_df = JOBS["warehouse_replace_downloads"](spark, f"{tmp_path}/in", out_dir)
    assert_rows(
        changes_df.select("zip", "zhvi_usd_dominated_zillow", "change_type"),
        [
            (1, 10, "unchanged"),
            (2, 21, "changed"),
            (3, None, "removed"),
            (4, 40, "added"),
            (5, 50, "unchanged"),
        ],
    )


def test_empty_landing_area_can_be_reopened(spark, empty_dir, out_dir):
    LandingArea(spark, out_dir).ingest(empty_dir)
    assert_rows(LandingArea(spark, out_dir).records()["appraisals"], [])


def test_file_is_decoded_once_across_modes_and_failures(
    spark, tmp_path, out_dir, monkeypatch
):
    def read_tract_ids(replace: bool) -> list[int]:
        rows = LandingArea(spark, out_dir, replace).records()["tract_map"].collect()
        return sorted(row.geoid_tract_20 for row in rows)

    def fail_on_sales_append(table, *args):
        if table.path.endswith("sale_periods"):
            raise OSError("stopped")
        original_append(table, *args)

    header = b"geoid_tract_20|geoid_tract_10\n"
    original_append = AppendTable.append
    downloads = [
        ("tract_map", name, header + b"%d|0" % n)
        for n, name in enumerate("abb", start=1)
    ]
    raw_files = make_arrow_table(
        "raw_files", records("feed file_name content", *downloads)
    )
    LandingArea(spark, out_dir).ingest(
        add_file(tmp_path / "data", "raw_files", raw_files)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(AppendTable, "append", fail_on_sales_append)
        read_tract_ids(replace=False)

    assert (read_tract_ids(replace=True), read_tract_ids(replace=False)) == (
        [1, 3],
        [1, 2],
    )
    decoded_paths = Path(out_dir).glob("landing*_decoded/tract_map/*/*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in decoded_paths) == 3
