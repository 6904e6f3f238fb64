"""Tests that compare the raw file jobs with a simple reference parser on the sample files."""

import re
from collections import Counter
from math import isclose
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gablemart.functions.cells import NULL_MARKERS
from gablemart.plans.steps.rows import index_file_headings
from gablemart.plans.warehouse.jobs import (
    warehouse_from_raw_files,
    warehouse_replace_downloads,
)
from gablemart.plans.warehouse.store import (
    DIMENSION_TABLE,
    FACT_TABLE,
    STAGING_TABLE,
    Warehouse,
)
from gablemart.sources import inspection, scans
from gablemart.sources.feeds import FEEDS
from gablemart.sources.tables import (
    LISTING_COLUMNS,
    POSTAL_COORDINATES,
    POSTAL_NAMES,
    SALE_COLUMNS,
)
from gablemart.statements import build_statement
from tests.building import add_file, write_tables
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tests.slow_reader import ParsedFile, day, integer, number, read_files, text, whole

COLUMN_PARSERS = {
    "appraisals": dict(
        tract=integer, seriesid=text, purpose=text, year=integer, value=number
    ),
    "tract_map": dict(
        geoid_tract_20=integer, geoid_tract_10=integer, arealand_shared=number
    ),
    "tract_zip": dict(tract=whole, zip=whole, res_ratio=number),
    "listing_months": dict(month_date_yyyymm=text, postal_code=text, zip_name=text)
    | dict.fromkeys((*LISTING_COLUMNS, "quality_flag"), number),
    "sale_periods": dict(period_end=day, region=text, property_type=text)
    | dict.fromkeys(SALE_COLUMNS, number),
    "home_values": dict(regionname=integer, city=text, metro=text, countyname=text),
    "postal_places": dict.fromkeys(POSTAL_NAMES, text)
    | dict.fromkeys(POSTAL_COORDINATES, number),
}


@pytest.fixture(scope="module")
def files(large_sample_dir) -> list[ParsedFile]:
    return list(read_files(large_sample_dir))


def filter_valid_files(files: list[ParsedFile], *feeds: str) -> list[ParsedFile]:
    return [
        file for file in files if file.status == "ok" and file.download["feed"] in feeds
    ]


@pytest.mark.parametrize(
    ("scan", "feed", "kept"),
    [
        (scans.scan_delimited, "tract_map", slice(None)),
        (scans.scan_gzip_tsv, "sale_periods", slice(None)),
        (scans.scan_zip_csv, "appraisals", slice(None)),
        (scans.scan_headerless, "postal_places", slice(None)),
        (scans.scan_csv_with_footer, "listing_months", slice(-1)),
    ],
)
def test_text_scans(spark, large_sample_dir, files, scan, feed, kept):
    rows = [
        row
        for file in filter_valid_files(files, feed)
        for row in file.typed(**COLUMN_PARSERS[feed])[kept]
    ]
    assert_rows(scan(spark, large_sample_dir), [tuple(row.values()) for row in rows])


def test_workbook_scan(spark, large_sample_dir, files):
    rows_per_file = (
        file.typed(**COLUMN_PARSERS["tract_zip"])
        for file in filter_valid_files(files, "tract_zip")
    )
    rows = [tuple(row.values()) for rows in rows_per_file for row in rows]
    assert_rows(
        scans.scan_xlsx(spark, large_sample_dir),
        [r for r in rows if set(r[2:]) != {None}],
    )


def test_wide_scan(spark, large_sample_dir, files):
    expected = [
        (file_id, row_no, day(column_name), *region_fields, value)
        for file in filter_valid_files(files, "home_values")
        for file_id, row_no, *region_fields in (
            r.values() for r in file.typed(**COLUMN_PARSERS["home_values"])
        )
        for column_name in set(filter(day, file.header))
        if (value := number(file.cell(row_no, column_name))) is not None
    ]
    assert_rows(scans.scan_wide_csv(spark, large_sample_dir), expected)


def test_column_headers(spark, large_sample_dir, files):
    expected = [
        (file.download["file_id"], column_no, column_name, day(column_name))
        for file in filter_valid_files(files, "home_values")
        for column_no, column_name in enumerate(file.header, start=1)
    ]
    assert_rows(index_file_headings(spark, large_sample_dir), expected)


def test_audit(spark, large_sample_dir, files):
    audit_df = inspection.raw_file_audit(spark, large_sample_dir)
    expected = [
        (f.download["file_id"], f.status, ",".join(f.missing) or None) for f in files
    ]
    assert_rows(audit_df.drop("feed", "file_name"), expected)


def test_null_marker_counts(spark, large_sample_dir, files):
    cell_counts, file_counts = Counter(), Counter()
    for file in filter_valid_files(files, *set(FEEDS) - {"tract_zip"}):
        feed = file.download["feed"]
        cells = [
            (feed, c, file.cell(row, c))
            for row in file.records
            for c in FEEDS[feed].needed
        ]
        markers = [cell for cell in cells if cell[-1] in NULL_MARKERS]
        cell_counts.update(markers)
        file_counts.update(set(markers))
    expected = [
        (*marker, count, file_counts[marker]) for marker, count in cell_counts.items()
    ]
    assert_rows(inspection.normalize_missing(spark, large_sample_dir), expected)


def inferred_type(cells: list[str | None]) -> str | None:
    if not cells:
        return None
    if all(re.fullmatch(r" *[+-]?[0-9]+ *", cell or "") for cell in cells):
        return "bigint"
    return (
        "double" if all(c is None or number(c) is not None for c in cells) else "string"
    )


def test_inferred_schemas(spark, large_sample_dir, files):
    expected = []
    for file in files:
        file_id = file.download["file_id"]
        feed = file.download["feed"]
        if feed in ("tract_zip", "postal_places"):
            continue
        for index, name in enumerate(file.header):
            cells = [
                text(row[index]) if index < len(row) else None
                for row in file.records.values()
            ]
            expected.append(
                (
                    file_id,
                    index + 1,
                    feed,
                    name,
                    cells.count(None),
                    inferred_type(cells),
                )
            )
    assert_rows(inspection.infer_file_schemas(spark, large_sample_dir), expected)


def build_expected_tables(
    files: list[ParsedFile], last: bool = False
) -> dict[str, list[dict]]:
    """Build source tables from the first (or ``last``) complete download per feed and file name."""
    selected_files = {}
    sorted_files = sorted(
        files, key=lambda f: (f.download["fetched_at"], f.download["file_id"])
    )
    for file in reversed(sorted_files) if last else sorted_files:
        if file.status != "incomplete":
            selected_files.setdefault(
                (file.download["feed"], file.download["file_name"]), file
            )
    tables = {feed: [] for feed in FEEDS}
    for (feed, file_name), file in sorted(selected_files.items()):
        for row in file.typed(**COLUMN_PARSERS[feed]) if file.status == "ok" else []:
            monthly_values = {
                f"d_{column_name.replace('-', '_')}": number(
                    file.cell(row["row_no"], column_name)
                )
                for column_name in filter(day, file.header)
            }
            tables[feed].append(row | monthly_values | {"source_file": file_name})
    return tables


def test_warehouse_from_raw_files_matches_warehouse_from_tables(
    spark, large_sample_dir, files, tmp_path, out_dir
):
    tables_dir = write_tables(tmp_path / "tables", **build_expected_tables(files))
    downloads = pq.read_table(f"{large_sample_dir}/raw_files.parquet")
    for batch in (downloads[::2], downloads[1::2]):
        data_dir = add_file(tmp_path / "downloads", "raw_files", batch)
        warehouse_from_raw_files(spark, data_dir, out_dir)

    decoded_paths = set(Path(out_dir, "landing_decoded").rglob("*.parquet"))
    fact_df = warehouse_from_raw_files(spark, data_dir, out_dir, enforce=True)
    assert (
        decoded_paths
        and set(Path(out_dir, "landing_decoded").rglob("*.parquet")) == decoded_paths
    )
    assert_matches_sql(fact_df, build_statement("house_price_fact"), tables_dir)
    dimension_sql = f"SELECT * EXCLUDE (legacy_metro, legacy_county) FROM ({build_statement('zip_dimension')})"
    assert_matches_sql(
        Warehouse(spark, out_dir).read(DIMENSION_TABLE), dimension_sql, tables_dir
    )


def test_replace_downloads_builds_warehouse_from_latest_files(
    spark, large_sample_dir, files, tmp_path, out_dir
):
    def query_facts_by_key(tables_dir: str) -> dict[tuple, tuple]:
        rows = run_sql(build_statement("house_price_fact"), tables_dir).to_pylist()
        return {(row.pop("zip"), row.pop("year")): tuple(row.values()) for row in rows}

    def classify_change(key: tuple) -> str:
        if key in old_facts and key in new_facts:
            unequal_pairs = [
                pair
                for pair in zip(old_facts[key], new_facts[key])
                if pair[0] != pair[1]
            ]
            has_changed = any(
                None in pair or not isclose(*pair) for pair in unequal_pairs
            )
            return "changed" if has_changed else "unchanged"
        return "added" if key in new_facts else "removed"

    latest_dir = write_tables(
        tmp_path / "last", **build_expected_tables(files, last=True)
    )
    old_facts = query_facts_by_key(
        write_tables(tmp_path / "first", **build_expected_tables(files))
    )
    new_facts = query_facts_by_key(latest_dir)
    expected = [
        (*key, *new_facts.get(key, [None] * 26), classify_change(key))
        for key in old_facts | new_facts
    ]
    assert {"changed", "unchanged"} <= {row[-1] for row in expected}
    assert_rows(warehouse_replace_downloads(spark, large_sample_dir, out_dir), expected)

    rerun_df = warehouse_replace_downloads(spark, large_sample_dir, out_dir)
    assert_rows(rerun_df, [(*key, *new_facts[key], "unchanged") for key in new_facts])
    dimension_sql = f"SELECT * EXCLUDE (legacy_metro, legacy_county) FROM ({build_statement('zip_dimension')})"
    sql_by_table = {
        STAGING_TABLE: build_statement("appraisal_zip_year"),
        FACT_TABLE: build_statement("house_price_fact"),
    }
    for name, sql in (sql_by_table | {DIMENSION_TABLE: dimension_sql}).items():
        assert_matches_sql(spark.read.parquet(f"{out_dir}/{name}"), sql, latest_dir)
