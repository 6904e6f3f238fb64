"""Tests for file parsing edge cases. All file contents, including corruption, are synthetic."""

import csv
import gzip
import io
import tracemalloc
from collections import deque
from datetime import date
from random import Random

import pytest

from gablemart.errors import StorageError
from gablemart.plans.warehouse.inputs import value_cells
from gablemart.sources import inspection, scans, unpacking
from gablemart.sources.decoding import read_validated_chunks, explode_records
from gablemart.sources.downloads import read_downloads
from gablemart.sources.folders import open_file
from gablemart.sources.tables import LISTING_COLUMNS, SALE_COLUMNS
from gablemart.sources.text import read_text_feed
from gablemart.storage.tables import Table
from tests.building import (
    make_text_workbook,
    make_workbook,
    write_tables,
    make_zip_archive,
)
from tests.comparing import assert_rows

OVERLAPS_HEADER = b"geoid_tract_20|geoid_tract_10\n"
APPRAISALS_HEADER = "tract,seriesid,purpose,year,value\n"
SALES_HEADER = (
    "\t".join(("period_end", "region", "property_type", *SALE_COLUMNS)) + "\n"
)
LISTINGS_HEADER = (
    ",".join(("month_date_yyyymm", "postal_code", *LISTING_COLUMNS, "quality_flag"))
    + "\n"
)


@pytest.fixture
def downloads(tmp_path):
    def write_downloads(feed: str, *contents: bytes) -> str:
        rows = [{"feed": feed, "content": content} for content in contents]
        return write_tables(tmp_path / "data", raw_files=rows)

    return write_downloads


def test_columns_resolve_to_first_case_insensitive_header_match(spark, downloads):
    content = (
        "\ufeff\r\nGEOID_TRACT_10|note|Geoid_Tract_20|geoid_tract_20\r\n"
        '1|"a|b\r\n""c"""| 2 |9|surplus\r\n\r\n'
        "3\r\n"
        '""\r\n'
        'NA|5" nail|"4"'
    )
    assert_rows(
        scans.scan_delimited(spark, downloads("tract_map", content.encode())).drop(
            "file_id"
        ),
        [
            (1, 2, 1, None),
            (2, None, 3, None),
            (3, None, None, None),
            (4, 4, None, None),
        ],
    )


@pytest.mark.parametrize("chunk_characters", [1, 3, 1000])
def test_parsing_random_text_matches_csv_module(
    spark, downloads, monkeypatch, chunk_characters
):
    monkeypatch.setattr(
        "gablemart.sources.unpacking.CHUNK_CHARACTERS", chunk_characters
    )
    rng = Random(8)
    tokens = [
        "a",
        "é",
        "😀",
        " ",
        ",",
        "\\",
        "$1",
        "|",
        "|",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(600)]
    expected = []
    for file_id, text in enumerate(texts, start=1):
        # The appended blank line parses as an empty row unless a quote is unterminated.
        *rows, last_row = csv.reader(
            [*io.StringIO(text, newline=""), "\n"], delimiter="|"
        )
        if not last_row:
            expected += [(file_id, *record) for record in enumerate(filter(None, rows))]

    files_df = read_downloads(spark, downloads("tract_map", *map(str.encode, texts)))
    records_df = explode_records(read_validated_chunks(files_df)).filter(
        "damage IS NULL"
    )
    assert_rows(records_df.select("file_id", "row_no", "cells"), expected)


@pytest.mark.parametrize("range_bytes", [1, 7])
def test_byte_range_reads_match_single_stream_records_and_statuses(
    spark, tmp_path, monkeypatch, range_bytes
):
    rng = Random(9)
    tokens = [
        "a",
        "é",
        "😀",
        "\ufeff",
        "|",
        "|",
        '"',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(200)]
    for index, content in enumerate(
        [*map(str.encode, texts), OVERLAPS_HEADER + b"1|2\n\xff\n3|4\n"]
    ):
        (tmp_path / str(index)).write_bytes(content)
    files_df = read_downloads(spark, str(tmp_path), "tract_map")

    def collect_records_and_statuses() -> tuple:
        file_columns = ("file_name", "status", "header")
        is_footer = "is_last AND row_no = max(row_no) OVER (PARTITION BY file_id)"
        records_df = explode_records(read_validated_chunks(files_df)).selectExpr(
            *file_columns, "row_no", "cells", is_footer
        )
        statuses_df = read_validated_chunks(files_df, with_records=False).select(
            *file_columns
        )
        return sorted(map(tuple, records_df.collect())), sorted(statuses_df.collect())

    expected = collect_records_and_statuses()
    monkeypatch.setattr("gablemart.sources.unpacking.RANGE_BYTES", range_bytes)
    assert collect_records_and_statuses() == expected


def test_large_uncompressed_file_is_split_across_tasks(spark, tmp_path):
    record = b'1|"' + b"a line in a cell\n" * 60 + b'"\n'
    (tmp_path / "large.txt").write_bytes(OVERLAPS_HEADER + record * 40_000)
    files_df = read_downloads(spark, str(tmp_path), "tract_map")
    chunks_df = unpacking.read_record_chunks(
        files_df, {"tract_map": unpacking.FileLayout("plain", "|")}, True
    )
    records_df = chunks_df.selectExpr(
        "spark_partition_id() AS task", "first_row_no", "posexplode(records)"
    )
    count_exprs = (
        "count(*)",
        "count(DISTINCT first_row_no + pos)",
        "max(first_row_no + pos) + 1",
    )
    task_count, *row_counts = records_df.selectExpr(
        "count(DISTINCT task)", *count_exprs
    ).first()
    assert task_count > 1 and row_counts == [40_001] * 3


def test_file_that_grows_after_listing_is_not_partially_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gablemart.sources.unpacking.RANGE_BYTES", 8)
    (tmp_path / "a.txt").write_bytes(OVERLAPS_HEADER + b"1|2")
    files_df = read_downloads(spark, str(tmp_path), "tract_map")
    (tmp_path / "a.txt").write_bytes(OVERLAPS_HEADER + b"1|23\n4|5\n")
    assert_rows(read_validated_chunks(files_df).select("status"), [("unreadable",)])


def test_audit_tolerates_corruption_at_any_byte_offset(spark, tmp_path):
    valid_contents = {
        "appraisals": make_zip_archive(
            {"a.csv": APPRAISALS_HEADER + "1,COUNT,Both,2020,1\n" * 9}
        ),
        "sale_periods": gzip.compress(SALES_HEADER.encode()),
        "tract_zip": make_text_workbook(["tract", "zip"], [1, 2]),
    }
    rows = [
        {
            "feed": feed,
            "content": content[:offset]
            + bytes([content[offset] ^ mask])
            + content[offset + 1 :],
        }
        for feed, content in valid_contents.items()
        for offset in range(len(content))
        for mask in (1, 4, 6, 255)
    ]
    audit_df = inspection.raw_file_audit(spark, write_tables(tmp_path, raw_files=rows))
    status_counts = dict(audit_df.groupBy("status").count().collect())
    assert set(status_counts) == {"ok", "unreadable"} and sum(
        status_counts.values()
    ) == len(rows)


def test_invalid_files_are_rejected_with_reason(spark, downloads, out_dir):
    data_dir = downloads(
        "tract_map",
        OVERLAPS_HEADER + b"1|2\n",
        OVERLAPS_HEADER,
        OVERLAPS_HEADER + b"1|2\n" * 5000 + b"\xff|3\n",
        OVERLAPS_HEADER + b'1|2\n"3|4\n5|6\n',
        b"\n\r\n",
        b"<html>Try again later.</html>",
    )
    assert_rows(scans.scan_delimited(spark, data_dir, out_dir), [(1, 1, 1, 2, None)])
    rejected_df = Table(spark, f"{out_dir}/rejected_files/tract_map").read()
    assert_rows(
        rejected_df.selectExpr(
            "file_id", "status", "missing_columns", "damage IS NOT NULL"
        ),
        [
            (3, "unreadable", None, True),
            (4, "unreadable", None, True),
            (5, "unreadable", None, True),
            (6, "missing_columns", "geoid_tract_10,geoid_tract_20", False),
        ],
    )


def test_audit_reports_first_matching_status(spark, tmp_path):
    archive = make_zip_archive(
        {"a.csv": APPRAISALS_HEADER + "1,COUNT,Both,2020,1\n" * 50}
    )
    cases = [
        ({"feed": "weather", "content": b"x", "content_length": 2}, "incomplete"),
        (
            {"feed": "tract_map", "content": OVERLAPS_HEADER, "content_length": 2},
            "incomplete",
        ),
        ({"feed": "weather", "content": b""}, "unknown_feed"),
        ({"feed": "appraisals", "content": archive}, "ok"),
        (
            {
                "feed": "appraisals",
                "content": make_zip_archive({"d/": "", "d/a.csv": APPRAISALS_HEADER}),
            },
            "ok",
        ),
        ({"feed": "appraisals", "content": make_zip_archive({})}, "unreadable"),
        (
            {
                "feed": "appraisals",
                "content": make_zip_archive({"a": APPRAISALS_HEADER, "b": ""}),
            },
            "unreadable",
        ),
        (
            {"feed": "appraisals", "content": archive[:50] + b"!" + archive[51:]},
            "unreadable",
        ),
        (
            {"feed": "postal_places", "content": make_zip_archive({"a": ""})},
            "unreadable",
        ),
        ({"feed": "postal_places", "content": make_zip_archive({"a": "US"})}, "ok"),
        ({"feed": "sale_periods", "content": SALES_HEADER.encode()}, "unreadable"),
        ({"feed": "sale_periods", "content": b""}, "unreadable"),
        ({"feed": "tract_zip", "content": archive}, "unreadable"),
        ({"feed": "tract_zip", "content": make_workbook("")}, "unreadable"),
        ({"feed": "tract_zip", "content": make_workbook("<row>")}, "unreadable"),
        (
            {"feed": "tract_zip", "content": make_text_workbook(["tract"])},
            "missing_columns",
        ),
        (
            {"feed": "tract_zip", "content": make_text_workbook([], ["tract", "zip"])},
            "missing_columns",
        ),
    ]
    data_dir = write_tables(tmp_path, raw_files=[row for row, _ in cases])
    audit_df = inspection.raw_file_audit(spark, data_dir).select("file_id", "status")
    assert_rows(
        audit_df,
        [(file_id, status) for file_id, (_, status) in enumerate(cases, start=1)],
    )


def test_multi_chunk_file_returns_all_rows_or_none(spark, downloads, monkeypatch):
    monkeypatch.setattr("gablemart.sources.unpacking.CHUNK_CHARACTERS", 500)
    content = gzip.compress(
        (SALES_HEADER + "".join(f"\t{n}\n" for n in range(1, 3001))).encode()
    )
    df = scans.scan_gzip_tsv(spark, downloads("sale_periods", content[:-6], content))
    expected = [(2, n, str(n)) for n in range(1, 3001)]
    assert_rows(df.select("file_id", "row_no", "region"), expected)


def test_only_last_record_is_treated_as_footer(spark, downloads, monkeypatch):
    monkeypatch.setattr("gablemart.sources.unpacking.CHUNK_CHARACTERS", 50)
    long_csv = (
        LISTINGS_HEADER + "Total,00417\n" * 40 + '202001,"a note\nin two lines"\n\n\n'
    )
    data_dir = downloads(
        "listing_months", long_csv.encode(), (LISTINGS_HEADER + "202001,1").encode()
    )
    df = scans.scan_csv_with_footer(spark, data_dir).select(
        "file_id", "row_no", "postal_code"
    )
    assert_rows(df, [(1, n, "00417") for n in range(1, 41)])


def test_long_fields_are_not_truncated(spark, downloads):
    label = "ü, \0" * 100_000
    data_dir = downloads(
        "appraisals",
        make_zip_archive({"a": f'{APPRAISALS_HEADER}1,"{label}", Both,{2**31},1e2'}),
    )
    assert_rows(
        scans.scan_zip_csv(spark, data_dir), [(1, 1, 1, label, " Both", None, 100.0)]
    )


def test_month_columns_ignore_invalid_and_duplicate_date_headers(spark, downloads):
    content = (
        b"2020-01-31,regionname,city,metro,countyname,2020-02-30,2020-01-31,2020-03-31\n"
        b'0,x,"A, ""B""",NA, c ,1,2,--\n'
        b",7,,,,1,2,3,4\n"
    )
    assert_rows(
        scans.scan_wide_csv(spark, downloads("home_values", content)).drop("file_id"),
        [
            (1, date(2020, 1, 31), None, 'A, "B"', None, " c ", 0.0),
            (2, date(2020, 3, 31), 7, None, None, None, 3.0),
        ],
    )


def test_sparse_workbook_preserves_cell_positions(spark, downloads):
    shared_strings = "<si><r><t>TR</t></r><r><t>act</t></r><rPh><t>x</t></rPh></si><si><t> 00417 </t></si>"
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>zip</t></is></c>
                   <c r="AB1" t="inlineStr"><is><t>res_ratio</t></is></c></row>
        <row r="2"><c r="A2"><v>1.1E10</v></c><c r="C2" t="s"><v>1</v></c></row>
        <row r="3"><c r="A3" t="e"><v>#REF!</v></c><c r="B3"><v>5</v></c><c r="C3"/></row>
        <row r="9"><c r="A9" t="b"><v>1</v></c><c r="C9"><v>417.0</v></c>
                   <c r="AB9"><v>0.25</v></c></row>"""
    assert_rows(
        scans.scan_xlsx(
            spark, downloads("tract_zip", make_workbook(rows_xml, shared_strings))
        ),
        [(1, 1, 11_000_000_000, 417, None), (1, 8, None, 417, 0.25)],
    )


def test_schema_inference_uses_all_values(spark, downloads):
    content = b"a|b|c|d|e\n-1|1|1|2020-01-31|1\n +2 |NA|Total|2020-02-29\n"
    schemas_df = inspection.infer_file_schemas(
        spark, downloads("tract_map", content, b"only\n")
    )
    assert_rows(
        schemas_df.select("column_name", "missing_count", "inferred_type"),
        [
            ("a", 0, "bigint"),
            ("b", 1, "double"),
            ("c", 0, "string"),
            ("d", 0, "string"),
            ("e", 1, "double"),
            ("only", 0, None),
        ],
    )


def test_directory_input_is_read_like_raw_files_table(spark, tmp_path, out_dir):
    downloads_dir = tmp_path / "my downloads"
    files = {
        "tract_zip/a b.xlsx": make_text_workbook(["zip", "tract"], ["00417", 11]),
        "tract_zip/2023-02/a b.xlsx": b"PK, cut short",
        "tract_map/a+100%.txt": OVERLAPS_HEADER,
        "tract_map/no bytes.txt": b"",
        "tract_map/_2020.txt": OVERLAPS_HEADER + b"1|2",
        "tract_map/.old/.2010.txt": OVERLAPS_HEADER + b"3|4",
        "tract_map/stump.txt": OVERLAPS_HEADER + b"5|6",
        "tract_map/stump.txt.size": b"1020\n",
        "unrelated/a.txt": b"not a feed",
    }
    for name, content in files.items():
        (downloads_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (downloads_dir / name).write_bytes(content)
    for data_dir in (downloads_dir, downloads_dir / "tract_zip"):
        df = scans.scan_xlsx(spark, str(data_dir), out_dir)
        assert_rows(df.drop("file_id"), [(1, 11, 417, None)])
    assert_rows(scans.scan_zip_csv(spark, str(downloads_dir), out_dir), [])
    assert_rows(
        scans.scan_delimited(spark, str(downloads_dir)).select("geoid_tract_20"),
        [(1,), (3,)],
    )
    assert_rows(
        inspection.raw_file_audit(spark, str(downloads_dir)).select(
            "feed", "file_name", "status"
        ),
        [
            ("tract_zip", "a b.xlsx", "ok"),
            ("tract_zip", "a b.xlsx", "unreadable"),
            ("tract_map", "a+100%.txt", "ok"),
            ("tract_map", "no bytes.txt", "unreadable"),
            ("tract_map", "_2020.txt", "ok"),
            ("tract_map", ".2010.txt", "ok"),
            ("tract_map", "stump.txt", "incomplete"),
        ],
    )


def test_audit_handles_files_larger_than_2_gib(spark, tmp_path):
    (tmp_path / "tract_map").mkdir()
    size = 2**31 + 2**22
    newline_offsets = {
        "small": [],
        "many_lines": range(2**19, size, 2**19),
        "one_line": [size],
    }
    for name, offsets in newline_offsets.items():
        with (tmp_path / "tract_map" / name).open("wb") as sparse_file:
            sparse_file.write(OVERLAPS_HEADER)
            for offset in offsets:
                sparse_file.seek(offset)
                sparse_file.write(b"\n")
    audit_df = inspection.raw_file_audit(spark, str(tmp_path)).select(
        "file_name", "status"
    )
    assert_rows(
        audit_df, [("small", "ok"), ("many_lines", "ok"), ("one_line", "unreadable")]
    )


@pytest.mark.parametrize(("opening", "damage"), [(b"", ""), (b'"', "never closed")])
def test_file_is_decompressed_once_with_bounded_memory(opening, damage):
    content = gzip.compress(opening + (b"x" * 99 + b"\n") * 400_000, compresslevel=1)
    streams = [io.BytesIO(content)]
    tracemalloc.start()
    (last_chunk,) = deque(
        unpacking._read_file_chunks(streams.pop, unpacking.FileLayout("gzip")), 1
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_chunk.get("damage", "")[-len("never closed") :] == damage
    assert peak_bytes < 16 * unpacking.CHUNK_CHARACTERS


def test_storage_error_is_not_treated_as_file_corruption(tmp_path):
    with pytest.raises(StorageError):
        list(
            unpacking._read_file_chunks(
                lambda: open_file(tmp_path.as_uri()), unpacking.FileLayout("zip")
            )
        )


def test_split_text_files_preserve_row_order(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    for name, tract_ids in (
        ("a", range(100)),
        ("b", range(100, 2000)),
        ("c", range(2000, 2500)),
    ):
        (tmp_path / name).write_bytes(
            OVERLAPS_HEADER + b"".join(b"%d|1\n" % n for n in tract_ids)
        )
    df = read_text_feed(spark, str(tmp_path), "tract_map")
    assert df.rdd.getNumPartitions() > 3
    assert [row.geoid_tract_20 for row in df.orderBy("line_no").collect()] == list(
        range(2500)
    )


def test_split_text_files_drop_one_footer_per_file(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    content = (
        LISTINGS_HEADER + "202001,00417,NA\n202002,00417, 5 \n" * 300 + "Total,,7\n"
    ).encode()
    (tmp_path / "a.csv").write_bytes(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content))
    df = read_text_feed(spark, str(tmp_path), "listing_months")
    counts_df = df.groupBy("postal_code", "median_listing_price").count()
    assert_rows(counts_df, [("00417", None, 600), ("00417", 5.0, 600)])


def test_wide_text_files_preserve_month_columns_and_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'RegionName,City,Metro,CountyName,2020-01-31\n7,"a\n""b""",,,5'
    )
    df = read_text_feed(spark, str(tmp_path), "home_values", cells_span_lines=True)
    assert_rows(df.select("city"), [('a\n"b"',)])
    assert_rows(value_cells(df), [(7, date(2020, 1, 31), 5.0)])
    with pytest.raises(ValueError, match="lacks the columns purpose, seriesid"):
        read_text_feed(spark, str(tmp_path), "appraisals")
