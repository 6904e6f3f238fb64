"""Unoptimized reference parser for the sample downloads, independent of the library's parsers."""

import gzip
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq

from gablemart.functions.cells import NULL_MARKERS
from gablemart.sources.feeds import FEEDS


def text(cell):
    return None if cell in NULL_MARKERS else cell


def integer(cell):
    return int(cell) if re.fullmatch(r" *[0-9]+ *", cell or "") else None


def number(cell):
    try:
        return float(cell) if re.fullmatch(r"[ 0-9eE.+-]+", cell or "") else None
    except ValueError:
        return None


def whole(cell):
    return (
        int(Decimal(cell))
        if number(cell) is not None and Decimal(cell) % 1 == 0
        else None
    )


def day(cell):
    try:
        return date.fromisoformat(cell) if len(cell or "") == 10 else None
    except ValueError:
        return None


def _parse_delimited(content: bytes, separator: str) -> Iterator[list[str]]:
    cell_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*)"|([^{separator}\r\n]*))([{separator}]|\r?\n)'
    )
    record = []
    for match in cell_pattern.finditer(content.decode("utf-8-sig") + "\n"):
        record.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != separator:
            if len(record) > 1 or match[2] != "":
                yield record
            record = []


def _read_worksheet(archive: zipfile.ZipFile) -> dict[int, list]:
    def read_part(name: str) -> str:
        return archive.read(f"xl/{name}").decode()

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', read_part("workbook.xml"))[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.+?)"', read_part("_rels/workbook.xml.rels")
    )[1]
    shared_strings = re.findall(
        r"(?s)<si><t>(.*?)</t></si>", read_part("sharedStrings.xml")
    )
    rows = {}
    cell_pattern = r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(?:<v>|<is><t>)([^<]*)'
    for column_letter, row_no, cell_type, value in re.findall(
        cell_pattern, read_part(sheet_path)
    ):
        cells = rows.setdefault(int(row_no) - 1, [""] * 26)
        cells[ord(column_letter) - ord("A")] = (
            shared_strings[int(value)] if cell_type == "s" else value
        )
    return rows


def _parse_records(feed: str, content: bytes) -> dict[int, list]:
    layout = FEEDS[feed].layout
    if layout.container == "workbook":
        return _read_worksheet(zipfile.ZipFile(io.BytesIO(content)))
    if layout.container == "zip":
        archive = zipfile.ZipFile(io.BytesIO(content))
        (member,) = archive.namelist()
        content = archive.read(member)
    elif layout.container == "gzip":
        content = gzip.decompress(content)
    records = list(_parse_delimited(content, layout.separator))
    header_rows = [list(layout.fixed_header)] if layout.fixed_header and records else []
    return dict(enumerate(header_rows + records))


@dataclass
class ParsedFile:
    """A downloaded file with its parse status, header and data records keyed by row number."""

    download: dict
    status: str
    header: list[str]
    records: dict[int, list]

    def cell(self, row_no: int, column: str) -> str | None:
        column_names = [name.lower() for name in self.header]
        cells = self.records[row_no] + [None] * len(column_names)
        return cells[column_names.index(column)] if column in column_names else None

    def typed(self, **parsers) -> list[dict]:
        return [
            {"file_id": self.download["file_id"], "row_no": row_no}
            | {
                column: parse(self.cell(row_no, column))
                for column, parse in parsers.items()
            }
            for row_no in self.records
        ]

    @property
    def missing(self) -> list[str]:
        column_names = {name.lower() for name in self.header}
        return (
            sorted(set(FEEDS[self.download["feed"]].needed) - column_names)
            if self.header
            else []
        )


def read_files(data_dir: str) -> Iterator[ParsedFile]:
    """Yield a ParsedFile for each download in the data directory."""
    for download in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist():
        if len(download["content"]) != download["content_length"]:
            yield ParsedFile(download, "incomplete", [], {})
            continue
        try:
            records = _parse_records(download["feed"], download["content"])
            parsed_file = ParsedFile(download, "ok", records.pop(0), records)
        except (zipfile.BadZipFile, gzip.BadGzipFile, EOFError, KeyError, ValueError):
            parsed_file = ParsedFile(download, "unreadable", [], {})
        if parsed_file.missing:
            parsed_file.status = "missing_columns"
        yield parsed_file
