"""Read an XLSX workbook's first sheet as delimited records. XML namespaces are ignored."""

import posixpath
import re
from collections.abc import Iterator
from itertools import repeat
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import ZipFile

# The row limit of the XLSX format.
MAX_SHEET_ROWS = 2**20

_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")
_BLANK_RECORD = '""'


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(string: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in string.findall("{*}t") + string.findall("{*}r/{*}t")
    )


def _parse_cell(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if cell_type == "s" and value:
        return shared_strings[int(value)]
    return value if cell_type in ("n", "str") else None


def _parse_row(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str | None]:
    cells, column = {}, 0
    for cell in row.findall("{*}c"):
        column += 1
        if letters := _COLUMN_LETTERS.match(cell.get("r", "")):
            column = sum(
                (ord(c) - 64) * 26**power for power, c in enumerate(letters[0][::-1])
            )
        cells[column] = _parse_cell(cell, shared_strings)
    return cells


def _resolve_first_sheet(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the first sheet's part name and the workbook's shared strings."""
    parts_by_id, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.get("Id")] = part
        if rel.get("Type", "").endswith("sharedStrings"):
            shared_strings = [
                _extract_text(string) for string in _iter_elements(archive, part, "si")
            ]
    sheet_rel_ids = [
        {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
    ]
    return parts_by_id[sheet_rel_ids[0]], shared_strings


def _escape_cell(text: str | None, separator: str) -> str:
    if text and ('"' in text or separator in text):
        return '"' + text.replace('"', '""') + '"'
    return text or ""


def read_sheet_records(workbook: BinaryIO, separator: str) -> Iterator[str]:
    """Yield one record per row number, padded or truncated to the width of row 1.

    Missing rows, missing cells and error cells are emitted as empty.
    """
    archive = ZipFile(workbook)
    sheet_part, shared_strings = _resolve_first_sheet(archive)
    last_row_no, width = 0, 1
    for row in _iter_elements(archive, sheet_part, "row"):
        row_no, cells = int(row.get("r", last_row_no + 1)), _parse_row(
            row, shared_strings
        )
        if not 0 < row_no - last_row_no <= MAX_SHEET_ROWS:
            raise ValueError(f"row {row_no} cannot follow row {last_row_no}")
        if row_no == 1:
            width = max(cells, default=1)
        yield from repeat(_BLANK_RECORD, row_no - last_row_no - 1)
        fields = (
            _escape_cell(cells.get(column), separator) for column in range(1, width + 1)
        )
        yield separator.join(fields) or _BLANK_RECORD
        last_row_no = row_no
