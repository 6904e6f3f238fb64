"""Builders for small input tables and downloaded files. All test data is synthetic."""

import calendar
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gablemart.sources.tables import SCHEMAS

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_HOME_VALUES_SCHEMA = """
    line_no bigint, regionid bigint, sizerank int, regionname bigint, regiontype string,
    statename string, state string, city string, metro string, countyname string"""


def month_column(year: int, month: int) -> str:
    """Return the column name for a month in the home value index."""
    return f"d_{year}_{month:02d}_{calendar.monthrange(year, month)[1]}"


def month_cells(first_year: int, values: Iterable) -> dict:
    """Assign values to consecutive month columns, starting in January of ``first_year``."""
    return {
        month_column(first_year + n // 12, n % 12 + 1): v for n, v in enumerate(values)
    }


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an input table, filling in defaults for required columns and nulls for the rest."""
    provided_months = {key for row in rows for key in row if key.startswith("d_")}
    months = sorted(provided_months) or [month_column(2020, 12)]
    ddl = SCHEMAS.get(name) or ", ".join(
        [_HOME_VALUES_SCHEMA, *(f"{m} double" for m in months)]
    )
    schema = pa.schema(
        [(c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in ddl.split(",")]
    )
    rows_with_defaults = [
        {
            **dict.fromkeys(("line_no", "file_id"), row_number),
            **dict.fromkeys(("landed_at", "fetched_at"), datetime(2023, 1, 1)),
            "source_file": "listings.csv",
            "file_name": f"file-{row_number:03d}",
            "content_length": len(row.get("content", b"")),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in (*SCHEMAS, "home_values"):
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: Path, name: str, table: pa.Table) -> str:
    """Add a Parquet part file to a table directory to simulate newly arrived data."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def make_zip_archive(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook with the given XML rows in its first sheet.

    In the archive, that sheet is stored after the empty second sheet.
    """
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    return make_zip_archive(
        {
            "xl/workbook.xml": f"""<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>
                <sheet name="data" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/>
                </sheets></workbook>""",
            "xl/_rels/workbook.xml.rels": f"""<Relationships>
                <Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
                <Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
                <Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>
                </Relationships>""",
            "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
            "xl/worksheets/sheet2.xml": f"""<worksheet xmlns="{main_ns}">
                <sheetData>{sheet_rows}</sheetData></worksheet>""",
        }
    )


def make_text_workbook(*rows: Sequence) -> bytes:
    """Build an XLSX workbook that stores the given rows as inline strings."""
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return make_workbook(
        "".join(f"<row>{''.join(map(cell.format, row))}</row>" for row in rows)
    )
