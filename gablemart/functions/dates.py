"""Date parsing and calendar month helpers. Invalid date strings become null."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemart.functions.values import ColumnOrName, as_column


def parse_yyyymm(text: ColumnOrName) -> Column:
    """Parse a month such as ``202003`` to its first day, allowing surrounding spaces."""
    text = as_column(text)
    yyyymm = text.cast("int")
    return F.when(
        text.rlike(r"\A *(?!0000)[0-9]{4}(?:0[1-9]|1[0-2]) *\z"),
        F.make_date((yyyymm / 100).cast("int"), yyyymm % 100, F.lit(1)),
    )


def parse_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format, or with the given Spark datetime pattern."""
    text = as_column(text)
    if pattern:
        return F.try_to_date(text, pattern)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_index(date_col: ColumnOrName) -> Column:
    """Return a consecutive month index, so window ranges can be expressed in months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_idx: ColumnOrName) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    month_idx = as_column(month_idx)
    return F.make_date((month_idx / 12).cast("int"), month_idx % 12 + 1, F.lit(1))


def month_end(month_idx: ColumnOrName) -> Column:
    """Return the last day of the month for a ``month_index`` value."""
    return F.last_day(month_start(month_idx))


def date_array_sql(dates: Iterable[date | None]) -> str:
    """Build the SQL expression for an array of date literals."""
    literals = ", ".join(f"DATE '{day}'" if day else "NULL" for day in dates)
    return f"CAST(array({literals}) AS array<date>)"


def format_snapshot_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a ``YYYY-MM-DD_HH-MM-SS`` snapshot label.

    ``date_format`` would shift a ``TIMESTAMP_NTZ`` that falls in the session time zone's DST gap.
    """
    return F.translate(
        F.substring(as_column(timestamp).cast("string"), 1, 19), " :", "_-"
    )
