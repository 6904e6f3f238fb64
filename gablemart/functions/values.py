"""Helpers for missing numbers. NaN is treated as null, but Spark sorts it above every number."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(*names: str) -> list[Column]:
    """Replace NaN with null in the given columns, preserving their names."""
    return [F.expr(f"nanvl({quoted(name)}, NULL) AS {quoted(name)}") for name in names]


def is_present(name: str) -> Column:
    """Return whether the value is neither null nor NaN. The null check is pushed down to Parquet."""
    return F.expr(f"{quoted(name)} IS NOT NULL AND NOT isnan({quoted(name)})")


def is_positive(name: str) -> Column:
    """Return whether the value is a positive number. The comparison is pushed down to Parquet."""
    return F.expr(f"{quoted(name)} > 0 AND NOT isnan({quoted(name)})")


def positive_or_null(name: str) -> Column:
    """Return the value if it is a positive number, otherwise null."""
    return F.expr(f"IF({quoted(name)} > 0, nanvl({quoted(name)}, NULL), NULL)")


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return F.when(divisor > 0, as_column(numerator) / divisor)
