"""Typed values from the text cells of downloaded files. What cannot be read becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that publishers use for missing values. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"\A *[0-9]+ *\z"
_SIGNED_DIGITS = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_null_marker(cell: Column) -> Column:
    """Return whether the cell is one of ``NULL_MARKERS``, or null if the cell is null."""
    return cell.isin(*NULL_MARKERS)


def text_cell(cell: Column) -> Column:
    """Return the untrimmed text, converting null markers to null."""
    return F.when(~is_null_marker(cell), cell)


def integer_cell(
    cell: Column, data_type: str = "bigint", signed: bool = False
) -> Column:
    """Parse ASCII digits as ``data_type``, allowing surrounding spaces. Overflow gives null."""
    return F.when(
        cell.rlike(_SIGNED_DIGITS if signed else _DIGITS), cell.try_cast(data_type)
    )


def double_cell(cell: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double.

    A plain cast would also accept ``inf``, ``NaN``, ``12d`` and hexadecimal numbers.
    """
    return F.when(cell.rlike(_DECIMAL), cell.cast("double"))


def whole_number_cell(cell: Column) -> Column:
    """Parse a non-negative integer in spreadsheet formats: ``00417``, ``417.0`` or ``4.17E2``."""
    number = F.when(cell.rlike(_DECIMAL), cell.try_cast("decimal(38,19)"))
    return F.when((number >= 0) & (number % 1 == 0), number.try_cast("bigint"))
