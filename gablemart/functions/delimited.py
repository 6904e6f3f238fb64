"""Split delimited text into records and fields.

A field that starts with a double quote may contain separators, line breaks and doubled quotes; a
quote anywhere else is a literal character. Empty lines are skipped. ``from_csv`` cannot be used
because it needs the field count up front, and that varies by file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemart.functions.values import ColumnOrName

# In these patterns, SEP is a placeholder for the separator.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<=[^SEP\r\n])"|{_QUOTED_FIELD_PATTERN})++'
_FIELD_PATTERN = rf"((?:{_QUOTED_FIELD_PATTERN})?+[^SEP]*+)[SEP]"


def record_pattern(separator: str) -> str:
    """Return a regex that matches one record, excluding its line ending."""
    return _RECORD_PATTERN.replace("SEP", separator)


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'(?s)\A"|"("|.*)', "$1")
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def split_fields(record: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split a record into an array of unquoted fields."""
    field_pattern = F.replace(F.lit(_FIELD_PATTERN), F.lit("SEP"), separator)
    quoted = F.regexp_extract_all(F.concat(record, separator), field_pattern, 1)
    plain = F.split(record, F.concat(F.lit("\\"), separator))
    return F.when(
        F.contains(record, F.lit('"')), F.transform(quoted, _unquote)
    ).otherwise(plain)
