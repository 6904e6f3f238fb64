"""Parse ZIP and tract keys as integers, so leading zeros do not affect equality."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemart.functions.values import ColumnOrName, as_column

# Up to 18 ASCII digits always fit in a bigint. Surrounding spaces are allowed.
_KEY_PATTERN = r" *([0-9]{1,18}) *"


def cast_key(text: ColumnOrName, strict: bool = False) -> Column:
    """Cast text to a bigint key. Invalid values become null, or fail the query if ``strict``."""
    text = as_column(text)
    key = F.when(text.rlike(rf"\A{_KEY_PATTERN}\z"), text.cast("bigint"))
    if strict:
        return key.otherwise(F.raise_error(F.format_string("unreadable key: %s", text)))
    return key


def labelled_key(text: ColumnOrName) -> Column:
    """Read the key in the second piece of a text such as ``Zip Code: 00417``, else null."""
    digits = F.regexp_extract(text, rf"(?s)\A(?>.*?: ){_KEY_PATTERN}(?:: |\z)", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")
