"""Normalize place names, whose spelling varies between publishers."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemart.functions.values import ColumnOrName


def normalize_name(name: ColumnOrName) -> Column:
    """Strip accents, trim spaces and lowercase ASCII letters.

    Only the NFD normalization runs in a Python UDF, because Spark has no built-in for it.
    """

    def decompose(names: pa.Array) -> pa.Array:
        texts = names.to_pylist()
        return pa.array(
            [t and unicodedata.normalize("NFD", t) for t in texts], pa.string()
        )

    unaccented = F.regexp_replace(F.arrow_udf(decompose, "string")(name), r"\p{Mn}", "")
    return F.translate(F.trim(unaccented), ascii_uppercase, ascii_lowercase)
