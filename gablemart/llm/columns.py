"""Helpers for operators that add columns to DataFrames with arbitrary schemas."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.functions.values import quoted
from gablemart.operators.joins import lookup_join


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, prefix: str = "_work") -> str:
    """Generate a column name that does not exist in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for n in range(len(existing) + 1)
        if (name := f"{prefix}{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Exploding a single-element array keeps Spark from re-evaluating the struct for each downstream
    filter on one of its fields.
    """
    temp_name = unique_column_name(df, "_fields")
    exploded = df.withColumn(temp_name, F.explode_outer(F.array(struct_col)))
    names = exploded.schema[temp_name].dataType.names
    return exploded.withColumns({name: F.col(temp_name)[name] for name in names}).drop(
        temp_name
    )


def row_key(id_column: str, content_column: str) -> Column:
    """Build a null-safe join key from a row's id and content hash."""
    return F.struct(
        quoted_col(id_column).alias("id"),
        F.xxhash64(quoted_col(content_column)).alias("content"),
    )


def attach_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as ``name``, null if unmatched."""
    key_name = unique_column_name(df, "_key")
    left = df.withColumn(key_name, key).drop(name)
    right = lookup_df.select(F.col("key").alias(key_name), F.col("value").alias(name))
    return lookup_join(left, right, [key_name], "left").drop(key_name)
