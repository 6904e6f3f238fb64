"""Data profiling: column completeness, key uniqueness, and diffs between table versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from gablemart.functions.values import quoted


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_summary_sql(field: StructField, with_totals: bool) -> str:
    value_sql = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        value_sql = f"nanvl({value_sql}, NULL)"
    exprs = [
        f"{_sql_literal(field.name)} AS column_name",
        f"count({value_sql}) AS filled_count",
    ]
    if with_totals:
        is_numeric = isinstance(field.dataType, NumericType)
        exprs.append(
            f"{f'sum(double({value_sql}))' if is_numeric else 'double(NULL)'} AS total"
        )
    return f"struct({', '.join(exprs)})"


def profile_columns(df: DataFrame, with_totals: bool = False) -> DataFrame:
    """Return one row per column with ``row_count`` and ``filled_count``, in a single pass.

    NaN counts as missing. ``with_totals`` adds ``total``, the sum of each numeric column.
    """
    summaries = ", ".join(
        _column_summary_sql(field, with_totals) for field in df.schema
    )
    return df.selectExpr(
        "count(*) AS row_count", f"array({summaries}) AS summaries"
    ).selectExpr("row_count", "inline(summaries)")


def profile_keys(
    df: DataFrame, keys: Sequence[str], ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row with counts of null keys, duplicate keys, and keys with conflicting rows.

    Rows are compared by a 64-bit hash of their non-key columns, excluding ``ignore_cols``, so only
    the keys and three numbers are shuffled regardless of table width.
    """
    compare_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *ignore_cols)
    ]
    # xxhash64 skips nulls, so null flags are needed to distinguish which column holds a value.
    hash_args = ", ".join(["0", *(f"{name}, {name} IS NULL" for name in compare_cols)])
    key_cols = [quoted(key) for key in keys]
    key_stats = (
        df.selectExpr(*key_cols, f"xxhash64({hash_args}) AS _fingerprint")
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS _rows"),
            F.expr("min(_fingerprint) <> max(_fingerprint) AS _conflict"),
        )
        .withColumn(
            "_keyed", F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows) FILTER (WHERE NOT _keyed), 0) AS null_key_rows",
        "count_if(_keyed) AS key_count",
        "count_if(_keyed AND _rows > 1) AS repeated_keys",
        "count_if(_keyed AND _conflict) AS conflicting_keys",
        "coalesce(max(_rows) FILTER (WHERE _keyed), 0) AS max_rows_per_key",
    )


def _join_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return a full outer join with ``old`` and ``new`` measure structs, and the measure names."""
    measures = [name for name in new.columns if name not in keys]
    struct_sql = f"struct({', '.join(map(quoted, measures))})"
    old, new = old.selectExpr(*keys, f"{struct_sql} AS old"), new.selectExpr(
        *keys, f"{struct_sql} AS new"
    )
    return old.join(new, list(keys), "full"), measures


def _values_differ_sql(old: str, new: str, tolerance: float) -> str:
    return f"""({old} IS NULL) <> ({new} IS NULL)
               OR abs({old} - {new}) > {tolerance}D * greatest(abs({old}), abs({new}))"""


def diff_measures(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return one row per key and measure that differs between two versions of a table.

    Values differ if exactly one is null, or if their difference exceeds ``tolerance`` times the
    larger magnitude. ``change_type`` marks the key as ``added``, ``removed`` or ``changed``.
    """
    joined, measures = _join_versions(old, new, keys)
    stack_args = ", ".join(
        f"{_sql_literal(m)}, old.{quoted(m)}, new.{quoted(m)}" for m in measures
    )
    return (
        joined.selectExpr(
            *keys,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type""",
            f"stack({len(measures)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter(_values_differ_sql("old_value", "new_value", tolerance))
        .select(*keys, "measure", "change_type", "old_value", "new_value")
    )


def diff_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return one row per key in either table version, with the new measures and ``change_type``.

    The type is ``added``, ``removed``, ``unchanged``, or ``changed`` as in ``diff_measures``.
    """
    joined, measures = _join_versions(old, new, keys)
    is_changed = " OR ".join(
        _values_differ_sql(f"old.{m}", f"new.{m}", tolerance)
        for m in map(quoted, measures)
    )
    return joined.selectExpr(
        *keys,
        "new.*",
        f"""CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                 WHEN {is_changed} THEN 'changed' ELSE 'unchanged' END AS change_type""",
    )
