"""Sums and means per key.

Null and NaN values are skipped. If no values remain, a mean is null and a sum is 0. Rows with a
null key are dropped. All aggregates use map-side partial aggregation, so a hot key shuffles only
one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gablemart.functions.values import quoted


@dataclass(frozen=True)
class Measure:
    """An output column ``name``, defined as the sum or unweighted mean of the input ``source``."""

    name: str
    source: str
    is_sum: bool


def sum_of(source: str, name: str | None = None) -> Measure:
    """Create a sum measure. ``name`` defaults to ``source``."""
    return Measure(name or source, source, is_sum=True)


def mean_of(source: str, name: str | None = None) -> Measure:
    """Create a mean measure. ``name`` defaults to ``source``."""
    return Measure(name or source, source, is_sum=False)


def _value_sql(measure: Measure) -> str:
    return f"nanvl({quoted(measure.source)}, NULL)"


def _sum_sql(measure: Measure) -> str:
    return f"coalesce(sum({_value_sql(measure)}), 0D)"


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    ).groupBy(*keys)


def build_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Build an aliased aggregate expression for each measure."""
    return [
        F.expr(
            f"{_sum_sql(m) if m.is_sum else f'avg({_value_sql(m)})'} AS {quoted(m.name)}"
        )
        for m in measures
    ]


def rollup(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per key, with any ``extra_aggs`` followed by the measures."""
    return _group_by_non_null_keys(df, keys).agg(
        *extra_aggs, *build_aggregates(measures)
    )


def annual_rollup(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Sequence[Measure],
    *extra_aggs: Column,
) -> DataFrame:
    """Apply ``rollup`` per key and calendar ``year`` of ``date_col``."""
    return rollup(
        df.withColumn("year", F.year(date_col)), [*keys, "year"], measures, *extra_aggs
    )


def mean_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average every numeric column per key, dropping the other columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return rollup(
        df, keys, [mean_of(name) for name in numeric_cols if name not in keys]
    )


def _subtotal_expressions(measure: Measure) -> dict[str, str]:
    """Return the SQL for the measure's additive partial aggregates, keyed by column name."""
    if measure.is_sum:
        return {measure.name: _sum_sql(measure)}
    return {
        f"{measure.name}_total": _sum_sql(measure),
        f"{measure.name}_values": f"count({_value_sql(measure)})",
    }


def compute_subtotals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute mergeable partial aggregates per key, storing each mean as a sum and a count."""
    exprs = {
        name: sql for m in measures for name, sql in _subtotal_expressions(m).items()
    }
    return _group_by_non_null_keys(df, keys).agg(
        *[F.expr(f"{exprs[n]} AS {quoted(n)}") for n in exprs]
    )


def merge_subtotals(
    subtotals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    *extra_aggs: Column,
) -> DataFrame:
    """Sum the subtotals per key and append the final means as extra columns."""
    columns = {m: [quoted(name) for name in _subtotal_expressions(m)] for m in measures}
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for names in columns.values() for name in names
    ]
    mean_exprs = [
        f"try_divide({', '.join(columns[m])}) AS {quoted(m.name)}"
        for m in measures
        if not m.is_sum
    ]
    return (
        subtotals.groupBy(*keys)
        .agg(*sum_exprs, *extra_aggs)
        .selectExpr("*", *mean_exprs)
    )
