"""Equi-join helpers for lookups, crosswalks and multi-table joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.functions.values import quoted
from gablemart.storage.workspace import materialize

# A join side up to this size is so cheap to move that measuring the other is not worth the cost.
SMALL_SIDE_BYTES = 10 * 2**20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a derived lookup table that is usually, but not always, small.

    Spark overestimates derived tables and would shuffle ``df`` before runtime statistics are
    available, so the lookup is materialized first. It is then broadcast if its measured size is
    within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise Spark uses a shuffle join, where
    adaptive query execution can split skewed partitions.
    """
    if all(_estimate_size_bytes(side) > SMALL_SIDE_BYTES for side in (df, lookup)):
        lookup = materialize(lookup)
    return df.join(lookup, list(keys), how)


def deduplicate_crosswalk(
    crosswalk: DataFrame, source: str, target: str, order_by: str
) -> DataFrame:
    """Keep the first target per source, ordered by ``order_by``, even if that target is null."""
    valid_rows = crosswalk.filter(f"{quoted(source)} IS NOT NULL")
    return valid_rows.groupBy(source).agg(F.min_by(target, order_by).alias(target))


def drop_last_row(df: DataFrame, file_column: str, position_column: str) -> DataFrame:
    """Drop each file's last row unconditionally. ``position_column`` must be unique across files.

    Last positions come from a partial aggregate, so no file needs to be sorted or collected.
    """
    last_positions = (
        df.groupBy(file_column)
        .agg(F.max(position_column).alias(position_column))
        .select(position_column)
    )
    return lookup_join(df, last_positions, [position_column], "anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def left_join_many(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left join DataFrames on ``keys``, keeping exactly the keys of the first."""
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs)


def outer_join_many(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key and disjoint non-key columns.

    Chained full outer joins reshuffle the result at every step. A single aggregation over the
    union shuffles at most once, and not at all if the inputs were just grouped by the same keys.
    """
    unioned = union_all(dfs)
    value_columns = [quoted(name) for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.expr(f"max({name}) AS {name}") for name in value_columns]
    )


def cross_join_periods(df: DataFrame, calendar: DataFrame, period: str) -> DataFrame:
    """Cross join ``df`` with the distinct ``period`` values of ``calendar``, such as its years."""
    periods = calendar.agg(F.collect_set(period)).scalar()
    return df.withColumn("_periods", periods).selectExpr(
        "* EXCEPT (_periods)", f"explode(_periods) AS {period}"
    )
