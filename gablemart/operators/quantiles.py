"""Exact ranks, medians and weighted quantiles for groups of any size.

Spark's ``percentile`` and ordered windows both process an entire group in one task. These
operators aggregate each group by distinct value, range-partition the values and sum each partition
separately, so only one subtotal per partition is combined. Keys and values must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.operators.skew import split_hot_groups
from gablemart.storage.workspace import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Return ``weight``, ``weight_below`` and ``group_weight`` per key and distinct value."""
    partitioned = materialize(
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight).alias("weight"))
        .repartitionByRange(*keys, value_col)
        .withColumn("_range", F.spark_partition_id())
    )
    keys_sql = ", ".join(keys)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr(
            *keys,
            "_range",
            f"sum(weight) OVER (PARTITION BY {keys_sql} ORDER BY _range {frame}) AS _offset",
            f"sum(weight) OVER (PARTITION BY {keys_sql}) AS group_weight",
        )
    )
    running_sum = f"sum(weight) OVER (PARTITION BY {keys_sql}, _range ORDER BY {value_col} {frame})"
    return partitioned.join(offsets, [*keys, "_range"]).selectExpr(
        *keys,
        value_col,
        "weight",
        f"coalesce(_offset, 0) + coalesce({running_sum}, 0) AS weight_below",
        "group_weight",
    )


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rows_below``, the number of strictly lower values in the group, and ``group_rows``.

    Rows with a null value are kept but not counted, and get null in both columns.
    """
    # Materialize first: a recomputed floating-point value might not match itself in the join.
    df = materialize(df)
    ranks = compute_distribution(
        df.filter(f"{value_col} IS NOT NULL"), keys, value_col, F.lit(1)
    ).selectExpr(
        *keys, value_col, "weight_below AS rows_below", "group_weight AS group_rows"
    )
    return df.join(ranks, [*keys, value_col], "left")


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the total weight and the weighted quantiles per key.

    ``quantiles`` maps output column names to fractions. Each quantile is the lowest value whose
    cumulative weight reaches that fraction of the total.
    """
    quantile_exprs = [
        F.expr(
            f"min(IF(weight_below + weight >= {fraction}D * group_weight, {value_col}, NULL))"
        )
        for fraction in quantiles.values()
    ]
    return (
        compute_distribution(df, keys, value_col, F.col(weight_col))
        .groupBy(*keys)
        .agg(F.max("group_weight"), *quantile_exprs)
        .toDF(*keys, weight_col, *quantiles)
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return ``group_rows`` and the exact median (mean of the one or two middle values) per key."""
    return (
        compute_distribution(df, keys, value_col, F.lit(1))
        .filter(
            "2 * weight_below <= group_weight AND 2 * (weight_below + weight) >= group_weight"
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(group_weight) AS group_rows"),
            F.avg(value_col).alias(output_col),
        )
    )


def _with_mad_by_window(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    return df.selectExpr(
        "*",
        f"count(*) {window} AS group_rows",
        f"median({value_col}) {window} AS group_median",
    ).selectExpr("*", f"median(abs({value_col} - group_median)) {window} AS group_mad")


def _with_mad_by_range(
    hot_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the median and MAD to hot groups. Each broadcast has at most ``MAX_HOT_KEYS`` rows."""
    with_median = hot_df.join(
        F.broadcast(compute_medians(hot_df, keys, value_col, "group_median")),
        list(keys),
    )
    deviations = with_median.selectExpr(
        *keys, f"abs({value_col} - group_median) AS apart"
    )
    mad_df = compute_medians(deviations, keys, "apart", "group_mad").drop("group_rows")
    return with_median.join(F.broadcast(mad_df), list(keys))


def with_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_rows``, ``group_median`` and ``group_mad`` (median absolute deviation).

    Group sizes are counted first. Small groups use Spark's built-in median, which needs one
    shuffle for both statistics; only hot groups use ``compute_medians``.
    """
    small_df, hot_df = split_hot_groups(df, keys)
    small_with_stats = _with_mad_by_window(small_df, keys, value_col)
    if hot_df is None:
        return small_with_stats
    return small_with_stats.unionByName(
        _with_mad_by_range(materialize(hot_df), keys, value_col)
    )


def compute_ks_distances(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    first_col: str,
    second_col: str,
) -> DataFrame:
    """Return the exact Kolmogorov-Smirnov ``ks_distance`` between two non-empty samples per key.

    ``first_col`` and ``second_col`` hold each value's frequency in the two samples. Scaling them by
    the other sample's size keeps them integral, so one running sum gives every CDF difference
    without rounding.
    """
    sample_sizes = counts.groupBy(*keys).agg(
        F.sum(first_col).cast("decimal(18,0)").alias("_first"),
        F.sum(second_col).cast("decimal(18,0)").alias("_second"),
    )
    sample_sizes = materialize(sample_sizes.filter("_first > 0 AND _second > 0"))
    scaled_diff = F.expr(f"{first_col} * _second - {second_col} * _first")
    return (
        compute_distribution(
            counts.join(sample_sizes, list(keys)), keys, value_col, scaled_diff
        )
        .groupBy(*keys)
        .agg(F.expr("max(abs(weight_below + weight)) AS _gap"))
        .join(sample_sizes, list(keys))
        .selectExpr(*keys, "double(_gap) / double(_first * _second) AS ks_distance")
    )
