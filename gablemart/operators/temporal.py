"""Temporal joins that avoid a per-key Cartesian product."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gablemart.operators.joins import union_all
from gablemart.operators.skew import SALT_COLUMN, salt_hot_keys


def asof_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    event_time: str,
    fact_time: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the maximum fact with the same key at or before the event's time.

    Facts are compared by their remaining columns, from left to right; those columns are null for
    an event that precedes all facts. Facts are deduplicated to one per key and time, then unioned
    with the events to compute a running maximum. Hot keys are salted across window partitions.
    """
    value_cols = [name for name in facts.columns if name not in (*keys, fact_time)]
    fact_updates = facts.groupBy(*keys, F.col(fact_time).alias("_time")).agg(
        F.max(F.struct(*value_cols)).alias("_fact")
    )
    salted_events, fact_updates = salt_hot_keys(events, fact_updates, keys, event_id)
    salted_events = salted_events.selectExpr(
        "*", f"{event_time} AS _time", "true AS _event"
    )
    running_window = (
        Window.partitionBy(*keys, SALT_COLUMN)
        .orderBy("_time", F.asc_nulls_first("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([fact_updates, salted_events])
        .withColumn("_known", F.max("_fact").over(running_window))
        .filter("_event")
        .select(*events.columns, "_known.*")
    )


def period_join(
    periods: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    date_col: str,
) -> DataFrame:
    """Left-join each period to same-key points dated from ``start_col`` to ``end_col`` inclusive.

    The calendar year is part of the join key, so a period is compared only with points in the years
    it overlaps. Each such year without a match yields null point columns, which aggregates skip.
    """
    years_sql = f"explode(sequence(year({start_col}), greatest(year({start_col}), year({end_col})))) AS _year"
    left = periods.selectExpr("*", years_sql).alias("period")
    right = points.alias("point")
    same_key = " AND ".join(f"period.{key} = point.{key}" for key in keys)
    condition = F.expr(
        f"{same_key} AND _year = year({date_col}) AND {date_col} BETWEEN {start_col} AND {end_col}"
    )
    point_cols = [f"point.{name}" for name in points.columns if name not in keys]
    return (
        left.join(right, condition, "left")
        .select("period.*", *point_cols)
        .drop("_year")
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with the same key whose ``TIMESTAMP_NTZ`` values are at most ``tolerance`` apart.

    Time buckets of twice the tolerance become part of the join key. Each right row is replicated
    into the two buckets its band overlaps, so ``right`` should be the smaller side.
    """
    micros = tolerance // timedelta(microseconds=1)

    def to_micros(time_col: str) -> str:
        return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', {time_col})"

    def to_bucket(time_col: str, offset: int) -> str:
        return f"({to_micros(time_col)} + {offset}L) div {max(2 * micros, 1)}L"

    buckets_sql = f"explode(sequence({to_bucket(right_time, -micros)}, {to_bucket(right_time, micros)})) AS _slot"
    interval = f"INTERVAL {micros} MICROSECONDS"
    return (
        left.selectExpr("*", f"{to_bucket(left_time, 0)} AS _slot")
        .join(right.selectExpr("*", buckets_sql), [*keys, "_slot"])
        .filter(
            f"{left_time} BETWEEN {right_time} - {interval} AND {right_time} + {interval}"
        )
        .drop("_slot")
    )
