"""Split a source into batches by arrival time. Rows with a null timestamp go in the last batch."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _on_or_after_sql(time_col: str, cutoff: datetime) -> str:
    return f"({time_col} >= TIMESTAMP_NTZ '{cutoff}' OR {time_col} IS NULL)"


def filter_by_arrival_time(
    df: DataFrame,
    time_col: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Return the rows whose arrival time is in ``[since, before)``. Both bounds are optional."""
    if since:
        df = df.filter(_on_or_after_sql(time_col, since))
    return df.filter(f"NOT {_on_or_after_sql(time_col, before)}") if before else df


def split_into_batches(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split the rows at the ``cutoffs``; every row is in exactly one batch."""
    bounds = [None, *sorted(cutoffs), None]
    return [
        filter_by_arrival_time(df, time_col, since, before)
        for since, before in zip(bounds, bounds[1:])
    ]


def batch_index(time_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return each row's zero-based batch index, consistent with ``split_into_batches``."""
    return F.expr(
        " + ".join(
            ["0", *(f"int{_on_or_after_sql(time_col, cutoff)}" for cutoff in cutoffs)]
        )
    )
