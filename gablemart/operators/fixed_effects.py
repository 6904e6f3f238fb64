"""Direct least-squares solver for two-way (series and period) fixed effects.

Series effects are eliminated exactly, leaving one normal equation per period. Tasks aggregate the
equation terms one batch of series at a time, so the input to each group's final solve scales only
with its number of periods, not with its rows or series.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each group's partial period-pair weights and per-period residuals and row counts."""
    for batch in batches:
        for group, series in batch.groupby("grp"):
            periods, col_indices = np.unique(
                np.concatenate(series.periods.values), return_inverse=True
            )
            row_indices = np.repeat(np.arange(len(series)), series.periods.map(len))
            counts, totals = np.zeros((2, len(series), len(periods)))
            counts[row_indices, col_indices] = np.concatenate(series.counts.values)
            totals[row_indices, col_indices] = np.concatenate(series.totals.values)
            shares = counts / counts.sum(axis=1, keepdims=True)
            weights = shares.T @ counts
            residuals = (totals - shares * totals.sum(axis=1, keepdims=True)).sum(
                axis=0
            )
            a, b = np.nonzero(np.triu(weights))
            yield pd.DataFrame(
                {
                    "grp": group,
                    "a": periods[a],
                    "b": periods[b],
                    "link": weights[a, b],
                    "residual": np.where(a == b, residuals[a], 0),
                    "row_count": np.where(a == b, counts.sum(axis=0)[a], 0).astype(
                        np.int64
                    ),
                }
            )


def _solve_effects(terms: pd.DataFrame) -> pd.DataFrame:
    diagonal = terms[terms.a == terms.b].sort_values("a")
    a = np.searchsorted(diagonal.a, terms.a)
    b = np.searchsorted(diagonal.a, terms.b)
    weights = np.zeros((len(diagonal), len(diagonal)))
    weights[a, b] = weights[b, a] = np.where(a == b, 0, terms.link)

    connected = frontier = np.arange(len(diagonal)) == 0
    while frontier.any():
        frontier = weights[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_indices = np.flatnonzero(connected)[1:]
    laplacian = (np.diag(weights.sum(axis=1)) - weights)[
        np.ix_(free_indices, free_indices)
    ]
    effect = np.where(connected, 0.0, np.nan)
    effect[free_indices] = np.linalg.solve(
        laplacian, diagonal.residual.to_numpy()[free_indices]
    )
    return diagonal[["grp", "a", "row_count"]].assign(effect=effect)


def estimate_period_effects(
    df: DataFrame, group: str, series_keys: Sequence[str], period: str, value: str
) -> DataFrame:
    """Return ``row_count`` and the estimated ``effect`` per string ``group`` and integer ``period``.

    Effects are relative to the group's earliest period, and are null for periods not connected to
    it through a chain of shared series. Input columns must not contain nulls.
    """
    period_totals = df.groupBy(
        F.col(group).alias("grp"), *series_keys, F.col(period).alias("period")
    ).agg(F.expr("count(*) AS count"), F.sum(value).alias("total"))
    per_series = (
        period_totals.groupBy("grp", *series_keys)
        .agg(F.expr("collect_list(struct(period, count, total)) AS cells"))
        .selectExpr(
            "grp",
            "cells.period AS periods",
            "cells.count AS counts",
            "cells.total AS totals",
        )
    )
    terms = per_series.sortWithinPartitions("grp").mapInPandas(
        _compute_equation_terms,
        "grp string, a int, b int, link double, residual double, row_count bigint",
    )
    return (
        terms.groupBy("grp", "a", "b")
        .agg(*[F.sum(name).alias(name) for name in ("link", "residual", "row_count")])
        .groupBy("grp")
        .applyInPandas(
            _solve_effects, "grp string, a int, row_count bigint, effect double"
        )
        .toDF(group, period, "row_count", "effect")
    )
