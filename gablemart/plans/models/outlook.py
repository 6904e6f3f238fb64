"""Twelve-month home value forecasts trained on historical momentum.

One pooled model covers all ZIPs, so those with a short history benefit from the others. Each ZIP
contributes one example per December. Data after December of ``base_year`` is not used for training.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.dates import month_end
from gablemart.plans.series.values import ValueSeries, december
from gablemart.storage.workspace import materialize

HORIZON = 12

# Lookback windows in months. Each feature is the mean monthly growth over one window.
MOMENTUM_SPANS = (1, 3, 6, 12)

# Monthly growth beyond 5 percent in either direction is treated as a data error and clipped.
MAX_MONTHLY_GROWTH = 0.05

RIDGE_PENALTY = 1e-3


def _monthly_growth_sql(start_offset: int, end_offset: int) -> str:
    """Build SQL for the mean monthly growth between two offsets from the example's December."""
    start, end = (
        f"get(cells, origin + {offset})" for offset in (start_offset, end_offset)
    )
    growth_sql = f"nanvl(ln({end} / {start}), NULL) / {end_offset - start_offset}"
    return f"sign({growth_sql}) * least(abs({growth_sql}), {MAX_MONTHLY_GROWTH}D)"


def _build_examples(series: ValueSeries, base_year: int) -> DataFrame:
    """Build ``momentum``, prior-year growth and next-year targets per ZIP and non-null December."""
    first_year = min(series.calendar.start // 12, base_year)
    months = range(december(first_year), december(base_year) + HORIZON + 1)
    lookback_exprs = [_monthly_growth_sql(-span, 0) for span in MOMENTUM_SPANS]
    # If a lookback starts in a missing month, fall back to the next shorter one available.
    momentum_exprs = [
        f"coalesce({', '.join(lookback_exprs[i::-1])}, 0D)"
        for i in range(len(lookback_exprs))
    ]
    target_exprs = [_monthly_growth_sql(0, step) for step in range(1, HORIZON + 1)]
    return (
        series.packed(months)
        .selectExpr(
            "zip", "cells", f"explode(sequence({first_year}, {base_year})) AS year"
        )
        .withColumn("origin", F.expr(f"12 * (year - {first_year})"))
        .filter("cells[origin] IS NOT NULL")
        .selectExpr(
            "zip",
            "year",
            "cells[origin] AS base_value",
            "cells[origin] / get(cells, origin - 12) AS last_ratio",
            f"array({', '.join(momentum_exprs)}) AS momentum",
            f"array({', '.join(target_exprs)}) AS growth_ahead",
            f"slice(cells, origin + 2, {HORIZON}) AS values_ahead",
            f"cells[origin + {HORIZON}] < cells[origin] AS declined",
        )
    )


def _fit_horizon_weights(train_df: DataFrame) -> np.ndarray:
    """Fit a ridge regression per forecast month and return the intercepts and momentum weights.

    The regressions share their features, so one pass sums the normal equations for all of them.
    """
    features = ["1D", *(f"momentum[{i}]" for i in range(len(MOMENTUM_SPANS)))]
    columns = [*features, *(f"growth_ahead[{i}]" for i in range(HORIZON))]
    products_sql = ", ".join(f"sum(feature * {column})" for column in columns)
    sums = np.zeros((len(features), len(columns)))
    for row in (
        train_df.selectExpr(
            "*", f"posexplode(array({', '.join(features)})) AS (at, feature)"
        )
        .groupBy("at")
        .agg(F.expr(f"array({products_sql}) AS sums"))
        .collect()
    ):
        sums[row.at] = row.sums
    gram, moments = np.hsplit(sums, [len(features)])
    return np.linalg.lstsq(
        gram + RIDGE_PENALTY * np.diag(gram.diagonal()), moments, rcond=None
    )[0].T


def value_forecast(
    spark: SparkSession, data_dir: str, base_year: int = 2021
) -> DataFrame:
    """Forecast each ZIP's value for the twelve months after ``base_year``, alongside actuals."""
    examples_df = materialize(
        _build_examples(ValueSeries.read(spark, data_dir), base_year)
    )
    train_df = examples_df.filter(f"year < {base_year} AND last_ratio IS NOT NULL")
    weights = _fit_horizon_weights(
        train_df.filter("forall(growth_ahead, each -> each IS NOT NULL)")
    )
    predictions_sql = ", ".join(
        " + ".join(
            [f"{intercept}D", *(f"{w}D * momentum[{i}]" for i, w in enumerate(slopes))]
        )
        for intercept, *slopes in weights.tolist()
    )
    clipped_growth_sql = (
        f"greatest(least(growth, {MAX_MONTHLY_GROWTH}D), -{MAX_MONTHLY_GROWTH}D)"
    )
    return (
        examples_df.filter(f"year = {base_year}")
        .selectExpr("*", f"posexplode(array({predictions_sql})) AS (at, growth)")
        .select(
            "zip",
            month_end(F.expr(f"at + {december(base_year) + 1}")).alias("month_end"),
            "base_value",
            F.expr(
                f"base_value * exp({clipped_growth_sql} * (at + 1)) AS forecast_value"
            ),
            F.expr("values_ahead[at] AS actual_value"),
        )
    )


def price_decline_risk(
    spark: SparkSession, data_dir: str, base_year: int = 2021
) -> DataFrame:
    """Score each ZIP's decline probability for the year after ``base_year`` by logistic regression."""
    examples_df = materialize(
        _build_examples(ValueSeries.read(spark, data_dir), base_year)
        .filter("last_ratio IS NOT NULL")
        .select("zip", "year", "last_ratio", "momentum", "declined")
    ).withColumns(
        {"features": array_to_vector("momentum"), "label": F.expr("double(declined)")}
    )
    train_df = examples_df.filter(f"year < {base_year} AND declined IS NOT NULL")
    scoring_df = examples_df.filter(f"year = {base_year}")
    decline_count, total_count = train_df.selectExpr(
        "count_if(declined)", "count(*)"
    ).first()
    if 0 < decline_count < total_count:
        model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=25, tol=1e-4).fit(
            train_df
        )
        scoring_df = model.transform(scoring_df)
        risk = vector_to_array("probability")[1]
    else:
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = F.lit((decline_count + 1) / (total_count + 2))
    return scoring_df.select(
        "zip", "last_ratio", risk.alias("decline_risk"), "declined"
    )
