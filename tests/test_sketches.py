"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from gablemart.plans.sketches import summaries
from tests.comparing import assert_rows, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_rows_by_key(sql: str, data_dir: str) -> dict:
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = query_rows_by_key(
        """SELECT state_code, year(period_end), list(median_sale_price) FROM sale_periods
           WHERE period_end IS NOT NULL AND NOT isnan(median_sale_price) GROUP BY ALL""",
        data_dir,
    )
    for state, year, count, *estimates in summaries.approx_price_quantiles(
        spark, data_dir
    ).collect():
        prices = np.array(*exact.pop((state, year)))
        assert count == len(prices)
        for probability, price in zip((0.1, 0.5, 0.9), estimates):
            assert price in prices
            assert (prices < price).sum() <= (probability + 0.001) * count + 1
            assert (prices <= price).sum() >= (probability - 0.001) * count - 1
    assert not exact


def test_tract_counts_are_within_five_percent(spark, data_dir):
    exact = query_rows_by_key(
        """SELECT statepostal, year, count(*), count(DISTINCT tract) FROM appraisals
           WHERE tract IS NOT NULL AND statepostal IS NOT NULL AND year IS NOT NULL
             AND NOT isnan(value)
           GROUP BY CUBE (statepostal, year)""",
        data_dir,
    )
    for state, year, count, estimate in summaries.approx_tract_coverage(
        spark, data_dir
    ).collect():
        exact_row_count, exact_tract_count = exact.pop((state, year))
        assert count == exact_row_count
        assert estimate == pytest.approx(exact_tract_count, rel=0.05, abs=2)
    assert not exact


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    expected = []
    for table, column in summaries.MONITORED_KEYS.items():
        values = run_sql(f"SELECT {column}::TEXT FROM {table}", data_dir)[0]
        counts = pd.Series(values).value_counts()
        heavy_hitters = counts[100 * counts >= counts.sum()]
        expected += [
            (table, key, count, counts.sum()) for key, count in heavy_hitters.items()
        ]
    assert expected
    assert_rows(summaries.approx_heavy_keys(spark, data_dir), expected)
