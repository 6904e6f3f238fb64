"""Tests that skew handling distributes hot keys across tasks and keeps results exact."""

import numpy as np
import pytest

from gablemart.operators.quantiles import (
    compute_weighted_quantiles,
    with_median_and_mad,
    with_rank,
)
from gablemart.operators.skew import SALT_COLUMN, salt_hot_keys, split_hot_groups
from gablemart.session import create_report_df
from tests.comparing import assert_rows

GROUPS = {
    "hot": np.random.default_rng(1).normal(0, 50, 1000).round().tolist(),
    "hot and odd": np.random.default_rng(2).lognormal(0, 9, 101).tolist(),
    "hot and flat": [3.0] * 50,
    "even": [4.0, -1.0, 2.0, 9.0],
    "single": [7.0],
}


@pytest.fixture
def rows(spark, as_on_a_cluster):
    pairs = [(key, value) for key, values in GROUPS.items() for value in values]
    indexed_rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return create_report_df(spark, indexed_rows, "id int, key string, value double")


def test_split_hot_groups_preserves_all_rows(rows):
    regular_df, hot_df = split_hot_groups(rows, ["key"])
    assert (regular_df.count(), hot_df.count()) == (5, 1151)
    assert split_hot_groups(regular_df, ["key"])[1] is None


def test_salting_distributes_hot_keys_and_preserves_join_matches(rows):
    salted_df, replicated_df = salt_hot_keys(
        rows, rows.select("key").distinct(), ["key"], "id"
    )
    assert (
        salted_df.groupBy("key", SALT_COLUMN)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        <= 40
    )
    assert replicated_df.filter("key = 'even'").count() == 1
    assert salted_df.join(replicated_df, ["key", SALT_COLUMN]).count() == rows.count()


def test_median_and_mad_are_exact_for_hot_and_regular_groups(rows):
    expected = []
    for key, values in GROUPS.items():
        median = float(np.median(values))
        mad = float(np.median(np.abs(np.subtract(values, median))))
        expected += [(key, len(values), median, mad)] * len(values)
    stats_df = with_median_and_mad(rows, ["key"], "value")
    assert_rows(
        stats_df.select("key", "group_rows", "group_median", "group_mad"), expected
    )


def test_equal_values_share_a_rank(rows):
    expected = [
        (key, value, sum(other < value for other in values), len(values))
        for key, values in GROUPS.items()
        for value in values
    ]
    assert_rows(with_rank(rows, ["key"], "value").drop("id"), expected)


def test_weighted_quantile_is_lowest_value_reaching_cumulative_weight(spark):
    weighted_rows = [
        ("a", 10.0, 0.5),
        ("a", 10.0, 0.5),
        ("a", 20.0, 1.0),
        ("a", 30.0, 2.0),
    ]
    df = create_report_df(spark, weighted_rows, "key string, price double, sold double")
    probabilities = {"low": 0.25, "middle": 0.5, "high": 0.51}
    assert_rows(
        compute_weighted_quantiles(df, ["key"], "price", "sold", probabilities),
        [("a", 4, 10, 20, 30)],
    )
