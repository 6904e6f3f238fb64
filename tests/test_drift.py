"""Tests for distribution drift, using inputs small enough to verify by hand."""

from datetime import date

from gablemart.operators.quantiles import compute_ks_distances
from gablemart.plans.quality.drift import listing_drift
from tests.building import NAN, write_tables
from tests.comparing import assert_rows

PRICES = {
    "202001": [1, 2, 3, 4],
    "202101": [3, 4, 5, None, NAN],
    "202002": [0.0, -1],
    "202102": [-0.0, 0.0, -1, -1],
    "202003": [1, 2],
    "202103": [1000, float("inf")],
    "202004": [None],
    "202104": [7],
    "202105": [7],
    "Total": [None],
}


def test_drift_handles_shifts_ties_and_all_null_months(
    spark, tmp_path, as_on_a_cluster
):
    listings = [
        {"month_date_yyyymm": month, "postal_code": "1", "median_listing_price": price}
        for month, prices in PRICES.items()
        for price in prices
    ]
    drift_df = listing_drift(spark, write_tables(tmp_path, listing_months=listings))
    assert drift_df.count() == 4 * 12
    assert_rows(
        drift_df.filter("measure = 'median_listing_price'").drop("measure"),
        [
            (date(2021, 1, 1), 3, 4, 0.6, 0.5),
            (date(2021, 2, 1), 4, 2, 1, 0),
            (date(2021, 3, 1), 2, 2, 1, 1),
            (date(2021, 4, 1), 1, 0, 1, None),
        ],
    )


def test_ks_distance_when_sample_size_product_exceeds_int64(spark):
    large_count = 10**12
    counts_df = spark.createDataFrame(
        [
            (1, 1.0, 3 * large_count, large_count),
            (1, 2.0, large_count, 3 * large_count),
        ],
        "k int, v double, a bigint, b bigint",
    )
    assert_rows(compute_ks_distances(counts_df, ["k"], "v", "a", "b"), [(1, 0.5)])
