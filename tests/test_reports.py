"""Tests for the report jobs, using inputs small enough to verify by hand."""

from datetime import date, datetime

import pytest

from gablemart.catalog import JOBS
from tests.building import NAN, month_cells, records, write_tables
from tests.comparing import assert_rows

JAN = date(2020, 1, 31)
FEB = date(2020, 2, 29)
MAR = date(2020, 3, 31)
APR = date(2020, 4, 30)
MAY = date(2020, 5, 31)
JUN = date(2020, 6, 30)

FOOTER = [{"month_date_yyyymm": "Total"}]


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def series(*rows: tuple) -> list[dict]:
    """Build home value index rows from (ZIP, metro, monthly values), starting in January 2020."""
    return [
        {"regionname": z, "metro": metro, **month_cells(2020, v)}
        for z, metro, v in rows
    ]


def make_us_places(*rows: tuple) -> list[dict]:
    return records(
        "country_code postal_code place_name admin_code1", *(("US", *r) for r in rows)
    )


def test_loss_audit_attributes_each_appraisal_to_first_failing_step(report):
    audit_df = report(
        "crosswalk_loss_audit",
        appraisals=records(
            "statepostal year tract seriesid purpose value",
            ("NY", 2020, 1, "COUNT", "Both", 10),
            ("NY", 2020, 1, "COUNT", "Both", 10),
            ("NY", 2020, 1, "MEAN", "Both", 500),
            ("NY", 2020, 1, "count", "Both", NAN),
            ("NY", 2020, 1, "COUNT", "Purchase", 3),
            ("NY", 2020, 2, "COUNT", "Both", 4),
            ("NY", 2020, None, "COUNT", "Both", 1),
            ("NY", 2020, 3, "COUNT", "Both", 7),
            (None, None, 1, "COUNT", "Both", 2),
        ),
        tract_map=records(
            "geoid_tract_20 geoid_tract_10", (1, 11), (2, None), (2, 11), (3, 13)
        ),
        tract_zip=records("tract zip", (11, 601), (13, None), (13, 601)),
    )
    assert_rows(
        audit_df,
        [
            ("NY", 2020, "mapped", 3, 1, 20),
            ("NY", 2020, "no_value", 1, 1, 0),
            ("NY", 2020, "not_selected", 1, 1, 0),
            ("NY", 2020, "no_2010_tract", 2, 1, 5),
            ("NY", 2020, "no_zip", 1, 1, 7),
            (None, None, "not_selected", 1, 1, 2),
        ],
    )


def test_crosswalk_ambiguity_compares_first_zip_with_largest_share(report):
    crosswalk_rows = records(
        "tract zip res_ratio",
        *[(1, 10, 0.2), (1, 20, 0.7), (1, 10, 0.9)],
        *[(2, 40, -1), (2, 30, NAN)],
        *[(3, None, 0.8), (3, 50, 0.1), (3, 60, 0.1)],
        *[(4, 70, 1), (4, 70, 1), (None, 10, 1), (None, 20, 1)],
    )
    assert_rows(
        report("crosswalk_ambiguity", tract_zip=crosswalk_rows),
        [
            (1, 2, 10, 0.2, 20, 0.7, False),
            (2, 2, 40, 0.0, 40, 0.0, True),
            (3, 2, None, None, 50, 0.1, False),
        ],
    )


def test_appraisals_are_apportioned_by_land_area_then_residential_ratio(report):
    """Tract 1 allocates 75 to 2010 tract 11 and 25 to 12; tract 2 allocates 20 to 12, with 20 unmapped."""
    apportioned_df = report(
        "appraisal_apportioned",
        appraisals=records(
            "tract value seriesid purpose year",
            *[
                (*row, "COUNT", "Both", 2020)
                for row in ((1, 60), (1, 40), (2, 40), (2, NAN))
            ],
        ),
        tract_map=records(
            "geoid_tract_20 geoid_tract_10 arealand_shared",
            *[(1, 11, 3), (1, 12, 1), (1, 12, 99), (2, 12, 5), (2, 13, 5), (2, 11, 0)],
        ),
        tract_zip=records(
            "tract zip res_ratio", (11, 601, 0.1), (11, 602, 0.4), (12, 602, 0.3)
        ),
    )
    assert_rows(apportioned_df, [(601, 2020, 15.0, 1), (602, 2020, 105.0, 2)])


def test_geo_rollup_counts_each_zip_once_per_level(report):
    rollup_df = report(
        "geo_rollup",
        sale_periods=records(
            "region median_sale_price homes_sold period_end",
            *[
                ("Zip: 1", 100, 1, MAR),
                ("Zip: 2", 300, 2, MAR),
                ("Zip: 3", 800, 4, MAR),
            ],
        ),
        home_values=records(
            "regionname metro countyname d_2020_12_31",
            (1, "M", "A", 50),
            (2, "M", "B", None),
        ),
        postal_places=make_us_places(
            ("1", "x", "NY"), ("1", "y", "NJ"), ("2", "z", "NY")
        ),
    )
    assert_rows(
        rollup_df.drop("year"),
        [
            ("county", "NY", "A", None, 1, 0, 1, 100, None, 50),
            ("county", "NY", "B", None, 1, 0, 2, 300, None, None),
            ("metro", None, None, "M", 2, 0, 3, 200, None, 50),
            ("state", "NY", None, None, 2, 0, 3, 200, None, 50),
            ("nation", None, None, None, 3, 0, 7, 400, None, 50),
            ("county", None, None, None, 1, 0, 4, 800, None, None),
            ("metro", None, None, None, 1, 0, 4, 800, None, None),
            ("state", None, None, None, 1, 0, 4, 800, None, None),
        ],
    )


def test_missing_zip_price_falls_back_to_city_then_state(report):
    cities = ["a", "a", "a", "b", "c", "a"]
    prices_df = report(
        "best_price_estimate",
        home_values=records("regionname d_2020_12_31", (1, 100), (2, 0), (4, 900)),
        sale_periods=records(
            "region median_sale_price period_end",
            ("Zip: 1", 7, MAR),
            ("Zip: 2", 300, MAR),
        ),
        postal_places=make_us_places(*zip("123456", cities, ["NY"] * 5 + ["NJ"])),
    )
    assert_rows(
        prices_df.drop("year"),
        [
            *[(1, 100, "index"), (2, 300, "sale"), (3, 200, "city")],
            *[(4, 900, "index"), (5, 300, "state"), (6, None, "none")],
        ],
    )


def test_asof_join_matches_latest_listing_month_available_at_release(report):
    timestamps = [datetime(2020, 4, n + 1) for n in range(5)]
    listings = records(
        "postal_code month_date_yyyymm landed_at median_listing_price",
        ("1", "202002", timestamps[1], 10),
        ("1", "202001", timestamps[2], 20),
        ("1", "202002", timestamps[3], 30),
        ("1", "202002", timestamps[3], NAN),
    )
    releases = [("Zip: 1", ts) for ts in (*timestamps[:3], timestamps[4], None)] + [
        ("Zip: 2", timestamps[4])
    ]
    matched_df = report(
        "sales_asof_listings",
        listing_months=listings + FOOTER,
        sale_periods=records("region last_updated", *releases),
    )
    assert_rows(
        matched_df.select("line_no", "listing_line_no", "median_listing_price"),
        [(1, None, None), (2, 1, 10), (3, 1, 10), (4, 4, None), (6, None, None)],
    )


def test_sale_period_matches_listing_months_starting_within_it(report):
    listing_prices = [
        ("202001", 100),
        ("202002", 200),
        ("202002", 300),
        ("202003", 0),
        ("202004", 700),
    ]
    listings = records("month_date_yyyymm median_listing_price", *listing_prices)
    aligned_df = report(
        "sale_period_listings",
        listing_months=[row | {"postal_code": "1"} for row in listings] + FOOTER,
        sale_periods=records(
            "region period_begin period_end median_sale_price",
            ("Zip: 1", date(2020, 1, 1), MAR, 100),
            ("Zip: 1", date(2020, 1, 2), date(2020, 4, 1), NAN),
            ("Zip: 1", MAY, JUN, 100),
            ("Zip: 1", None, MAR, 100),
        ),
    )
    assert_rows(
        aligned_df.drop("zip", "period_end"),
        [(1, 3, 200, 0.5), (2, 3, 400, None), (3, 0, None, None)],
    )


def test_seasonal_factors_are_averaged_over_complete_years(report):
    counts = {2019: [13] + [1] * 11, 2020: [5] * 12, 2021: [9] * 11 + [NAN]}
    months = [
        (f"{y}{n:02d}", count)
        for y in counts
        for n, count in enumerate(counts[y], start=1)
    ]
    listings = records("month_date_yyyymm new_listing_count", ("202001", 999), *months)
    factors_df = report(
        "listing_seasonality",
        listing_months=[r | {"postal_code": "1"} for r in listings] + FOOTER,
    )
    assert_rows(
        factors_df, [(1, 1, 3.75, 2), *((1, month, 0.75, 2) for month in range(2, 13))]
    )


def test_gap_fill_interpolates_by_month_without_extrapolating(report):
    values = series(
        (1, None, [None, 10, 0, NAN, 40, None]), (1, None, [9] * 6), (2, None, [0])
    )
    assert_rows(
        report("value_gap_fill", home_values=values),
        [
            (1, FEB, 10.0, False),
            (1, MAR, 20.0, True),
            (1, APR, 30.0, True),
            (1, MAY, 40.0, False),
        ],
    )


def test_max_drawdown_uses_earliest_months_on_ties(report):
    values = series(
        (1, None, [100, 100, 80, None, 80, 100]),
        (2, None, [50, 45, 200, 100, 199]),
        (3, None, [1, 1, 0, 2]),
    )
    assert_rows(
        report("value_drawdown", home_values=values),
        [(1, 0.8, JAN, MAR, JUN), (2, 0.5, MAR, APR, None), (3, 1.0, None, None, None)],
    )


def test_metro_chain_index_does_not_jump_when_zip_is_added(report):
    values = series(
        (1, "M", [10, 20, 20, None, 70]),
        (2, "M", [None, 1000, 9000]),
        (3, None, [1, 5, 9]),
    )
    assert_rows(
        report("metro_chain_index", home_values=values).drop("metro"),
        [
            *[(JAN, 0, 1.0, 100.0), (FEB, 1, 2.0, 200.0), (MAR, 2, 3.0, 600.0)],
            *[(APR, 0, 1.0, 600.0), (MAY, 0, 1.0, 600.0)],
        ],
    )
