"""Evaluate models on held-out years or against dense NumPy reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gablemart.plans.models import outlook, phases, profiles, sale_prices
from gablemart.statements import build_statement
from tests.awkward import generate_edge_case_tables
from tests.building import month_cells, records, write_tables
from tests.comparing import assert_rows, run_sql


@pytest.fixture(params=["sample_dir", "large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_growth_profiles(data_dir: str, first_year: int) -> pd.DataFrame:
    values = run_sql(build_statement("monthly_values"), data_dir).to_pandas()
    wide = values.pivot(index="zip", columns="month_end", values="home_value")
    year_end_values = wide[
        [date(year, 12, 31) for year in range(first_year, 2023)]
    ].dropna()
    return np.log(year_end_values.iloc[:, 1:] / year_end_values.iloc[:, :-1].to_numpy())


@pytest.mark.parametrize(("slack", "hit_share"), [(1.0, 1.0), (1.5, 0.97)])
def test_similar_markets_match_nearest_neighbors(spark, data_dir, slack, hit_share):
    growth = compute_growth_profiles(data_dir, 2017)
    peers_df = profiles.approx_similar_markets(spark, data_dir, slack=slack)
    result = peers_df.orderBy("zip", "rank_no").toPandas()
    pairwise_distances = np.linalg.norm(
        growth.to_numpy()[:, None] - growth.to_numpy(), axis=2
    )
    distances = result.distance.to_numpy().reshape(-1, 5)
    nearest = np.sort(pairwise_distances)[:, 1:6] + 1e-12
    assert (distances <= slack * nearest).all()
    assert (distances <= nearest[:, -1:]).mean() >= hit_share
    assert (
        not result.duplicated(["zip", "peer_zip"]).any()
        and (result.zip != result.peer_zip).all()
    )
    peer_deltas = (
        growth.loc[result.zip].to_numpy() - growth.loc[result.peer_zip].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(peer_deltas, axis=1), atol=1e-12
    )


def test_segment_inertia_does_not_exceed_growth_quintile_baseline(spark, data_dir):
    growth = compute_growth_profiles(data_dir, 2017)
    result = (
        profiles.market_segments(spark, data_dir)
        .toPandas()
        .set_index("zip")
        .sort_index()
    )
    assert list(result.index) == list(growth.index)
    np.testing.assert_allclose(
        np.log(result.total_ratio), growth.sum(axis=1), atol=1e-12
    )

    centroids = growth.groupby(result.segment).mean()
    assert list(centroids.sum(axis=1).sort_values().index) == [1, 2, 3, 4, 5]
    centroid_distances = np.linalg.norm(
        growth.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = centroid_distances[np.arange(len(result)), result.segment - 1]
    np.testing.assert_allclose(result.centre_distance, assigned_distances, atol=1e-12)
    assert (assigned_distances == centroid_distances.min(axis=1)).mean() >= 0.95

    quintiles = pd.qcut(result.total_ratio.rank(method="first"), 5, labels=False)
    baseline_inertia = (
        ((growth - growth.groupby(quintiles).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (assigned_distances**2).sum() <= baseline_inertia


def test_growth_factors_match_principal_components(spark, data_dir):
    growth = compute_growth_profiles(data_dir, 2013)
    _, singular_values, vectors = np.linalg.svd(
        growth - growth.mean(), full_matrices=False
    )
    explained_variance_ratio = singular_values**2 / (singular_values**2).sum()
    expected = [
        (i + 1, year, len(growth), float(explained_variance_ratio[i]), float(loading))
        for i, vector in enumerate(vectors[:3])
        for year, loading in enumerate(
            vector * np.sign(max(vector, key=abs)), start=2014
        )
    ]
    assert_rows(profiles.value_growth_factors(spark, data_dir), expected)


def test_identical_profiles_have_one_segment_and_no_factors(spark, tmp_path):
    cells = month_cells(2013, (1e5 + 777 * month for month in range(120)))
    data_dir = write_tables(
        tmp_path, home_values=[{"regionname": n, **cells} for n in range(49)]
    )
    assert_rows(profiles.value_growth_factors(spark, data_dir), [])
    segments_df = profiles.market_segments(spark, data_dir)
    assert_rows(segments_df.select("segment", "centre_distance"), [(1, 0.0)] * 49)


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_profiles_than_segments(spark, tmp_path, count):
    rows = [
        {
            "regionname": n,
            **month_cells(2013, (1e5 + n * month for month in range(120))),
        }
        for n in range(count + 1)
    ]
    rows[0]["d_2020_12_31"] = float("inf")
    data_dir = write_tables(tmp_path, home_values=rows)
    segments_df = profiles.market_segments(spark, data_dir).drop("total_ratio")
    assert_rows(segments_df, [(n, n, 0.0) for n in range(1, count + 1)])
    assert profiles.approx_similar_markets(spark, data_dir).count() == count * (
        count - 1
    )
    assert_rows(profiles.value_growth_factors(spark, data_dir), [])


def fit_index_by_dense_least_squares(data_dir: str) -> list[tuple]:
    prices = run_sql(
        """SELECT state_code, table_id || ':' || property_type AS series,
                  date_trunc('month', period_end)::DATE AS month, ln(median_sale_price) AS level
           FROM sale_periods WHERE median_sale_price > 0 AND NOT isnan(median_sale_price)""",
        data_dir,
    )
    expected = []
    for state, rows in prices.to_pandas().dropna().groupby("state_code"):
        counts = rows.groupby("month").size()
        design = np.hstack(
            [pd.get_dummies(rows.month), pd.get_dummies(rows.series)]
        ).astype(float)
        effects = np.linalg.lstsq(design, rows.level, rcond=None)[0]
        levels = 100 * np.exp(effects - effects[0])
        expected += [
            (state, m, n, float(level)) for (m, n), level in zip(counts.items(), levels)
        ]
    return expected


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_price_index_matches_least_squares_solution(
    spark, as_on_a_cluster, request, folder
):
    data_dir = request.getfixturevalue(folder)
    index_df = sale_prices.two_way_price_index(spark, data_dir)
    assert_rows(index_df, fit_index_by_dense_least_squares(data_dir))


def test_price_index_is_null_for_disconnected_months(spark, tmp_path):
    prices = [
        (1, 1, 100),
        (1, 2, 110),
        (2, 2, 5000),
        (2, 4, 6000),
        (3, 3, 70),
        (3, 5, 80),
    ]
    rows = records(
        "state_code property_type table_id period_end median_sale_price",
        *[
            ("AA", "House", area, date(2020, month, 28), price)
            for area, month, price in prices
        ],
        ("BB", "House", 1, date(2020, 3, 28), 9),
    )
    index_df = sale_prices.two_way_price_index(
        spark, write_tables(tmp_path, sale_periods=rows)
    )
    assert_rows(
        index_df.selectExpr("state_code", "month(month_start)", "price_index"),
        [
            *[("AA", 1, 100.0), ("AA", 2, 110.0), ("AA", 3, None), ("AA", 4, 132.0)],
            *[("AA", 5, None), ("BB", 3, 100.0)],
        ],
    )


def test_sale_price_model_outperforms_source_mean_baseline(spark, sample_dir):
    result = sale_prices.sale_price_model(spark, sample_dir).toPandas()
    baseline_sql = f"""SELECT zip, year, avg(price) FROM ({build_statement("source_prices")})
                 WHERE price_source <> 'sale' AND year >= 2021 GROUP BY ALL ORDER BY ALL"""
    baselines = result.sort_values(["zip", "year"])[["zip", "year", "baseline_price"]]
    np.testing.assert_allclose(baselines, run_sql(baseline_sql, sample_dir).to_pandas())
    assert result.predicted_price.between(0, np.inf, inclusive="neither").all()
    errors = (
        result[["predicted_price", "baseline_price"]].div(result.sale_price, axis=0) - 1
    ).abs()
    assert errors.predicted_price.median() < 0.5 * errors.baseline_price.median()


def test_held_out_sales_do_not_leak_into_price_model(spark, awkward_dir):
    fact_df = spark.createDataFrame(
        run_sql(build_statement("house_price_fact"), awkward_dir)
    )
    label_col = "median_sale_price_redfin"
    perturbed_df = fact_df.withColumn(
        label_col, F.expr(f"IF(year >= 2022, 1e9, {label_col})")
    )
    before_df, after_df = (
        sale_prices.predict_sale_prices(df, 2022) for df in (fact_df, perturbed_df)
    )
    assert_rows(
        after_df.drop("sale_price"),
        list(map(tuple, before_df.drop("sale_price").collect())),
    )

    untrained = sale_prices.predict_sale_prices(fact_df, first_year=0).toPandas()
    assert len(untrained) and untrained.predicted_price.equals(untrained.baseline_price)


def test_forecast_outperforms_naive_baseline(spark, large_sample_dir):
    result = outlook.value_forecast(spark, large_sample_dir).toPandas()
    values = run_sql(build_statement("monthly_values"), large_sample_dir).to_pandas()
    wide = values.pivot(index="zip", columns="month_end", values="home_value")
    wide = wide[wide[date(2021, 12, 31)].notna()]
    actual = result.pivot(index="zip", columns="month_end", values="actual_value")
    pd.testing.assert_frame_equal(actual, wide.iloc[:, -12:])
    assert list(result.groupby("zip").base_value.first()) == list(
        wide[date(2021, 12, 31)]
    )
    errors = (
        result[["forecast_value", "base_value"]].div(result.actual_value, axis=0) - 1
    ).abs()
    assert errors.forecast_value.mean() < 0.6 * errors.base_value.mean()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_decline_risk_meets_auc_and_brier_score_baselines(spark, large_sample_dir):
    result = outlook.price_decline_risk(spark, large_sample_dir).toPandas().dropna()
    declined = result.declined.astype(bool)
    baseline_auc = compute_roc_auc(-result.last_ratio, declined)
    assert compute_roc_auc(result.decline_risk, declined) >= baseline_auc
    assert ((result.decline_risk - declined) ** 2).mean() < 0.7 * declined.var(ddof=0)


@pytest.mark.parametrize(
    ("job", "estimate", "outcome", "highest"),
    [
        (outlook.value_forecast, "forecast_value", "actual_value", 1e7),
        (outlook.price_decline_risk, "decline_risk", "declined", 1),
    ],
)
def test_held_out_year_does_not_leak_into_outlook_models(
    spark, awkward_dir, tmp_path, job, estimate, outcome, highest
):
    rows = generate_edge_case_tables()["home_values"]
    training_rows = [
        {k: v for k, v in row.items() if not k.startswith("d_2022")} for row in rows
    ]
    expected = (
        job(spark, write_tables(tmp_path, home_values=training_rows))
        .drop(outcome)
        .collect()
    )
    assert expected and all(0 < row[estimate] < highest for row in expected)
    assert_rows(job(spark, awkward_dir).drop(outcome), list(map(tuple, expected)))


def test_outlook_models_fall_back_without_training_data(spark, tmp_path):
    rows = records("regionname d_2020_12_31 d_2021_12_31", (1, 80, 100))
    data_dir = write_tables(tmp_path, home_values=rows)
    assert_rows(
        outlook.value_forecast(spark, data_dir).select("forecast_value"),
        [(100.0,)] * 12,
    )
    assert_rows(outlook.price_decline_risk(spark, data_dir), [(1, 1.25, 0.5, None)])


def test_risk_model_handles_infinite_values(spark, tmp_path):
    rows = [
        {
            "regionname": n,
            **month_cells(2018, 1e5 * np.exp((n - 4.5) / 1000 * np.arange(48))),
        }
        for n in range(10)
    ]
    rows[0] |= dict.fromkeys(["d_2020_11_30", "d_2020_12_31"], np.inf)
    rows[1] |= dict.fromkeys(["d_2021_11_30", "d_2021_12_31"], np.inf)
    risks = outlook.price_decline_risk(
        spark, write_tables(tmp_path, home_values=rows)
    ).collect()
    assert len(risks) == 10 and all(0 <= row.decline_risk <= 1 for row in risks)


def test_turning_points_combine_home_values_listing_prices_and_inventory(
    spark, tmp_path
):
    """From 2018 on, ZIP 1 grows by 0.8 * 3% + 0.2 * 5% + 0.02 * 50% = 4.4%, which is a boom.

    Every other ZIP lacks one of the three signals and stays below the 4% boom threshold.
    """

    def build_series(yearly_rate: float) -> np.ndarray:
        return 1e5 * np.exp(np.cumsum([0] * 36 + [yearly_rate] * 36) / 12)

    rates = {
        1: (0.03, 0.05, -0.5),
        2: (0, 0.05, -0.5),
        3: (0.03, 0, -0.5),
        4: (0.03, 0.05, 0),
    }
    listings = [
        (str(zip_code), f"{2015 + n // 12}{n % 12 + 1:02d}", *measures)
        for zip_code, (_, price_rate, inventory_rate) in rates.items()
        for n, measures in enumerate(
            zip(build_series(price_rate), build_series(inventory_rate))
        )
    ]
    columns = "postal_code month_date_yyyymm median_listing_price active_listing_count"
    data_dir = write_tables(
        tmp_path,
        home_values=[
            {"regionname": z, **month_cells(2015, build_series(rates[z][0]))}
            for z in rates
        ],
        listing_months=records(columns, *listings),
    )
    turning_points_df = phases.market_turning_points(spark, data_dir)
    assert_rows(
        turning_points_df.where("to_phase = 'boom'").selectExpr(
            "zip", "from_phase", "year(month_start)"
        ),
        [(1, "standstill", 2018)],
    )


def test_detects_synthetic_turning_points_in_home_values_and_listings(spark, tmp_path):
    yearly_rates = [0.12] * 30 + [0.01] * 30 + [-0.1] * 30
    prices = 1e5 * np.exp(np.cumsum(yearly_rates) / 12)
    flat_with_spike = [1e5] * 40 + [1.01e5] + [1e5] * 49
    listings = [
        ("2", f"{2015 + n // 12}{n % 12 + 1:02d}", price)
        for n, price in enumerate(prices)
    ]
    listings[20] = (*listings[20][:2], 10 * prices[20])
    data_dir = write_tables(
        tmp_path,
        home_values=[
            {"regionname": 1, **month_cells(2015, prices)},
            {"regionname": 3, **month_cells(2015, flat_with_spike)},
        ],
        listing_months=records(
            "postal_code month_date_yyyymm median_listing_price", *listings
        ),
    )
    turning_points = (
        phases.market_turning_points(spark, data_dir)
        .orderBy("zip", "month_start")
        .collect()
    )
    expected = [
        ("boom", "standstill", date(2017, 7, 1)),
        ("standstill", "decline", date(2020, 1, 1)),
    ]
    assert [row.zip for row in turning_points] == [1, 1, 2, 2]
    for row, (from_phase, to_phase, month) in zip(turning_points, expected * 2):
        assert (row.from_phase, row.to_phase) == (from_phase, to_phase)
        assert abs((row.month_start - month).days) <= 125
