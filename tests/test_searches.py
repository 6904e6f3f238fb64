"""Tests that neighbor and correlation searches match a brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pytest

from gablemart.operators import correlation
from gablemart.operators.correlation import find_top_correlated
from gablemart.operators.spatial import find_nearest_neighbors, sum_within_radius
from gablemart.plans.geography.neighbors import nearest_zips
from gablemart.session import create_report_df
from tests.building import records, write_tables
from tests.comparing import assert_rows


def make_clustered_points(count: int, dimensions: int) -> np.ndarray:
    """Generate points: a third identical, a third tightly clustered, the rest spread over a grid."""
    rng = np.random.default_rng(count)
    points = rng.normal(0, 1, (count, dimensions)).round(1)
    points[::3] = 0.25
    points[1::3] = rng.normal(0, 0.01, points[1::3].shape)
    return points


def points_to_dataframe(spark, points: np.ndarray):
    axes = [f"axis_{n}" for n in range(points.shape[1])]
    schema = ", ".join(["id bigint", *(f"{axis} double" for axis in axes)])
    return (
        create_report_df(
            spark, [(n, *point) for n, point in enumerate(points)], schema
        ),
        axes,
    )


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.sqrt(sum((column[:, None] - column) ** 2 for column in points.T))
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.mark.parametrize(
    ("count", "dimensions"), [(1, 2), (4, 1), (50, 2), (2000, 2), (1200, 5)]
)
def test_nearest_neighbors(spark, as_on_a_cluster, count, dimensions):
    points = make_clustered_points(count, dimensions)
    expected = [
        (point_id, rank, int(neighbor_id), float(distances[neighbor_id]))
        for point_id, distances in enumerate(compute_pairwise_distances(points))
        for rank, neighbor_id in enumerate(
            distances.argsort(kind="stable")[: min(5, count - 1)], start=1
        )
    ]
    points_df, axes = points_to_dataframe(spark, points)
    assert_rows(find_nearest_neighbors(points_df, "id", axes, 5), expected)


@pytest.mark.parametrize("radius", [0.0, 0.015, 0.5, 100.0])
def test_sum_within_radius(spark, as_on_a_cluster, radius):
    points = make_clustered_points(1500, 3)
    within_radius = compute_pairwise_distances(points) <= radius
    expected = [
        (point_id, int(neighbor_mask.sum()), int(np.flatnonzero(neighbor_mask).sum()))
        for point_id, neighbor_mask in enumerate(within_radius)
        if neighbor_mask.any()
    ]
    points_df, axes = points_to_dataframe(spark, points)
    weighted_df = points_df.selectExpr("*", "1 AS others", "id AS total")
    assert_rows(sum_within_radius(weighted_df, "id", axes, radius), expected)


def test_distance_ties_across_antimeridian_prefer_lower_zip(spark, tmp_path):
    places = [
        ("5", 0, 180),
        ("4", 0, -179.9),
        ("3", 0, 179.9),
        ("2", 0.1, -180),
        ("1", 0, 0),
    ]
    rows = records(
        "country_code postal_code latitude longitude", *[("US", *p) for p in places]
    )
    nearest_df = nearest_zips(spark, write_tables(tmp_path, postal_places=rows)).where(
        "zip = 5"
    )
    step_km = 6371 * np.pi / 1800
    antipode_km = 6371 * np.pi
    assert_rows(
        nearest_df,
        [
            (5, 1, 2, step_km),
            (5, 2, 3, step_km),
            (5, 3, 4, step_km),
            (5, 4, 1, antipode_km),
        ],
    )


@pytest.mark.parametrize("block_series", [1024, 7, 1])
def test_top_correlated_is_independent_of_block_size(
    spark, as_on_a_cluster, block_series
):
    rng = np.random.default_rng(6)
    series = rng.normal(0, 1, (40, 30)) + rng.normal(0, 1, 30)
    series[rng.random(series.shape) < 0.2] = np.nan
    series[:6] = series[6]
    series[7] = 0.1
    series[8, :20] = 0.3
    series[9, 20:] = np.nan
    series[10] = np.nan
    series_pdf = pd.DataFrame(series.T)
    expected = []
    for key, scores in series_pdf.corr(min_periods=15).items():
        ranked = (
            scores.drop(key)
            .dropna()
            .round(9)
            .sort_values(ascending=False, kind="stable")
        )
        for rank, peer in enumerate(ranked.index[:3], start=1):
            expected.append(
                (key, rank, peer, len(series_pdf[[key, peer]].dropna()), scores[peer])
            )

    rows = [
        (n, "all", [None if np.isnan(v) else v for v in row])
        for n, row in enumerate(series)
    ]
    rows += [
        (100, "alone", rows[0][2]),
        (101, None, rows[0][2]),
        (102, None, rows[0][2]),
    ]
    series_df = create_report_df(
        spark, rows, "id bigint, metro string, cells array<double>"
    )
    assert_rows(
        find_top_correlated(series_df, "id", "metro", "cells", 3, 15, block_series),
        expected,
    )


def test_most_tiles_are_pruned_for_clustered_series(spark, monkeypatch):
    rng = np.random.default_rng(1)
    series = np.repeat(rng.normal(size=(12, 40)), 100, axis=0) + rng.normal(
        0, 0.02, (1200, 40)
    )
    series[::97, :6] = np.nan
    series[5::200] = rng.normal(size=(6, 40))
    expected = [
        (key, rank, peer)
        for key, scores in pd.DataFrame(series.T).corr().round(9).items()
        for rank, peer in enumerate(scores.drop(key).nlargest(3).index, start=1)
    ]

    captured_tiles = []
    build_tiles = correlation._tiles
    monkeypatch.setattr(
        correlation,
        "_tiles",
        lambda *args: captured_tiles.append(build_tiles(*args)) or captured_tiles[0],
    )
    rows = [
        (n, "all", [None if np.isnan(v) else v for v in row])
        for n, row in enumerate(series)
    ]
    series_df = create_report_df(
        spark, rows, "id bigint, metro string, cells array<double>"
    )
    peers_df = find_top_correlated(
        series_df, "id", "metro", "cells", 3, 15, block_series=40
    )
    assert_rows(peers_df.select("id", "rank_no", "peer"), expected)
    tile_count, block_count = (
        captured_tiles[0].selectExpr("count(*)", "count_if(low = high)").first()
    )
    assert tile_count < block_count * (block_count + 1) / 2 / 3
