"""Similarity search, clustering and PCA on ZIP growth profiles (December-to-December log growth)."""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.operators.spatial import find_nearest_neighbors
from gablemart.plans.series.values import ValueSeries
from gablemart.session import create_report_df
from gablemart.storage.workspace import materialize

SEGMENT_SEED = 7

# A total variance below this is floating-point noise from identical profiles.
VARIANCE_EPSILON = 1e-28


def approx_similar_markets(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    first_year: int = 2017,
    last_year: int = 2022,
    slack: float = 1.5,
) -> DataFrame:
    """Find each ZIP's approximate nearest neighbors nationwide by growth profile.

    A neighbor is at most ``slack`` times as far as the true neighbor of the same rank. At 1.5,
    recall is about 99 percent; at 1 the search is exact but more expensive.
    """
    feature_cols = [f"growth_{year}" for year in range(first_year + 1, last_year + 1)]
    profiles_df = ValueSeries.read(spark, data_dir).yearly_profiles(
        first_year, last_year
    )
    points_df = profiles_df.selectExpr(
        "zip", *[f"growths[{i}] AS {name}" for i, name in enumerate(feature_cols)]
    )
    peers_df = find_nearest_neighbors(
        points_df, "zip", feature_cols, count, slack=slack
    )
    return peers_df.withColumnRenamed("neighbor", "peer_zip")


def market_segments(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    first_year: int = 2017,
    last_year: int = 2022,
) -> DataFrame:
    """Cluster ZIPs by growth profile using k-means; segment 1 has the lowest growth.

    ``centre_distance`` is the distance from a ZIP's profile to its segment's centroid, so large
    values indicate markets that fit no segment well.
    """
    profiles_df = materialize(
        ValueSeries.read(spark, data_dir)
        .yearly_profiles(first_year, last_year)
        .selectExpr("zip", "element_at(cells, -1) / cells[0] AS total_ratio", "growths")
    )
    clustered_df = _with_segment(profiles_df, count)
    means_sql = ", ".join(f"avg(growths[{i}])" for i in range(last_year - first_year))
    centroids_df = clustered_df.groupBy("segment").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(growths, centre, (own, usual) -> power(own - usual, 2))"
    )
    return clustered_df.join(F.broadcast(centroids_df), "segment").selectExpr(
        "zip",
        "total_ratio",
        "segment",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def _with_segment(profiles_df: DataFrame, count: int) -> DataFrame:
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", F.lit(1))
    features_df = profiles_df.withColumn("features", array_to_vector("growths"))
    # The default solver fails if there are fewer distinct profiles than segments.
    k_means = KMeans(
        k=count, solver="row", initSteps=3, maxIter=60, tol=1e-5, seed=SEGMENT_SEED
    )
    model = k_means.fit(features_df)
    segment_ids = (
        np.argsort(np.argsort([centroid.sum() for centroid in model.clusterCenters()]))
        + 1
    )
    return model.transform(features_df).withColumn(
        "segment", F.get(F.lit(segment_ids.tolist()), F.col("prediction"))
    )


def value_growth_factors(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    first_year: int = 2013,
    last_year: int = 2022,
) -> DataFrame:
    """Compute the principal components of yearly growth across ZIPs.

    A single aggregation computes the covariances between years; only that matrix is decomposed.
    """
    years = range(first_year + 1, last_year + 1)
    pairs = combinations_with_replacement(range(len(years)), 2)
    covariances_sql = ", ".join(
        f"covar_pop(growths[{a}], growths[{b}])" for a, b in pairs
    )
    profiles_df = ValueSeries.read(spark, data_dir).yearly_profiles(
        first_year, last_year
    )
    zip_count, upper_triangle = profiles_df.selectExpr(
        "count(*)", f"array({covariances_sql})"
    ).first()
    factors = (
        _compute_principal_components(upper_triangle, len(years), count)
        if zip_count > count
        else ()
    )
    return create_report_df(
        spark,
        [
            (factor_no, year, zip_count, share, loading)
            for factor_no, (share, loadings) in enumerate(factors, start=1)
            for year, loading in zip(years, loadings)
        ],
        "factor_no int, year int, zip_count bigint, variance_share double, loading double",
    )


def _compute_principal_components(
    upper_triangle: list[float], size: int, count: int
) -> Iterator[tuple[float, list]]:
    """Yield the explained variance ratio and unit eigenvector of the top ``count`` components."""
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = upper_triangle
    if not covariance.trace() > VARIANCE_EPSILON:
        return
    variances, vectors = np.linalg.eigh(covariance, UPLO="U")
    for variance, vector in list(zip(variances, vectors.T))[::-1][:count]:
        sign = np.sign(vector[np.abs(vector).argmax()])
        yield max(variance, 0.0) / covariance.trace(), (sign * vector).tolist()
