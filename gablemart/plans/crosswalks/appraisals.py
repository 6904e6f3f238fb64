"""Appraisal metrics that extend the warehouse's unweighted means and first-listed ZIP mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import is_positive, is_present
from gablemart.operators import reshape
from gablemart.operators.joins import lookup_join
from gablemart.operators.reach import Reachability
from gablemart.operators.rollup import mean_of, sum_of
from gablemart.plans.crosswalks.first_listed import read_crosswalks, map_tracts_to_zips
from gablemart.plans.warehouse.keys import ZIP_YEAR
from gablemart.plans.warehouse.yearly import ALL_PURPOSES, APPRAISAL_MEASURES
from gablemart.sources.tables import read_input

LOAN_PURPOSES = ("Both", "Purchase", "Refinance")

TRACT_YEAR_PURPOSE = ["tract", "year", "purpose"]


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per tract, year and loan purpose, and flag out-of-order quartiles."""
    appraisals = read_input(spark, data_dir, "appraisals")
    wide_df = reshape.pivot_series(
        appraisals, TRACT_YEAR_PURPOSE, "seriesid", "value", APPRAISAL_MEASURES
    )
    is_ordered = """CASE WHEN value_p25 IS NOT NULL AND value_p75 IS NOT NULL
                      THEN value_median BETWEEN value_p25 AND value_p75 END"""
    return wide_df.withColumn("quartiles_ordered", F.expr(is_ordered))


def appraisal_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean appraised value per ZIP, year and loan purpose, weighted by appraisal count.

    The unweighted mean is included to show how much small tracts bias the warehouse metric. Only
    tracts with a non-null mean and a positive count are used.
    """
    appraisals = read_input(spark, data_dir, "appraisals").filter(
        f"purpose IN {LOAN_PURPOSES}"
    )
    measures = [sum_of("COUNT", "weight"), mean_of("MEAN", "level")]
    tracts = reshape.pivot_series(
        appraisals, TRACT_YEAR_PURPOSE, "seriesid", "value", measures
    )
    tract_to_zip = map_tracts_to_zips(*read_crosswalks(spark, data_dir))
    return (
        lookup_join(
            tracts.filter("weight > 0 AND level IS NOT NULL"), tract_to_zip, ["tract"]
        )
        .groupBy(*ZIP_YEAR, "purpose")
        .agg(
            F.expr("count(*) AS tract_count"),
            F.expr("sum(weight) AS appraisal_count"),
            F.expr("sum(weight * level) / sum(weight) AS weighted_mean"),
            F.expr("avg(level) AS unweighted_mean"),
        )
    )


def _get_weighted_links(
    crosswalk: DataFrame, source_col: str, target_col: str, weight_col: str
) -> DataFrame:
    """Return ``source``, ``target`` and ``weight`` for pairs whose first row has weight above 0."""
    return (
        crosswalk.filter(f"{source_col} IS NOT NULL AND {target_col} IS NOT NULL")
        .groupBy(source_col, target_col)
        .agg(F.min_by(weight_col, "line_no"))
        .toDF("source", "target", "weight")
        .filter(is_positive("weight"))
    )


def _allocate_amounts(amounts: DataFrame, links: DataFrame) -> DataFrame:
    """Allocate each source's yearly ``amount`` by weight to its targets, the next hop's sources."""
    total_weights = links.groupBy("source").agg(F.expr("sum(weight) AS total"))
    return (
        lookup_join(links, amounts.join(total_weights, "source"), ["source"])
        .groupBy(F.expr("target AS source"), "year")
        .agg(F.expr("sum(amount * (weight / total)) AS amount"))
    )


def appraisal_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate appraisal counts to all overlapping ZIPs, by land area and then residential ratio.

    Amounts are aggregated after each hop, so paths through a tract are never enumerated. Any share
    that maps to no ZIP is dropped.
    """
    tract_map, tract_zip = read_crosswalks(spark, data_dir)
    tract_links = _get_weighted_links(
        tract_map, "geoid_tract_20", "geoid_tract_10", "arealand_shared"
    )
    zip_links = _get_weighted_links(tract_zip, "tract", "zip", "res_ratio")
    counts = (
        read_input(spark, data_dir, "appraisals")
        .filter(f"{ALL_PURPOSES} AND seriesid = 'COUNT' AND year IS NOT NULL")
        .filter(is_present("value"))
        .groupBy(F.expr("tract AS source"), "year")
        .agg(F.expr("sum(value) AS amount"))
    )
    allocated = _allocate_amounts(_allocate_amounts(counts, tract_links), zip_links)
    reachability = Reachability(
        tract_links.select("source", "target"), zip_links.select("target", "source")
    )
    tract_counts = reachability.gather(
        counts.selectExpr("source", "year", "1 AS tracts"), ["year"]
    )
    return allocated.toDF(*ZIP_YEAR, "appraisal_count").join(
        tract_counts.toDF(*ZIP_YEAR, "tract_count"), ZIP_YEAR
    )
