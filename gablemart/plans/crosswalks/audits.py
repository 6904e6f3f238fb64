"""Audits of the first-listed crosswalk rule (mappings, losses, ambiguity) and stable tract areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import positive_or_null
from gablemart.operators.components import connected_components
from gablemart.operators.joins import left_join_many, lookup_join, union_all
from gablemart.operators.reach import Reachability
from gablemart.plans.crosswalks.first_listed import read_crosswalks, tract_routes
from gablemart.plans.warehouse.yearly import ALL_PURPOSES, APPRAISAL_SERIES
from gablemart.sources.tables import read_input
from gablemart.storage.workspace import materialize


def _links(crosswalk: DataFrame, *columns: str) -> DataFrame:
    return crosswalk.select(*columns).dropna().distinct()


def crosswalk_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every 2020 tract to its ZIP and count its candidate mappings.

    The candidates are the tract's distinct 2010 tracts and the distinct ZIPs that overlap any of
    them. A tract with multiple candidates may have its appraisals assigned to the wrong ZIP.
    """
    tract_map, tract_zip = read_crosswalks(spark, data_dir)
    overlaps = _links(tract_map, "geoid_tract_20", "geoid_tract_10").toDF(
        "tract", "tract_10"
    )
    zip_tracts = _links(tract_zip, "zip", "tract")
    zip_weights = zip_tracts.selectExpr("zip AS source", "1 AS zip_options").distinct()
    candidate_counts = [
        overlaps.groupBy("tract").agg(F.expr("count(*) AS tract_10_options")),
        Reachability(zip_tracts, overlaps)
        .gather(zip_weights)
        .withColumnRenamed("target", "tract"),
    ]
    return left_join_many(
        [tract_routes(tract_map, tract_zip), *candidate_counts], ["tract"]
    ).selectExpr(
        "tract AS tract_20",
        "tract_10",
        "zip",
        """CASE WHEN tract_10 IS NULL THEN 'no_2010_tract' WHEN zip IS NULL THEN 'no_zip'
                ELSE 'mapped' END AS status""",
        "coalesce(tract_10_options, 0) AS tract_10_options",
        "coalesce(zip_options, 0) AS zip_options",
    )


def crosswalk_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appraisal rows by state, year and outcome: mapped, or the step that dropped them.

    A row's outcome is the first match among ``no_value``, ``not_selected``, ``no_2010_tract``,
    ``no_zip`` and ``mapped``, so the row counts sum to the table's total.
    """
    exclusion_reason_sql = f"""CASE WHEN nanvl(value, NULL) IS NULL THEN 'no_value'
                      WHEN year IS NOT NULL AND {ALL_PURPOSES} AND seriesid IN {APPRAISAL_SERIES}
                      THEN NULL ELSE 'not_selected' END AS unused"""
    count_sql = (
        f"sum(IF(seriesid = 'COUNT' AND {ALL_PURPOSES}, nanvl(value, NULL), NULL))"
    )
    per_tract = (
        read_input(spark, data_dir, "appraisals")
        .groupBy("statepostal", "year", "tract", F.expr(exclusion_reason_sql))
        .agg(F.expr("count(*) AS row_count"), F.expr(f"{count_sql} AS appraisal_count"))
    )
    tract_mapping = tract_routes(*read_crosswalks(spark, data_dir))
    outcome_sql = """CASE WHEN unused IS NOT NULL THEN unused
                      WHEN tract_10 IS NULL THEN 'no_2010_tract'
                      WHEN zip IS NULL THEN 'no_zip' ELSE 'mapped' END AS outcome"""
    return (
        lookup_join(per_tract, tract_mapping, ["tract"], "left")
        .groupBy("statepostal", "year", F.expr(outcome_sql))
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(tract) AS tract_count"),
            F.expr("coalesce(sum(appraisal_count), 0D) AS appraisal_count"),
        )
    )


def crosswalk_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each multi-ZIP tract's first-listed ZIP with its top ZIP by residential share.

    A ZIP's share is the ``res_ratio`` of its first row for the tract; a missing or negative ratio
    counts as 0. Ties go to the ZIP listed first.
    """
    tract_zip_shares = (
        read_input(spark, data_dir, "tract_zip")
        .filter("tract IS NOT NULL")
        .groupBy("tract", "zip")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min_by(
                F.coalesce(positive_or_null("res_ratio"), F.lit(0.0)), "line_no"
            ).alias("ratio"),
        )
        .withColumn("share", F.expr("IF(zip IS NULL, NULL, ratio)"))
    )
    return (
        tract_zip_shares.groupBy("tract")
        .agg(
            F.expr("count(zip) AS zip_count"),
            F.expr("min_by(zip, line_no) AS first_zip"),
            F.expr("min_by(share, line_no) AS first_share"),
            F.expr("max_by(zip, struct(share, ~line_no)) AS main_zip"),
            F.expr("max(share) AS main_share"),
        )
        .filter("zip_count > 1")
        .withColumn("first_is_main", F.expr("first_zip <=> main_zip"))
    )


def tract_stable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping tracts into the smallest areas that both censuses have in common.

    Each 2020 tract links its 2010 tracts to the one with the lowest ID (the anchor), so connected
    components are computed over 2010 tracts only. An area's ID is its lowest 2010 tract ID.
    """
    overlaps = read_input(spark, data_dir, "tract_map").select(
        "geoid_tract_20", "geoid_tract_10"
    )
    overlaps = overlaps.dropna().toDF("tract", "node")
    anchors = overlaps.groupBy("tract").agg(F.min("node").alias("anchor"))
    components = connected_components(
        lookup_join(overlaps, anchors, ["tract"]), "node", "anchor"
    )
    components_2020 = lookup_join(anchors.toDF("tract", "node"), components, ["node"])
    tracts = materialize(
        union_all(
            [
                components.selectExpr(
                    "2010 AS census_year", "node AS tract", "component"
                ),
                components_2020.selectExpr("2020 AS census_year", "tract", "component"),
            ]
        )
    )
    areas = tracts.groupBy("component").agg(
        F.expr("min(IF(census_year = 2010, tract, NULL)) AS area_id"),
        F.expr("count_if(census_year = 2010) AS tracts_2010"),
        F.expr("count_if(census_year = 2020) AS tracts_2020"),
    )
    return lookup_join(tracts, areas, ["component"]).drop("component")
