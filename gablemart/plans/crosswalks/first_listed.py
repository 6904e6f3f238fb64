"""Tract-to-ZIP mapping for the warehouse, deduplicated to the first-listed row per tract.

Appraisals are keyed by 2020 tract and ZIPs by 2010 tract, so the mapping takes two lookups. If
the first row has a null target, there is no fallback to a later row.
"""

from pyspark.sql import DataFrame, SparkSession

from gablemart.operators.joins import deduplicate_crosswalk, lookup_join
from gablemart.sources.tables import read_input


def read_crosswalks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``tract_map`` and ``tract_zip`` crosswalk tables."""
    return read_input(spark, data_dir, "tract_map"), read_input(
        spark, data_dir, "tract_zip"
    )


def tract_routes(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Return every 2020 ``tract`` with its ``tract_10`` and ``zip``, null where unmatched."""
    to_2010 = deduplicate_crosswalk(
        tract_map, "geoid_tract_20", "geoid_tract_10", "line_no"
    )
    to_zip = deduplicate_crosswalk(tract_zip, "tract", "zip", "line_no")
    tract_mapping = lookup_join(
        to_2010.toDF("tract", "tract_10"),
        to_zip.toDF("tract_10", "zip"),
        ["tract_10"],
        "left",
    )
    return tract_mapping.select("tract", "tract_10", "zip")


def map_tracts_to_zips(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Return ``tract`` and ``zip`` for the 2020 tracts that map to a ZIP."""
    return (
        tract_routes(tract_map, tract_zip)
        .filter("zip IS NOT NULL")
        .select("tract", "zip")
    )
