"""Resolve one town per ZIP, so that joins to the fact table neither drop nor duplicate rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.names import normalize_name
from gablemart.operators.joins import union_all
from gablemart.operators.ordering import first_per_key
from gablemart.operators.spelling import fuzzy_match
from gablemart.plans.warehouse.dimension import normalize_postal_places
from gablemart.plans.warehouse.store import read_fact
from gablemart.session import run_concurrently
from gablemart.sources.tables import read_input
from gablemart.storage.workspace import materialize


def _get_reported_towns(home_values: DataFrame) -> DataFrame:
    """Return the first complete city and state that the value index reports for each ZIP."""
    towns = home_values.selectExpr(
        "line_no", "regionname AS zip", "city", "state"
    ).dropna()
    return first_per_key(towns, ["zip"], ["line_no"]).drop("line_no")


def _with_normalized_city(towns: DataFrame) -> DataFrame:
    return materialize(towns.withColumn("spelling", normalize_name("city")))


def _match_places_by_zip(places: DataFrame, reported_towns: DataFrame) -> DataFrame:
    scored = places.join(
        reported_towns.selectExpr("zip", "spelling AS claimed"), "zip", "left"
    ).selectExpr("*", "levenshtein(spelling, claimed) AS distance", "'postal' AS basis")
    return first_per_key(scored, ["zip"], [F.asc_nulls_last("distance"), "line_no"])


def _match_places_by_name(
    unmatched: DataFrame, places: DataFrame, max_edits: int
) -> DataFrame:
    candidates = places.selectExpr(
        "state", "spelling", "line_no", "city AS postal_city"
    )
    matches = fuzzy_match(
        unmatched, candidates, ["state"], "spelling", "line_no", max_edits
    )
    return unmatched.join(matches, ["state", "spelling"], "left").selectExpr(
        "* EXCEPT (city)",
        "coalesce(postal_city, city) AS city",
        """CASE WHEN line_no IS NOT NULL THEN 'matched' WHEN spelling IS NOT NULL THEN 'claimed'
                ELSE 'unknown' END AS basis""",
    )


def zip_master_record(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_edits: int = 2,
) -> DataFrame:
    """Assign exactly one town to every ZIP in the fact table or the dimension.

    The value index reports a town for most ZIPs, in its own spelling. ``basis`` records the first
    rule that applied: ``postal`` (the ZIP's postal place closest to that name by edit distance),
    ``matched`` (a place in the reported state within ``max_edits``), ``claimed`` (the reported
    town itself) or ``unknown``. Ties go to the place listed first.
    """
    places = normalize_postal_places(read_input(spark, data_dir, "postal_places"))
    places, reported_towns = run_concurrently(
        spark,
        partial(
            _with_normalized_city, places.select("line_no", "zip", "city", "state")
        ),
        partial(
            _with_normalized_city,
            _get_reported_towns(read_input(spark, data_dir, "home_values")),
        ),
    )
    zips = read_fact(spark, data_dir, warehouse_dir).select("zip").distinct()
    unmatched = materialize(
        zips.join(places, "zip", "anti").join(reported_towns, "zip", "left")
    )
    towns = [
        _match_places_by_zip(places, reported_towns),
        _match_places_by_name(unmatched, places, max_edits),
    ]
    return union_all(towns).selectExpr(
        "zip",
        "city",
        "state",
        "basis",
        "line_no AS place_line_no",
        "distance AS name_distance",
    )
