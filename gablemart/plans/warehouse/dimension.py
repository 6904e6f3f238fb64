"""The ZIP dimension: US postal places, with metro and county names from the value index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.values import nan_to_null
from gablemart.operators.joins import lookup_join
from gablemart.operators.ordering import first_per_key
from gablemart.plans.warehouse.inputs import filter_us_places
from gablemart.plans.warehouse.keys import keyed
from gablemart.sources.tables import POSTAL_COORDINATES, read_input

DIMENSION_COLUMNS = ["zip", "city", "state", *POSTAL_COORDINATES, "metro", "county"]

# Earlier versions of the table stored the city in "metro" and the metro in "county".
LEGACY_LABELS = {"metro": "legacy_metro", "county": "legacy_county"}


def normalize_postal_places(postal_places: DataFrame) -> DataFrame:
    """Return the US postal rows with a valid ZIP, using the dimension's column names."""
    return keyed(filter_us_places(postal_places), "postal_places").select(
        "line_no",
        "zip",
        F.expr("place_name AS city"),
        F.expr("admin_code1 AS state"),
        *nan_to_null(*POSTAL_COORDINATES),
    )


def _with_metro_and_county(places: DataFrame, value_places: DataFrame) -> DataFrame:
    index_places = value_places.filter("regionname IS NOT NULL").selectExpr(
        "line_no",
        "regionname AS zip",
        "metro",
        "countyname AS county",
        "city AS legacy_metro",
        "metro AS legacy_county",
    )
    name_lookup = first_per_key(index_places, ["zip"], ["line_no"]).drop("line_no")
    return lookup_join(places.drop("line_no"), name_lookup, ["zip"], "left")


def dimension_rows(postal_places: DataFrame, value_places: DataFrame) -> DataFrame:
    """Build one dimension row per valid US postal row, with both current and legacy labels.

    A ZIP with several places has several rows, so joining on ZIP can fan out fact rows. Use
    ``main_places`` for one row per ZIP.
    """
    return _with_metro_and_county(normalize_postal_places(postal_places), value_places)


def get_first_place_per_zip(postal_places: DataFrame) -> DataFrame:
    """Deduplicate postal places by ZIP, keeping the first row in file order."""
    return first_per_key(normalize_postal_places(postal_places), ["zip"], ["line_no"])


def main_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dimension row per ZIP, using its first-listed place."""
    places = get_first_place_per_zip(read_input(spark, data_dir, "postal_places"))
    return _with_metro_and_county(places, read_input(spark, data_dir, "home_values"))


def select_dimension_columns(df: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Select the eight output columns, optionally using the legacy metro and county labels."""
    if legacy_labels:
        df = df.drop(*LEGACY_LABELS).withColumnsRenamed(
            {legacy: name for name, legacy in LEGACY_LABELS.items()}
        )
    return df.select(DIMENSION_COLUMNS)
