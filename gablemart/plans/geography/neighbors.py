"""Jobs that relate each ZIP to its neighbouring ZIPs, ignoring state borders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.functions.sphere import AXES, chord_to_km, km_to_chord, unit_vector
from gablemart.operators.joins import cross_join_periods
from gablemart.operators.ordering import first_per_key
from gablemart.operators.reach import propagate_values
from gablemart.operators.reshape import find_date_columns
from gablemart.operators.spatial import find_nearest_neighbors, sum_within_radius
from gablemart.plans.warehouse.dimension import normalize_postal_places
from gablemart.plans.warehouse.inputs import value_cells
from gablemart.plans.warehouse.jobs import value_index_zip_year
from gablemart.plans.warehouse.keys import ZIP_YEAR
from gablemart.plans.warehouse.yearly import aggregate_yearly_index
from gablemart.sources.tables import read_input
from gablemart.storage.workspace import materialize

# Distances are ranked at millimetre precision; ties go to the lower ZIP.
KM_DECIMALS = 6


def zip_points(postal_places: DataFrame) -> DataFrame:
    """Return each ZIP's first-listed valid coordinates as a unit vector."""
    geocoded = normalize_postal_places(postal_places).filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    first_listed = first_per_key(geocoded, ["zip"], ["line_no"])
    return first_listed.select("zip", *unit_vector("latitude", "longitude"))


def nearest_zips(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each ZIP's nearest ZIPs by great-circle distance, with no distance limit."""
    nearest = find_nearest_neighbors(
        zip_points(read_input(spark, data_dir, "postal_places")),
        "zip",
        AXES,
        count,
        rank_by=lambda chord: F.rint(chord_to_km(chord) * 10**KM_DECIMALS),
        tie_margin=km_to_chord(2 * 10**-KM_DECIMALS),
    )
    return nearest.select(
        "zip",
        "rank_no",
        F.expr("neighbor AS neighbor_zip"),
        chord_to_km(F.col("distance")).alias("distance_km"),
    )


def neighborhood_premium(
    spark: SparkSession, data_dir: str, radius_km: float = 15.0
) -> DataFrame:
    """Compare each ZIP's yearly home value with the mean of the other ZIPs within a radius.

    Years are pivoted to columns, so the spatial search runs once per ZIP, not once per ZIP-year.
    """
    home_values = read_input(spark, data_dir, "home_values")
    years = sorted({day.year for day in find_date_columns(home_values)}) or [0]
    yearly_aggs = [
        F.expr(
            f"{agg_func}(IF(year = {year}, zhvi_usd_dominated, NULL)) AS {agg_func}_{year}"
        )
        for year in years
        for agg_func in ("sum", "count")
    ]
    pivoted = (
        aggregate_yearly_index(value_cells(home_values))
        .groupBy("zip")
        .agg(*yearly_aggs)
    )
    coordinates = zip_points(read_input(spark, data_dir, "postal_places"))
    points = materialize(coordinates.join(pivoted, "zip"))
    neighbor_totals = sum_within_radius(points, "zip", AXES, km_to_chord(radius_km))
    stack_args = ", ".join(
        f"{y}, own.sum_{y}, around.count_{y}, around.sum_{y}" for y in years
    )
    return (
        points.alias("own")
        .join(neighbor_totals.alias("around"), "zip", "left")
        .selectExpr(
            "zip",
            f"stack({len(years)}, {stack_args}) AS (year, home_value, others, total)",
        )
        .filter("home_value IS NOT NULL")
        .selectExpr(
            *ZIP_YEAR,
            "home_value",
            "coalesce(others, 0) AS neighbor_count",
            "try_divide(total, others) AS neighbor_value",
            "IF(total > 0, home_value / (total / others), NULL) AS premium_ratio",
        )
    )


def neighbor_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute yearly values for ZIPs missing from the index by propagating through shared tracts.

    ``hops`` is the graph distance to a ZIP with an observed value, or null if none is reachable.
    """
    tract_zip = read_input(spark, data_dir, "tract_zip").filter("zip IS NOT NULL")
    zips = tract_zip.select("zip").distinct()
    value_index = materialize(value_index_zip_year(spark, data_dir))
    propagated = propagate_values(
        tract_zip.select("zip", "tract").dropna().distinct(), value_index
    )
    estimates = propagated.selectExpr(
        "node AS zip", "layer AS year", "hops", "value AS home_value"
    )
    return cross_join_periods(zips, value_index, "year").join(
        estimates, ZIP_YEAR, "left"
    )
