"""Represent geographic coordinates as unit vectors.

Chord length increases monotonically with great-circle distance, so a search by Euclidean distance
is exact and needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def unit_vector(latitude: str, longitude: str) -> list[Column]:
    """Convert coordinates in degrees to unit vector columns named after ``AXES``."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    components = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [component.alias(axis) for component, axis in zip(components, AXES)]


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
