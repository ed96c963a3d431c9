"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from churnloom.functions.numbers import nan_to_null

EARTH_RADIUS_KM = 6371.008


def distance_km(
    longitude1: Column | str,
    latitude1: Column | str,
    longitude2: Column | str,
    latitude2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the haversine distance between points given in degrees, or null unless all coordinates are finite."""
    lat1_rad = radians(latitude1)
    lat2_rad = radians(latitude2)
    sin_half_dlon = sin((radians(longitude2) - radians(longitude1)) / 2)
    sin_half_dlat = sin((lat2_rad - lat1_rad) / 2)
    haversine = nan_to_null(
        sin_half_dlat**2 + cos(lat1_rad) * cos(lat2_rad) * sin_half_dlon**2
    )
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(haversine.isNotNull(), 2 * radius_km * asin(sqrt(clamped)))
