"""Geospatial helpers for coordinates, great-circle distances and grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, concat, cos, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are in range. Null and NaN never pass."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian columns x, y and z, in km.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def chord_km(arc_km: float) -> float:
    """Return the chord length between two points whose great-circle distance is `arc_km`."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def coordinate_label(latitude: Column, longitude: Column) -> Column:
    """Format coordinates as 'lat,lon' with four decimal places. Casting to decimal avoids negative zero."""
    return concat(
        latitude.cast("decimal(7, 4)"), lit(","), longitude.cast("decimal(7, 4)")
    )
