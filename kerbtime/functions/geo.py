"""Great-circle distances and a planar projection of the service area."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

from kerbtime.policy import SERVICE_LATITUDES, SERVICE_LONGITUDES

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_DEGREE = EARTH_RADIUS_METRES * math.pi / 180

# Metres per degree of longitude (X) and latitude (Y) at the centre of the service area.
MAP_SCALE_X = 83_790
MAP_SCALE_Y = 111_195


def in_service_area(latitude: str, longitude: str) -> Column:
    """Return whether a position is inside the service area's bounding box."""
    return col(latitude).between(*SERVICE_LATITUDES) & col(longitude).between(
        *SERVICE_LONGITUDES
    )


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_METRES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def project_to_map(latitude: str, longitude: str) -> dict[str, Column]:
    """Project a position to planar ``x`` and ``y`` columns, in metres."""
    return {"x": col(longitude) * MAP_SCALE_X, "y": col(latitude) * MAP_SCALE_Y}
