"""Distances on a spherical Earth. Coordinates are in degrees, longitude first."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from fathomark.functions.numbers import Operand, as_column

# Spherical Earth radius used for all distance calculations.
EARTH_RADIUS_M = 6_370_986.0


def is_valid_coordinate(lng: Operand, lat: Operand) -> Column:
    """Return true if longitude is in [-180, 180] and latitude is in [-90, 90]."""
    return as_column(lng).between(-180.0, 180.0) & as_column(lat).between(-90.0, 90.0)


def haversine_distance(
    lng1: Operand,
    lat1: Operand,
    lng2: Operand,
    lat2: Operand,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lng1, lat1, lng2, lat2 = (
        radians(as_column(value)) for value in (lng1, lat1, lng2, lat2)
    )
    lat_term = sin((lat2 - lat1) / 2)
    lng_term = sin((lng2 - lng1) / 2)
    half_chord = sqrt(lat_term * lat_term + cos(lat1) * cos(lat2) * lng_term * lng_term)
    # Clamp to 1, since rounding error can exceed it for antipodal points. Avoid least(), which
    # would also turn a null into 1.
    return (
        2
        * radius_m
        * asin(when(half_chord.between(1.0, 2.0), 1.0).otherwise(half_chord))
    )


def to_cartesian(lng: Operand, lat: Operand) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, continuous across the date line and poles."""
    lng = radians(as_column(lng))
    lat = radians(as_column(lat))
    axis_distance = cos(lat) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(lng),
        "y": axis_distance * sin(lng),
        "z": sin(lat) * EARTH_RADIUS_M,
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
