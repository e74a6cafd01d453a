"""Coordinates and distances on a spherical Earth. A *site* is a struct of latitude and longitude."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_latitude() -> Column:
    """Check whether the ``latitude`` column is in range; false for null and NaN."""
    return F.col("latitude").between(-90, 90).eqNullSafe(True)


def has_valid_coordinates() -> Column:
    """Check whether the ``latitude`` and ``longitude`` columns are in range; false for null and NaN."""
    return is_valid_latitude() & F.col("longitude").between(-180, 180).eqNullSafe(True)


def make_site(latitude: Column, longitude: Column) -> Column:
    """Build a site struct, normalizing the longitude at the poles and the antimeridian."""
    normalized_longitude = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    return F.struct(
        (latitude + 0.0).alias("latitude"),
        (normalized_longitude + 0.0).alias("longitude"),
    )


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two sites using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return F.pow(F.sin(F.radians(b[coordinate] - a[coordinate]) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    return arc_km(
        2
        * EARTH_RADIUS_KM
        * F.sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    )


def to_cartesian(site: Column) -> dict[str, Column]:
    """Convert a site to ``x``, ``y`` and ``z`` in kilometres from a corner of the Earth's bounding cube.

    A grid in these coordinates has no discontinuity at the antimeridian and no singularity at the poles.
    """
    latitude = F.radians(site["latitude"])
    longitude = F.radians(site["longitude"])
    unit_vector = {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
    return {
        axis: (component + 1) * EARTH_RADIUS_KM
        for axis, component in unit_vector.items()
    }


def chord_km(arc_length: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_length / EARTH_RADIUS_KM, math.pi) / 2)
    )


def arc_km(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance; the inverse of ``chord_km``."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_length / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
