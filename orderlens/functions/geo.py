"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance between two columns of coordinates in degrees; null if one is missing."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2)
    # Rounding can lift the term for opposite points above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))
