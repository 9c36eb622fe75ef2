"""Great-circle distance between coordinates given in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for all distances.
EARTH_RADIUS_KM = 6371.0


def haversine_a(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The haversine term a = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2), capped at 1.

    The cap guards ``asin`` against rounding just above 1 for antipodal
    points. NULL coordinates give NULL (``least`` would turn NULL into 1).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.when(a > 1, F.lit(1.0)).otherwise(a)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km: 2 · asin(√a) · 6371."""
    return F.asin(F.sqrt(haversine_a(lat1, lon1, lat2, lon2))) * 2 * EARTH_RADIUS_KM


def chord_threshold(km: float) -> float:
    """Straight-line distance on the unit sphere equivalent to ``km`` on the surface.

    Two points are less than ``km`` apart along the sphere exactly when their
    unit vectors are less than ``2 · sin(km / 2R)`` apart in space. Beyond half
    the circumference every pair qualifies, which a threshold of 2 expresses.
    """
    half_angle = km / (2 * EARTH_RADIUS_KM)
    if half_angle >= math.pi / 2:
        return 2.0
    return 2 * math.sin(half_angle)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
