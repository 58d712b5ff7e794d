"""Geodesy and unit conversions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for station distances, metres (WGS 84 equatorial radius).
EARTH_RADIUS_M = 6_378_137.0
# Depth-unit factors to metres.
FATHOM_M = 1.8288
FOOT_M = 0.3048


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # least() skips nulls, so a missing coordinate must stay null explicitly.
    return F.when(a.isNotNull(), 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a))))


def depth_from_pressure(pressure_dbar: Column, lat: Column) -> Column:
    """Depth in metres from pressure in decibars (UNESCO 1983, Saunders-Fofonoff)."""
    p = pressure_dbar
    x = F.pow(F.sin(F.radians(lat)), 2)
    g = 9.780318 * (1 + 5.2788e-3 * x + 2.36e-5 * x * x) + 1.092e-6 * p
    return (9.72659 * p - 2.2512e-5 * p * p + 2.279e-10 * p * p * p
            - 1.82e-15 * p * p * p * p) / g


def depth_factor(units: Column) -> Column:
    """Factor turning a depth in the given units into metres."""
    u = F.lower(F.regexp_replace(units, r"^\s+|\s+$", ""))
    return F.when(u == "fathoms", F.lit(FATHOM_M)).when(u == "feet", F.lit(FOOT_M)).otherwise(F.lit(1.0))


def fahrenheit_to_celsius(temp: Column) -> Column:
    """(F - 32) * 5 / 9."""
    return (temp - 32) * 5 / 9


def west_longitude(lon: Column) -> Column:
    """Force a longitude into the western hemisphere: ``-abs(lon)``."""
    return -F.abs(lon)
