"""Map projections and planar polygon measures as Spark column expressions.

Geometry columns are MultiPolygons: array of parts, each an array of rings
(the first the outer ring, the rest holes), each an array of [x, y] vertices
with the first vertex repeated at the end. Everything is evaluated with
higher-order array functions, so a whole boundary table is measured in one
narrow projection without Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse import config

# GRS80 ellipsoid and the UTM zone 16N parameters.
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101
UTM_K0 = 0.9996
UTM16_LON0 = -87.0
UTM_FALSE_EASTING = 500000.0
# Sphere radius of Web Mercator.
WEB_MERCATOR_R = 6378137.0


def _utm_xy(lon: Column, lat: Column, lon0: float = UTM16_LON0) -> tuple[Column, Column]:
    """Transverse Mercator forward projection (Snyder 1987, eqs. 8-9 to 8-10)."""
    e2 = 2 * GRS80_F - GRS80_F ** 2
    ep2 = e2 / (1 - e2)
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi = F.radians(lat)
    sin_phi, cos_phi, tan_phi = F.sin(phi), F.cos(phi), F.tan(phi)
    n = F.lit(GRS80_A) / F.sqrt(1 - e2 * sin_phi * sin_phi)
    t = tan_phi * tan_phi
    c = ep2 * cos_phi * cos_phi
    a = F.radians(lon - lon0) * cos_phi
    m = GRS80_A * (
        (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
        - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * F.sin(2 * phi)
        + (15 * e4 / 256 + 45 * e6 / 1024) * F.sin(4 * phi)
        - (35 * e6 / 3072) * F.sin(6 * phi)
    )
    x = UTM_K0 * n * (
        a + (1 - t + c) * F.pow(a, 3) / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * F.pow(a, 5) / 120
    ) + UTM_FALSE_EASTING
    y = UTM_K0 * (
        m + n * tan_phi * (
            a * a / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(a, 4) / 24
            + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * F.pow(a, 6) / 720
        )
    )
    return x, y


def _mercator_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = F.lit(WEB_MERCATOR_R) * F.radians(lon)
    y = F.lit(WEB_MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return x, y


def project_point(lon: Column, lat: Column, epsg: int = config.UTM16N_EPSG) -> Column:
    """[x, y] of a WGS84 longitude/latitude in the target projection."""
    if epsg == config.UTM16N_EPSG:
        x, y = _utm_xy(lon, lat)
    elif epsg == config.WEB_MERCATOR_EPSG:
        x, y = _mercator_xy(lon, lat)
    elif epsg == config.WGS84_EPSG:
        x, y = lon, lat
    else:
        raise ValueError(f"unsupported EPSG code {epsg}")
    return F.array(x, y)


def initial_bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from point 1 to point 2, degrees in [0, 360)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2 - lon1)
    theta = F.atan2(F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl))
    return F.pmod(F.degrees(theta) + 360.0, F.lit(360.0))
