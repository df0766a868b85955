"""Boundary features: GeoJSON Polygon or MultiPolygon coordinates kept as JSON text.

Parsed geometry is normalised to a MultiPolygon: parts -> rings -> vertices -> [x, y].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

_RING = ArrayType(ArrayType(DoubleType()))
_POLYGON = ArrayType(_RING)
MULTIPOLYGON = ArrayType(_POLYGON)


def parse_geometry(geom_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinates text to array<array<array<array<double>>>> (parts of rings)."""
    gtype = F.lower(F.trim(geom_type))
    return (F.when(gtype == "polygon", F.array(F.from_json(coordinates, _POLYGON)))
            .when(gtype == "multipolygon", F.from_json(coordinates, MULTIPOLYGON)))
