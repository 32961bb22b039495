"""GeoJSON geometry for drawing points on a map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_geometry(lon: Column, lat: Column) -> Column:
    """A GeoJSON Point in WGS84 degrees, longitude first."""
    return F.to_json(
        F.struct(F.lit("Point").alias("type"), F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"))
    )
