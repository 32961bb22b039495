"""Headquarters cities: market cap per city, the top cities and the map data.

Two city rankings exist and differ on purpose.  ``top_cities`` ranks every
city by reported market cap and drops holdings without one; it decides which
places are geocoded.  ``city_exposure`` ranks only geocoded cities of the
enriched table, keeps holdings without a cap (they add 0) and drives the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.functions.geojson import point_geometry
from holdings_engine.functions.numeric import sum0, to_number
from holdings_engine.functions.text import location_key
from holdings_engine.operators.ordering import ascending, descending, top_k

GEO_KEYS = (*KEYS, "lat", "lon")
TOP_N = 20


def city_marketcap(holdings: DataFrame) -> DataFrame:
    """Total market cap per ``City, State, Country`` over holdings that report one.

    Keys compare as exact text and null is a value of its own.  Only the
    market cap is coerced, so the scan reads four columns.
    """
    capped = holdings.select(*KEYS, to_number(holdings, "Marketcap").alias("Marketcap")).where(
        F.col("Marketcap").isNotNull()
    )
    return capped.groupBy(*KEYS).agg(F.sum("Marketcap").alias("total_marketcap"))


def city_order():
    return [descending("total_marketcap"), *[ascending(k) for k in KEYS]]


def top_cities(holdings: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` cities with the largest total market cap and their lookup text.

    Ties go to the smaller ``City, State, Country``.  ``full_location`` is
    built after the limit, for at most ``n`` rows, and is not trimmed.
    """
    ranked = top_k(city_marketcap(holdings), city_order(), n)
    return ranked.withColumn("full_location", location_key(F.col("City"), F.col("State"), F.col("Country")))


def city_rollup(enriched: DataFrame) -> DataFrame:
    """Market cap, weight and company count per geocoded city and coordinate pair.

    Rows without both coordinates are dropped; a city whose caps are all
    missing stays with a total of 0, and a city cached with two coordinate
    pairs gives two rows.
    """
    located = enriched.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(*GEO_KEYS).agg(
        sum0("Marketcap").alias("total_marketcap"),
        sum0("Weight").alias("total_weight"),
        F.count("Symbol").alias("num_companies"),
    )


def exposure_order():
    return [descending("total_marketcap"), *[ascending(k) for k in GEO_KEYS]]


EXPOSURE_COLUMNS = ("position", *GEO_KEYS, "total_marketcap", "total_weight", "num_companies")


def city_exposure(enriched: DataFrame, sector: str | None = None, n: int = TOP_N) -> DataFrame:
    """The ``n`` geocoded cities with the largest market cap, optionally for one sector.

    The sector must match exactly; weight is not renormalised after the
    filter.  ``sector=None`` means all sectors.
    """
    rows = enriched if sector is None else enriched.where(F.col("Sector") == F.lit(sector))
    return top_k(city_rollup(rows), exposure_order(), n).select(*EXPOSURE_COLUMNS)


def city_exposure_all_sectors(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """For every non-null sector, its ``n`` top geocoded cities with positions.

    ``row_number() <= n`` over a window per sector lets Spark insert a
    per-task group limit before the shuffle, so each task sends at most n
    cities per sector instead of every city.
    """
    per_sector = (
        enriched.where(F.col("Sector").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("Sector", *GEO_KEYS)
        .agg(
            sum0("Marketcap").alias("total_marketcap"),
            sum0("Weight").alias("total_weight"),
            F.count("Symbol").alias("num_companies"),
        )
    )
    window = Window.partitionBy("Sector").orderBy(*exposure_order())
    ranked = per_sector.withColumn("position", F.row_number().over(window).cast("bigint"))
    return ranked.where(F.col("position") <= n).select("Sector", *EXPOSURE_COLUMNS)


def city_details(exposure: DataFrame) -> DataFrame:
    """The table under the map: the top cities without their coordinates."""
    return exposure.select("position", *KEYS, "total_marketcap", "total_weight", "num_companies")


def city_points(exposure: DataFrame) -> DataFrame:
    """A GeoJSON point per top city for drawing, longitude first."""
    return exposure.select(
        "position",
        "City",
        "Country",
        "num_companies",
        "total_weight",
        "total_marketcap",
        point_geometry(F.col("lon"), F.col("lat")).alias("geometry"),
    )


def city_centre(exposure: DataFrame) -> DataFrame:
    """The plain (unweighted, planar) mean of the top cities' coordinates."""
    return exposure.agg(F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"))
