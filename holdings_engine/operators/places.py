"""Headquarters places: one name per place, and what lies around a city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.functions.numeric import coerce_measures, null_if_nan, sum0
from holdings_engine.functions.text import empty_if_null, strip_white_space

EARTH_RADIUS_KM = 6371.0088
METRO_KM = 50.0


def _located(locations: DataFrame) -> DataFrame:
    """Cached places that have both coordinates."""
    pair = {c: null_if_nan(F.col(c).cast("double")) for c in ("lat", "lon")}
    return locations.select(*KEYS, *(v.alias(k) for k, v in pair.items())).where("lat is not null and lon is not null")


def _same_place() -> list[Column]:
    """Each part of the place without outer white space and in lower case; null counts as blank."""
    return [F.lower(strip_white_space(empty_if_null(F.col(k)))).alias(f"__{k}") for k in KEYS]


def place_directory(holdings: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per headquarters place, named as most of its holdings spell it.

    Spellings that differ only in case or outer white space are one place.  Ties go to the smallest City, then
    State, then Country, nulls last.  Holdings are counted per exact spelling first, so a
    hot city costs one row per task.  The coordinates are one pair of any cached spelling.
    """
    place = [f"__{k}" for k in KEYS]
    spelled = holdings.groupBy(*KEYS).agg(F.count("*").alias("n"))
    order = [part for k in KEYS for part in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))]
    named = (
        spelled.select("*", *_same_place())
        .groupBy(*place)
        .agg(
            F.min(F.struct((-F.col("n")).alias("rank"), *order)).alias("name"),
            F.count("*").alias("spellings"),
            F.sum("n").alias("holdings_rows"),
        )
    )
    cached = _located(locations).select(*_same_place(), "lat", "lon")
    cached = cached.groupBy(*place).agg(F.min(F.struct("lat", "lon")).alias("at"))
    return named.join(cached, place, "left").select(
        *(F.col(f"name.{k}").alias(k) for k in KEYS),
        "spellings",
        "holdings_rows",
        F.col("at").isNotNull().alias("geocoded"),
        F.col("at.lat").alias("lat"),
        F.col("at.lon").alias("lon"),
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    chord = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def metro_exposure(centres: DataFrame, holdings: DataFrame, locations: DataFrame, km: float = METRO_KM) -> DataFrame:
    """Market cap, weight and companies of all holdings within ``km`` of each centre.

    ``centres`` has ``position``, the place and its coordinates.  Cached places meet the centres of their own and
    the neighbouring bands of latitude, which are ``km`` wide, and holdings then join the places that are near
    one.  A holding counts once per centre, even if its place is cached several times.
    """
    band = lambda lat: F.floor(F.radians(lat) * (EARTH_RADIUS_KM / km))
    centre = centres.select(
        "position", F.col("lat").alias("__lat"), F.col("lon").alias("__lon"),
        F.explode(F.sequence(band(F.col("lat")) - 1, band(F.col("lat")) + 1)).alias("__band"),
    )
    close = distance_km(F.col("lat"), F.col("lon"), F.col("__lat"), F.col("__lon")) <= km
    near = _located(locations).withColumn("__band", band(F.col("lat"))).join(centre, "__band").where(close)
    near = near.select("position", *(F.col(k).alias(f"__{k}") for k in KEYS)).distinct()

    rows = coerce_measures(holdings.select(*KEYS, "Symbol", "Marketcap", "Weight"), ("Marketcap", "Weight"))
    totals = (
        rows.join(near, [rows[k].eqNullSafe(near[f"__{k}"]) for k in KEYS])
        .groupBy("position")
        .agg(
            sum0("Marketcap").alias("total_marketcap"),
            sum0("Weight").alias("total_weight"),
            F.count("Symbol").alias("num_companies"),
        )
    )
    return centres.select("position", *KEYS, "lat", "lon").join(totals, "position")
