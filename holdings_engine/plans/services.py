"""Questions that remote text, place and weather services answer, over tables of their recorded replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.operators import lookups, summaries, weather
from holdings_engine.session import work_dir
from holdings_engine.sources.tables import read_holdings, read_locations, read_replies, read_table


def hq_weather_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The weather at every cached place when the newest answer came in."""
    replies = read_table(spark, folder, "weather_replies")
    now = replies.agg(F.max("received_at")).first()[0]
    places = read_locations(spark, folder).where("lat IS NOT NULL AND lon IS NOT NULL").select(*KEYS, "lat", "lon").distinct()
    return weather.weather_at(places.withColumn("asked_at", F.lit(now).cast("timestamp")), replies, "asked_at")


def summary_entities(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.entities(read_holdings(spark, folder), read_table(spark, folder, "summary_replies"))


def summary_key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.key_phrases(read_table(spark, folder, "summary_replies"))


def sector_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.sector_phrases(read_holdings(spark, folder), read_table(spark, folder, "summary_replies"))


def sector_key_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_phrases(sector_phrases(spark, folder))


def sector_key_phrases_approx(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_phrases_approx(sector_phrases(spark, folder))


def place_details_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Details of every cached place, looked up by its key and then by the place id that the geocoder gave."""
    geocoder = lookups.recorded(read_replies(spark, folder), "full_location")
    places = lookups.recorded(read_table(spark, folder, "place_replies"), "place_id")
    return lookups.place_details(spark, read_locations(spark, folder), geocoder, places, work_dir(spark, "lookups"))
