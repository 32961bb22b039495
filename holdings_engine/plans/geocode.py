"""Geocode cache questions and runs over stored tables.

The recorded ``geocode_replies`` table stands for the geocoder: a lookup
of a key is answered by its recorded reply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.functions.text import location_key
from holdings_engine.operators import cities, geocoding
from holdings_engine.operators.ordering import with_position
from holdings_engine.session import work_dir
from holdings_engine.sources.location_cache import append_to_cache, load_location_cache
from holdings_engine.sources.tables import LOCATIONS, read_holdings, read_locations, read_replies, table_path

SAMPLE_BUDGET = 5
RUN_BUDGET = 50


def _top(spark: SparkSession, folder: str) -> DataFrame:
    return cities.top_cities(read_holdings(spark, folder))


def geocode_misses(spark: SparkSession, folder: str) -> DataFrame:
    misses = geocoding.cache_misses(_top(spark, folder), read_locations(spark, folder))
    return misses.select("position", "City", "State", "Country", "lookup_key").orderBy("position")


def geocode_reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    return geocoding.parse_replies(read_replies(spark, folder))


def geocode_reply_join(spark: SparkSession, folder: str) -> DataFrame:
    misses = geocoding.cache_misses(_top(spark, folder), read_locations(spark, folder))
    judged = geocoding.join_replies(misses, read_replies(spark, folder))
    return judged.select("position", "lookup_key", "http_status", "outcome", "lat", "lon").orderBy("position")


def budgeted(spark: SparkSession, folder: str, budget: int) -> DataFrame:
    return geocoding.budget_lookups(
        _top(spark, folder), read_locations(spark, folder), read_replies(spark, folder), budget
    )


def geocode_budget(spark: SparkSession, folder: str) -> DataFrame:
    marked = budgeted(spark, folder, SAMPLE_BUDGET)
    return marked.select("position", "lookup_key", "outcome", "attempted", "charged", "added").orderBy("position")


def geocode_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    holdings = read_holdings(spark, folder)
    cache = read_locations(spark, folder)
    marked = geocoding.budget_lookups(cities.top_cities(holdings), cache, read_replies(spark, folder), RUN_BUDGET)
    after = cache.unionByName(geocoding.new_cache_rows(marked), allowMissingColumns=True)
    return geocoding.run_stats(cache, marked, holdings, after)


def fill_location_cache(spark: SparkSession, holdings: DataFrame, cache_path: str, replies: DataFrame,
                        budget: int, n: int = cities.TOP_N) -> DataFrame:
    """One stored cache-fill run: load (or start empty), look up misses, append, read back.

    The cache is saved even when nothing is added.  A rerun after a stop
    finds the keys appended so far as hits and does not append them again.
    """
    cache = load_location_cache(spark, cache_path)
    marked = geocoding.budget_lookups(cities.top_cities(holdings, n), cache, replies, budget)
    return append_to_cache(spark, geocoding.new_cache_rows(marked), cache_path)


def fill_cache_from_resolver(spark: SparkSession, holdings: DataFrame, cache_path: str,
                             resolve: Callable[[DataFrame], DataFrame], budget: int = RUN_BUDGET) -> DataFrame:
    """Fill the stored cache for all headquarters cities from a live resolver.

    ``resolve`` answers a table of keys, as ``geocoding.live_resolver`` or
    ``geocoding.recorded_resolver`` makes it.  Cities are looked up from the largest
    market cap down until ``budget`` lookups are charged.  New places are appended
    in one write, so a run that stopped before it has stored nothing and one
    that repeats it finds them in the cache.  Returns the cache read back.
    """
    cache = load_location_cache(spark, cache_path)
    totals = cities.city_marketcap(holdings)
    ranked = with_position(totals, cities.city_order())
    keyed = ranked.withColumn("full_location", location_key(*(F.col(k) for k in KEYS)))
    waves = geocoding.resolve_in_waves(
        spark, geocoding.cache_misses(keyed, cache), resolve, budget, work_dir(spark, "live-fill")
    )
    return append_to_cache(spark, geocoding.new_cache_rows(waves), cache_path)


def geocode_fill_until_done(spark: SparkSession, folder: str) -> DataFrame:
    return geocoding.fill_until_done(
        spark, _top(spark, folder), read_locations(spark, folder), read_replies(spark, folder),
        SAMPLE_BUDGET, work_dir(spark, "fill-until-done"),
    )


def geocode_budget_waves(spark: SparkSession, folder: str) -> DataFrame:
    misses = geocoding.cache_misses(_top(spark, folder), read_locations(spark, folder))
    resolve = geocoding.recorded_resolver(read_replies(spark, folder))
    waves = geocoding.budget_waves(spark, misses, resolve, SAMPLE_BUDGET, work_dir(spark, "budget-waves"))
    return waves.orderBy("position")


def location_cache_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_location_cache(spark, table_path(folder, LOCATIONS))


def resolver_keys(holdings: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct lookup keys of all holdings that the cache does not hold."""
    keys = geocoding.holdings_lookup_keys(holdings)
    return keys.join(cache.select("full_location").distinct(), "full_location", "left_anti")


def resolve_missing_keys(spark: SparkSession, holdings: DataFrame, cache: DataFrame,
                         resolver: geocoding.Resolver, parallelism: int, folder: str) -> DataFrame:
    """Run ``resolver`` over every missing key in parallel and store the reply table once."""
    replies = geocoding.resolve_keys(resolver_keys(holdings, cache), resolver, parallelism)
    replies.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F",)]
