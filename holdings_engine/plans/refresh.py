"""The published portfolio: enriched holdings, summaries and panels that readers always see of one run.

The enriched table is stored in buckets of headquarters places, located ones apart from others.  When places were
added to the geocode cache, only the buckets that hold holdings of these places are written anew; the next version
lists them beside the untouched ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.operators import allocation, cities
from holdings_engine.operators.enrich import LOCATION_COLUMNS, attach_locations, enrich_holdings
from holdings_engine.plans import jobs
from holdings_engine.session import checkpoint_dir
from holdings_engine.sources import versions
from holdings_engine.sources.location_cache import as_cache_rows

RAW, ENRICHED, LOCATIONS = "raw", "enriched", "locations"
# Parts of the enriched table that are rewritten on their own, for located and for other holdings.
BUCKETS = 64


def bucket(located: bool | Column | None = None) -> Column:
    """The bucket of a place's holdings, with or without a cached location; without ``located``, the one for both.

    Tables that were published before the two were parted have the buckets for both.
    """
    place = F.pmod(F.hash(*KEYS), F.lit(BUCKETS))
    return place if located is None else place + F.when(F.lit(located), BUCKETS).otherwise(2 * BUCKETS)


def store_buckets(enriched: DataFrame, root: str) -> list[str]:
    """Writes the rows by bucket; the folders of the buckets that have any, or one without rows.

    The rebalance hint lets Spark split the bucket of a city that holds a large share of all rows over several tasks.
    """
    placed = enriched.withColumn("bucket", bucket(F.col("full_location").isNotNull())).hint("rebalance", "bucket")
    part = versions.new_part(ENRICHED)
    placed.write.partitionBy("bucket").parquet(f"{root}/{part}", compression=versions.COMPRESSION)
    stored = versions.partitions(enriched.sparkSession, root, part)
    return stored or [versions.store(enriched.limit(0), root, ENRICHED)]


def bucket_of(part: str) -> int | None:
    return int(part.rpartition("bucket=")[2]) if "bucket=" in part else None


def summaries_and_panels(enriched: DataFrame) -> dict[str, DataFrame]:
    """The tables that follow from the enriched one; each has at most one row per sector, country or top city."""
    sector, country = allocation.sector_summary(enriched), allocation.country_summary(enriched)
    return {
        jobs.SECTOR_SUMMARY: sector,
        jobs.COUNTRY_SUMMARY: country,
        "headline_metrics": allocation.headline_metrics(enriched),
        "sector_rank_weight": allocation.rank_sectors(sector, "total_weight"),
        "country_ranking": allocation.rank_countries(country),
        "city_exposure": cities.city_exposure(enriched),
    }


def _with_results(spark: SparkSession, root: str, tables: versions.Tables) -> versions.Tables:
    results = summaries_and_panels(versions.load(spark, root, tables[ENRICHED]))
    return {**tables, **{name: [versions.store(rows.coalesce(1), root, name)] for name, rows in results.items()}}


def publish_portfolio(spark: SparkSession, holdings: DataFrame, cache: DataFrame, root: str, raw: str | None = None) -> None:
    """Enrich the holdings and publish them with all summaries and panels as the next version under ``root``.

    ``raw`` is the part that holds the export they come from, if it is kept with them.
    """
    stored = {
        ENRICHED: store_buckets(enrich_holdings(holdings, cache), root),
        LOCATIONS: [versions.store(as_cache_rows(cache), root, LOCATIONS)],
        **({RAW: [raw]} if raw else {}),
    }
    tables = _with_results(spark, root, stored)
    versions.update(spark, root, lambda _: tables)


def touched_buckets(places: DataFrame, before: DataFrame) -> set[int]:
    """The buckets with holdings of these places; only places in the earlier cache have located ones."""
    known = before.select(*KEYS).intersect(places)
    found = places.select(bucket()).union(places.select(bucket(False))).union(known.select(bucket(True)))
    return {r[0] for r in found.distinct().collect()}


def changed_places(before: DataFrame, after: DataFrame) -> DataFrame:
    """Places whose cache rows are not the same, as ``City, State, Country``."""
    changed = after.exceptAll(before).unionByName(before.exceptAll(after))
    return changed.select(*KEYS).distinct()


def refresh_portfolio(spark: SparkSession, cache: DataFrame, root: str) -> int:
    """Bring the published tables up to date with the geocode cache; returns the number of the version in force.

    The cache is compared with the one that the published tables were made with.  Holdings of changed places lose
    their old coordinates and are joined again; all others stay as stored.  Summaries and panels are computed anew
    from the columns that they need, as sums can't be corrected without rounding.  An unchanged cache publishes
    nothing, and a run that stops early leaves the earlier version in force.
    """
    checkpoint_dir(spark)

    def change(tables: versions.Tables) -> versions.Tables | None:
        cached = as_cache_rows(cache)
        before = versions.load(spark, root, tables[LOCATIONS])
        places = changed_places(before, cached).checkpoint()
        touched = touched_buckets(places, before)
        if not touched:
            return None
        old = [p for p in tables[ENRICHED] if bucket_of(p) in touched]
        kept = [p for p in tables[ENRICHED] if p not in old]
        parts = kept
        if old:
            rows = versions.load(spark, root, old)
            theirs = places.select(*[F.col(k).alias(f"{k}_") for k in KEYS])
            same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in KEYS])
            # A holding that several cache rows matched is there several times.
            bare = rows.join(theirs, same, "left_semi").drop(*LOCATION_COLUMNS).dropDuplicates(["row_id"])
            again = attach_locations(bare, cached).select(rows.columns)
            parts = kept + store_buckets(rows.join(theirs, same, "left_anti").unionByName(again), root)
        located = versions.store(cached, root, LOCATIONS)
        return _with_results(spark, root, {**tables, ENRICHED: parts, LOCATIONS: [located]})

    return versions.update(spark, root, change)


def portfolio_refresh(spark: SparkSession, export_path: str, cache_path: str, replies: DataFrame, root: str,
                      budget: int = jobs.RUN_BUDGET, multiline: bool = True) -> DataFrame:
    """The whole run on a new holdings export: ingest it, fill the geocode cache, publish every result together.

    Returns the published enriched table.  The raw snapshot is kept in the same version.  If a run fails, readers
    still see the earlier one; places found by then stay in the cache.
    """
    raw = versions.new_part(RAW)
    cache = jobs.extract_job(spark, export_path, f"{root}/{raw}", cache_path, replies, budget, multiline)
    publish_portfolio(spark, spark.read.parquet(f"{root}/{raw}"), cache, root, raw)
    return versions.snapshot(spark, root)[ENRICHED]
