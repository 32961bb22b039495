"""The geocode cache: one stored row per place, only ever appended to.

A cache is a plain Parquet folder with one writer at a time, or a shared one, which
``create_shared_cache`` makes and to which any number of jobs and streams append at once.  Both are
loaded and appended to by the same functions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.schemas import LOCATION_SCHEMA
from holdings_engine.sources import versions

CACHE_COLUMNS = tuple(f.name for f in LOCATION_SCHEMA.fields)

# Tables of a shared cache: the rows it started with, and places added since.
STARTED_WITH, ADDED = "locations", "added"


def _is_missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    return (condition() if condition else None) == "PATH_NOT_FOUND"


def empty_location_cache(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOCATION_SCHEMA)


def load_location_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored cache, or an empty six-column cache when nothing is stored.

    Only a missing path gives the empty cache; any other failure is raised.
    Rows come back unchanged, duplicates and null coordinates included.
    """
    tables = versions.newest(spark, path)[1]
    if tables:
        return versions.load(spark, path, [part for parts in tables.values() for part in parts])
    try:
        missing = set(CACHE_COLUMNS) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"no geocode cache: {path} lacks {', '.join(sorted(missing))}")
        return spark.read.schema(LOCATION_SCHEMA).parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            return empty_location_cache(spark)
        raise


def as_cache_rows(rows: DataFrame) -> DataFrame:
    """Align rows with the cache's columns by name and type."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOCATION_SCHEMA.fields])


def append_to_cache(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Append ``new_rows`` to the stored cache and return the cache read back.

    Appending writes new files only: stored rows are never rewritten, and a
    failed write commits nothing, leaving them intact.  The new rows are
    computed once, by the write itself, and the result is a fresh read, so
    later actions do not compute them again.  Saving zero rows still creates
    the cache if it did not exist.
    """
    if versions.newest(spark, path)[0]:
        add_places(spark, new_rows, path)
    else:
        as_cache_rows(new_rows).write.mode("append").parquet(path)
    return load_location_cache(spark, path)


def create_shared_cache(spark: SparkSession, locations: DataFrame, path: str) -> None:
    """A new cache for several writers that starts with the rows of ``locations``; one that exists is an error."""
    started = versions.store(as_cache_rows(locations), path, STARTED_WITH)
    if not versions.publish(spark, path, {STARTED_WITH: [started]}, after=0):
        raise FileExistsError(f"there is a shared cache at {path} already")


def started_with(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a shared cache had before places were added to it."""
    return versions.load(spark, path, versions.newest(spark, path)[1][STARTED_WITH])


def added_places(spark: SparkSession, path: str) -> DataFrame:
    parts = versions.newest(spark, path)[1].get(ADDED)
    return versions.load(spark, path, parts) if parts else empty_location_cache(spark)


def add_places(spark: SparkSession, places: DataFrame, path: str) -> None:
    """Add those places to a shared cache that no writer has added yet.

    A place is its ``City, State, Country`` and key.  If another writer publishes in the meantime, the places are
    compared with its additions too, so a place is added once however many writers find it, and again after a
    restart.  Stored rows are not rewritten.
    """
    identity = [*KEYS, "full_location"]
    found = versions.store(as_cache_rows(places).dropDuplicates(identity), path, ADDED)

    def change(tables: versions.Tables) -> versions.Tables | None:
        rows, part = versions.load(spark, path, [found]), found
        if ADDED in tables:
            there = versions.load(spark, path, tables[ADDED]).select(*[F.col(c).alias(f"{c}_") for c in identity])
            rows = rows.join(there, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in identity], "left_anti")
            part = versions.store(rows, path, ADDED)
        if versions.load(spark, path, [part]).isEmpty():
            return None
        return {**tables, ADDED: [*tables.get(ADDED, []), part]}

    versions.update(spark, path, change)


def replace_shared_cache(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Make ``rows``, which follow from the cache itself, the whole shared cache.

    Readers see the old or the new rows, and nothing is published if they are the same.  Places that another writer
    adds in the meantime stay.
    """
    tables = versions.newest(spark, path)[1]
    part = versions.store(as_cache_rows(rows), path, STARTED_WITH)
    after, before = versions.load(spark, path, [part]), load_location_cache(spark, path)
    if after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty():
        return

    def change(now: versions.Tables) -> versions.Tables:
        later = [p for p in now.get(ADDED, []) if p not in tables.get(ADDED, [])]
        return {STARTED_WITH: [part], **({ADDED: later} if later else {})}

    versions.update(spark, path, change)
