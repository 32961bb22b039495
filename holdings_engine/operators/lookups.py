"""Chained lookups at remote services, with a ledger of answers so that a restart repeats none."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.functions.replies import is_failure
from holdings_engine.functions.services import answer, at
from holdings_engine.functions.text import strip_white_space
from holdings_engine.operators import geocoding
from holdings_engine.sources import versions

# Keys in, their replies out: ``key`` to ``key, http_status, body``.
Resolve = Callable[[DataFrame], DataFrame]
ANSWER = "key string, http_status int, body string, run string"


def recorded(replies: DataFrame, key: str) -> Resolve:
    """Answers keys from a table of recorded replies; a key without one is a failed connection."""
    known = replies.select(F.col(key).alias("key"), "http_status", "body")
    return lambda keys: keys.join(known, "key", "left")


def live(resolver: geocoding.Resolver, parallelism: int) -> Resolve:
    """Calls ``resolver(key) -> (http_status, body)`` once per key, spread over tasks."""
    def resolve(keys: DataFrame) -> DataFrame:
        named = keys.withColumnRenamed("key", "full_location")
        return geocoding.resolve_keys(named, resolver, parallelism).withColumnRenamed("full_location", "key")

    return resolve


def answers(spark: SparkSession, keys: DataFrame, step: str, resolve: Resolve, ledger: str, chunk: int = 10_000) -> DataFrame:
    """The newest answer to every distinct ``key``: from the ledger if it is there, else looked up and noted.

    Keys are sent in chunks, each noted as soon as it is answered, so a stop repeats one chunk at most.  Failed
    requests are noted too, but sent again by the next run.
    """
    run = uuid.uuid4().hex
    asked = keys.select("key").where("key IS NOT NULL").distinct()

    def noted() -> DataFrame:
        parts = versions.newest(spark, ledger)[1].get(step)
        return versions.load(spark, ledger, parts) if parts else spark.createDataFrame([], ANSWER)

    while True:
        finished = noted().where(~is_failure(F.col("http_status")) | (F.col("run") == run))
        # The chunk is stored before it is sent, so that no recomputation changes it.
        sent = versions.store(asked.join(finished.select("key"), "key", "left_anti").limit(chunk), ledger, f"{step}-sent")
        batch = versions.load(spark, ledger, [sent])
        if batch.isEmpty():
            break
        part = versions.store(resolve(batch).select("key", "http_status", "body", F.lit(run).alias("run")), ledger, step)
        versions.update(spark, ledger, lambda tables: {**tables, step: [*tables.get(step, []), part]})
    good = F.struct((~is_failure(F.col("http_status"))).alias("good"), (F.col("run") == run).alias("new"))
    best = noted().join(asked, "key", "left_semi").groupBy("key").agg(F.max_by(F.struct("http_status", "body"), good).alias("a"))
    return best.select("key", "a.*")


def place_details(spark: SparkSession, locations: DataFrame, geocode: Resolve, details: Resolve, ledger: str, chunk: int = 10_000) -> DataFrame:
    """What a place service knows about every geocoded place.

    Two services are asked in turn: the geocoder names the place id of each key, and the place service describes
    each distinct id.  Returns one row per distinct ``City, State, Country, full_location`` with coordinates, with ``place_id,
    name, formatted_address, types, utc_offset`` (minutes) and ``outcome``: ``found``, ``unknown`` to one of
    the services, or ``failed``, to be tried again by the next run.
    """
    places = locations.where("lat IS NOT NULL AND lon IS NOT NULL").select(*KEYS, "full_location").distinct()
    places = places.withColumn("key", strip_white_space(F.col("full_location")))
    named = answers(spark, places, "geocoder", geocode, ledger, chunk)
    ids = named.select("key", "http_status", at(answer(F.col("http_status"), F.col("body")), "$.results[0].place_id").alias("place_id"))
    described = answers(spark, ids.select(F.col("place_id").alias("key")), "places", details, ledger, chunk)
    known = described.select(
        F.col("key").alias("place_id"), F.col("http_status").alias("details_status"),
        at(answer(F.col("http_status"), F.col("body")), "$.result", "struct<name string, formatted_address string, types array<string>, utc_offset int>").alias("r"),
    )
    failed = is_failure(F.col("http_status")) | (F.col("place_id").isNotNull() & is_failure(F.col("details_status")))
    outcome = F.when(F.col("r").isNotNull(), "found").when(failed, "failed").otherwise("unknown")
    joined = places.join(ids, "key", "left").join(known, "place_id", "left")
    return joined.select(*KEYS, "full_location", "place_id", "r.name", "r.formatted_address", "r.types", "r.utc_offset", outcome.alias("outcome"))
