"""The geocode cache fill: which places to look up, under what budget, and what to store.

A run takes the top cities, trims their lookup text, skips blank keys and
keys already stored in the cache (as exact, untrimmed text), and walks the
remaining misses in priority order.  A lookup that fails (no reply, no
connection, HTTP error) is free; any other reply is charged, and misses are
attempted only while fewer than ``budget`` charged lookups precede them.
Each attempted miss whose reply holds coordinates adds one cache row.

The misses come from a top-k and so number at most ``n``; every join against
the cache or the replies therefore broadcasts the few wanted keys and scans
the large side once, without shuffling it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdings_engine import KEYS
from holdings_engine.functions.numeric import null_if_nan
from holdings_engine.functions.replies import (
    EMPTY,
    FAILURE,
    MALFORMED,
    OK,
    body_kind,
    first_coordinates,
    is_failure,
    parse_body,
)
from holdings_engine.functions.text import location_key, strip_white_space
from holdings_engine.schemas import REPLY_SCHEMA
from holdings_engine.sources.location_cache import as_cache_rows

__all__ = [
    "EMPTY", "FAILURE", "MALFORMED", "OK",
    "cache_misses", "parse_replies", "classify_replies", "join_replies", "apply_budget",
    "new_cache_rows", "fill_cache", "run_stats", "resolve_keys", "recorded_resolver",
    "holdings_lookup_keys",
]


def with_lookup_key(top: DataFrame) -> DataFrame:
    """Add ``lookup_key`` (``full_location`` without outer white space); drop blank keys."""
    keyed = top.withColumn("lookup_key", strip_white_space(F.col("full_location")))
    return keyed.where(F.length("lookup_key") > 0)


def cache_misses(top: DataFrame, cache: DataFrame) -> DataFrame:
    """Top cities whose non-blank lookup key is not stored in the cache.

    A stored key counts as a hit even with null coordinates; a key that
    differs in case or outer spaces does not.  Spark broadcasts the wanted keys of
    a top-k into a semi join over the cache, which is then scanned once and
    never shuffled; those of all cities it shuffles when they are too many.
    """
    keyed = with_lookup_key(top)
    wanted = keyed.select("lookup_key").distinct()
    hits = (
        cache.select(F.col("full_location").alias("lookup_key"))
        .join(wanted, "lookup_key", "left_semi")
        .distinct()
    )
    return keyed.join(hits, "lookup_key", "left_anti")


def _staged_replies(replies: DataFrame) -> DataFrame:
    """Parse each body once and keep its first coordinates next to it."""
    parsed = replies.select("full_location", "http_status", parse_body(F.col("body")).alias("__reply"))
    return parsed.withColumn("__coordinates", first_coordinates(F.col("__reply")))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Coordinates of each reply's first result; replies without them give no row.

    The HTTP status is ignored here.
    """
    staged = _staged_replies(replies)
    return staged.where(F.col("__coordinates").isNotNull()).select(
        "full_location", F.col("__coordinates.lat").alias("lat"), F.col("__coordinates.lon").alias("lon")
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Each reply with its outcome (``failure``, ``empty``, ``malformed``, ``ok``) and coordinates."""
    staged = _staged_replies(replies)
    outcome = F.when(is_failure(F.col("http_status")), F.lit(FAILURE)).otherwise(
        body_kind(F.col("__reply"), F.col("__coordinates"))
    )
    ok = outcome == F.lit(OK)
    return staged.select(
        "full_location",
        "http_status",
        outcome.alias("outcome"),
        F.when(ok, F.col("__coordinates.lat")).alias("lat"),
        F.when(ok, F.col("__coordinates.lon")).alias("lon"),
    )


def join_replies(misses: DataFrame, replies: DataFrame) -> DataFrame:
    """Attach to each miss the reply whose ``full_location`` equals its lookup key.

    A miss without a reply is a failure.  Replies are first cut down to the
    missed keys by a semi join, so only those few are parsed.
    """
    keys = misses.select(F.col("lookup_key").alias("full_location")).distinct()
    answered = replies.join(keys, "full_location", "left_semi")
    judged = classify_replies(answered).withColumnRenamed("full_location", "lookup_key")
    joined = misses.join(judged, "lookup_key", "left")
    return joined.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit(FAILURE)))


def apply_budget(judged: DataFrame, budget: int) -> DataFrame:
    """Mark which misses a run attempts, is charged for and adds to the cache.

    Walking misses by ``position``, a miss is attempted while fewer than
    ``budget`` charged lookups precede it; since failures are free, that is a
    running count of non-failures before it.  The window is unpartitioned
    but sees at most the top-k size of rows.
    """
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    chargeable = (F.col("outcome") != F.lit(FAILURE)).cast("int")
    charged_before = F.coalesce(F.sum(chargeable).over(before), F.lit(0))
    attempted = charged_before < F.lit(budget)
    return judged.withColumns(
        {
            "attempted": attempted,
            "charged": attempted & (F.col("outcome") != F.lit(FAILURE)),
            "added": attempted & (F.col("outcome") == F.lit(OK)),
        }
    )


def budget_lookups(top: DataFrame, cache: DataFrame, replies: DataFrame, budget: int) -> DataFrame:
    """Misses of ``top`` against ``cache``, judged by ``replies`` and marked by ``budget``."""
    return apply_budget(join_replies(cache_misses(top, cache), replies), budget)


def new_cache_rows(budgeted: DataFrame) -> DataFrame:
    """One cache row per added miss: its place, the trimmed key and the coordinates."""
    added = budgeted.where(F.col("added"))
    return as_cache_rows(added.withColumn("full_location", F.col("lookup_key")))


def fill_cache(top: DataFrame, cache: DataFrame, replies: DataFrame, budget: int) -> DataFrame:
    """The whole cache after one run: every stored row, then the added rows.

    The hit test uses the cache as loaded, so two misses with one key are
    both charged and both added.  Nothing is de-duplicated or updated.
    """
    new_rows = new_cache_rows(budget_lookups(top, cache, replies, budget))
    return as_cache_rows(cache).unionByName(new_rows)


def run_stats(cache_before: DataFrame, budgeted: DataFrame, holdings: DataFrame,
              cache_after: DataFrame) -> DataFrame:
    """Counts of one run in one row, from one aggregation over tagged parts.

    ``any_city_left`` tells whether some holding joins a cache row with both
    coordinates, i.e. whether the map has anything to show.  It stops at the
    first such holding.
    """
    located = cache_after.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *[F.col(k).alias(f"__loc_{k}") for k in KEYS]
    )
    places = holdings.select(*KEYS)
    joined = places.join(located, [places[k].eqNullSafe(located[f"__loc_{k}"]) for k in KEYS], "left_semi")
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (
        cache_before.select(one.alias("cache_row"), zero.alias("miss"), zero.alias("attempt"),
                            zero.alias("charge"), zero.alias("add"), zero.alias("located"))
        .unionByName(
            budgeted.select(
                zero.alias("cache_row"), one.alias("miss"),
                F.col("attempted").cast("bigint").alias("attempt"),
                F.col("charged").cast("bigint").alias("charge"),
                F.col("added").cast("bigint").alias("add"), zero.alias("located"),
            )
        )
        .unionByName(
            joined.limit(1).select(zero.alias("cache_row"), zero.alias("miss"), zero.alias("attempt"),
                                   zero.alias("charge"), zero.alias("add"), one.alias("located"))
        )
    )

    def total(name: str):
        return F.coalesce(F.sum(name), zero)

    stats = parts.agg(
        total("cache_row").alias("cache_rows_before"),
        total("miss").alias("misses"),
        total("attempt").alias("attempted"),
        total("charge").alias("charged"),
        total("add").alias("added_rows"),
        (total("located") > 0).alias("any_city_left"),
    )
    return stats.select(
        "cache_rows_before", "misses", "attempted", "charged", "added_rows",
        (F.col("cache_rows_before") + F.col("added_rows")).alias("cache_rows_after"),
        "any_city_left",
    )


def holdings_lookup_keys(holdings: DataFrame) -> DataFrame:
    """Distinct non-blank lookup keys of every holding's headquarters."""
    keys = holdings.select(
        strip_white_space(location_key(F.col("City"), F.col("State"), F.col("Country"))).alias("full_location")
    )
    return keys.where(F.length("full_location") > 0).distinct()


Resolver = Callable[[str], tuple[int | None, str | None]]


def resolve_keys(keys: DataFrame, resolver: Resolver, parallelism: int) -> DataFrame:
    """Call ``resolver(key) -> (http_status, body)`` once per distinct key, in parallel.

    Keys are spread over ``parallelism`` tasks, each calling the resolver
    for its Arrow batches.  A connection error or timeout is recorded as a failed
    connection (null status and body), which costs nothing under the budget; any
    other exception fails the run.  The
    result is lazy and a task retry calls again, so callers should write it
    once and read it back, and resolvers must be safe to repeat.
    """

    def call(batches):
        for batch in batches:
            statuses, bodies = [], []
            for key in batch["full_location"]:
                try:
                    status, body = resolver(key)
                except (ConnectionError, TimeoutError):
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame(
                {
                    "full_location": batch["full_location"],
                    "http_status": pd.array(statuses, dtype="Int32"),
                    "body": pd.array(bodies, dtype="string"),
                }
            )

    distinct_keys = keys.select("full_location").distinct().repartition(parallelism)
    return distinct_keys.mapInPandas(call, REPLY_SCHEMA)


def recorded_resolver(replies: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A batch resolver that answers keys from a table of recorded replies.

    It plays back earlier answers (for tests, audits or an offline rerun)
    through the same interface as a live resolver: a DataFrame of keys in,
    a reply table out; keys without a recorded reply get no row.
    """

    def resolve(keys: DataFrame) -> DataFrame:
        # No broadcast hint: a caller may pass every missing key of all holdings,
        # so Spark broadcasts the keys only when their measured size allows.
        return replies.select("full_location", "http_status", "body").join(
            keys.select("full_location").distinct(), "full_location", "left_semi"
        )

    return resolve


def live_resolver(resolver: Resolver, parallelism: int) -> Callable[[DataFrame], DataFrame]:
    """A batch resolver that calls ``resolver`` per key through ``resolve_keys``."""

    def resolve(keys: DataFrame) -> DataFrame:
        return resolve_keys(keys, resolver, parallelism)

    return resolve


def resolve_in_waves(spark: SparkSession, misses: DataFrame, resolve: Callable[[DataFrame], DataFrame],
                     budget: int, folder: str) -> DataFrame:
    """Budgeted lookups in waves against a resolver, as a sequential walk would do them.

    Each wave resolves the next ``remaining`` misses: the sequential walk
    would attempt every one of them, because fewer than ``remaining`` of
    them can be charged.  The wave's charged count is then subtracted, and
    waves stop when the budget is spent or misses run out.  A key is sent to
    the resolver only once, answered or not; a repeated key reuses its first
    answer.  Each
    wave's replies are written under ``folder`` and read back, so resolver
    calls are not repeated by later actions.  Misses never attempted keep a
    null outcome: they were not looked up.
    """
    misses = misses.select("position", "lookup_key", *[c for c in KEYS if c in misses.columns])
    misses_path = f"{folder}/misses"
    misses.write.mode("overwrite").parquet(misses_path)
    misses = spark.read.parquet(misses_path)

    remaining, last, wave = budget, 0, 0
    replies_path, sent_path = f"{folder}/replies", f"{folder}/sent"
    resolved = None
    while remaining > 0:
        wave += 1
        batch = misses.where(F.col("position") > last).orderBy("position").limit(remaining)
        keys = batch.select(F.col("lookup_key").alias("full_location")).distinct()
        if resolved is not None:
            keys = keys.join(spark.read.parquet(f"{sent_path}/wave=*"), "full_location", "left_anti")
        keys.write.parquet(f"{sent_path}/wave={wave}")
        keys = spark.read.parquet(f"{sent_path}/wave={wave}")
        resolve(keys).write.mode("append").parquet(f"{replies_path}/wave={wave}")
        resolved = spark.read.schema(REPLY_SCHEMA).parquet(f"{replies_path}/wave=*")
        judged = join_replies(batch, resolved)
        summary = judged.agg(
            F.max("position").alias("last"),
            F.count_if(F.col("outcome") != F.lit(FAILURE)).alias("charged"),
        ).first()
        if summary["last"] is None:
            break
        last = summary["last"]
        remaining -= summary["charged"]

    if resolved is None:
        resolved = spark.createDataFrame([], REPLY_SCHEMA)
    judged = join_replies(misses, resolved)
    attempted = F.col("position") <= F.lit(last)
    return judged.withColumns(
        {
            "attempted": attempted,
            "charged": attempted & (F.col("outcome") != F.lit(FAILURE)),
            "added": attempted & (F.col("outcome") == F.lit(OK)),
            "outcome": F.when(attempted, F.col("outcome")),
        }
    )


def budget_waves(spark: SparkSession, misses: DataFrame, resolve: Callable[[DataFrame], DataFrame],
                 budget: int, folder: str) -> DataFrame:
    """What ``resolve_in_waves`` tried, was charged for and found, per miss."""
    waves = resolve_in_waves(spark, misses, resolve, budget, folder)
    return waves.select("position", "lookup_key", "outcome", "attempted", "charged", "added")


def fill_until_done(spark: SparkSession, top: DataFrame, cache: DataFrame, replies: DataFrame,
                    budget: int, folder: str) -> DataFrame:
    """Repeat budgeted runs until one adds nothing; tag rows with the run that added them.

    Stored rows get ``added_in_run`` 0.  Each run's new rows are written
    under ``folder`` and read back, which cuts the lineage between runs.  A
    key added by one run is a hit in the next, so each run adds new keys
    and there are at most as many runs as top cities, plus the final one.
    """
    top_path = f"{folder}/top"
    top.write.mode("overwrite").parquet(top_path)
    top = spark.read.parquet(top_path)
    current = as_cache_rows(cache).withColumn("added_in_run", F.lit(0))
    limit = top.count() + 1
    for run in range(1, limit + 1):
        run_path = f"{folder}/run={run}"
        added = new_cache_rows(budget_lookups(top, current, replies, budget))
        added.write.mode("overwrite").parquet(run_path)
        added = spark.read.parquet(run_path)
        if added.isEmpty():
            break
        current = current.unionByName(added.withColumn("added_in_run", F.lit(run)))
    return current


def repaired_cache(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """One row with coordinates per place of the cache, so that the join to it repeats no holding.

    A place is a distinct ``City, State, Country``.  Its coordinates come together from one of its rows, else from a good
    reply to its key.  A place with neither is left out, to be looked up again.  Every row gets the key by which a
    later fill finds it.
    """
    lat, lon = null_if_nan(F.col("lat")), null_if_nan(F.col("lon"))
    known = F.when(lat.isNotNull() & lon.isNotNull(), F.struct("lat", "lon"))
    places = cache.groupBy(*KEYS).agg(F.min(known).alias("stored"))
    keyed = places.withColumn("full_location", strip_white_space(location_key(*[F.col(k) for k in KEYS])))
    missing = keyed.where(F.col("stored").isNull()).select("full_location").distinct()
    judged = classify_replies(replies.join(missing, "full_location", "left_semi")).where(F.col("outcome") == OK)
    answers = judged.select("full_location", F.struct("lat", "lon").alias("answered"))
    found = F.coalesce("stored", "answered")
    joined = keyed.join(answers, "full_location", "left").withColumn("found", found).where(F.col("found").isNotNull())
    return joined.select(*KEYS, "full_location", "found.lat", "found.lon")
