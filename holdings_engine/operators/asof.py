"""As-of join: each event with the newest fact of its key at that time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, facts: DataFrame, keys: list[str], event_time: str, fact_time: str,
                  fact_id: str, days: int = 30) -> DataFrame:
    """The events, each with the struct ``fact``: the newest fact with equal ``keys`` that is not later, or null.

    Null keys equal null.  Of facts at one time the one with the larger ``fact_id`` is the newer.  Facts without a time are
    ignored, and events without one get none.  Time is cut into slices of ``days``: a task sees the events and facts
    of one key and slice, and newer facts of earlier slices come from a table with one row per key and
    slice.  So a key that very many events or facts share is spread over tasks.
    """
    def slice_of(time: str) -> Column:
        return F.floor(F.unix_seconds(F.col(time)) / (days * 86_400))

    others = [F.col(c) for c in facts.columns if c not in (*keys, fact_time, fact_id)]
    known = facts.where(F.col(fact_time).isNotNull()).select(
        *keys, slice_of(fact_time).alias("slice"), F.col(fact_time).alias("time"),
        F.struct(fact_time, fact_id, *others).alias("fact"),
    )
    asked = events.select(
        *keys, slice_of(event_time).alias("slice"), F.col(event_time).alias("time"), F.struct(*events.columns).alias("event")
    )
    rows = known.unionByName(asked, allowMissingColumns=True)

    near = Window.partitionBy(*keys, "slice").orderBy("time", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys, "slice").agg(F.max("fact").alias("newest")).select(
        *[F.col(k).alias(f"{k}_") for k in (*keys, "slice")], F.max("newest").over(before).alias("earlier")
    )
    found = rows.withColumn("near", F.max("fact").over(near)).where(F.col("event").isNotNull())
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in (*keys, "slice")])
    fact = F.when(F.col("time").isNotNull(), F.coalesce("near", "earlier"))
    return found.join(earlier, same).select("event.*", fact.alias("fact"))
