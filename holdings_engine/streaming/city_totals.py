"""Market cap per city and the top cities, kept current by writing only what a micro-batch changed.

Each micro-batch appends the new totals of the cities that it touched.  The ranking is kept as a
reserve of more cities than are asked for, together with the largest total outside of it: as long as the last
ranked city is above that, no other city can belong there, and the full table is not read.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdings_engine import KEYS
from holdings_engine.functions.text import location_key
from holdings_engine.operators import cities
from holdings_engine.operators.ordering import top_k
from holdings_engine.sources import versions
from holdings_engine.streaming import _run, _trigger

CHANGES, RESERVE = "changes", "reserve"
# Notes of a version: the last micro-batch in it, and the largest total outside the reserve if there are others.
BATCH, OUTSIDE = "_batch", "_outside"

# Cities in reserve for each one that is asked for.
SPARE = 5
# Parts of changes after which the current totals are written as one.
MERGED_AFTER = 100


def current(changes: DataFrame) -> DataFrame:
    """The latest total of every city."""
    latest = F.max_by("total_marketcap", "batch").alias("total_marketcap")
    return changes.groupBy(*KEYS).agg(latest)


def city_totals(spark: SparkSession, result: str) -> DataFrame:
    """Market cap per city over all holdings that have arrived, as ``cities.city_marketcap`` defines it."""
    return current(versions.snapshot(spark, result)[CHANGES])


def current_top_cities(spark: SparkSession, result: str, n: int = cities.TOP_N) -> DataFrame:
    """The top cities over all holdings that have arrived, as ``cities.top_cities`` ranks them."""
    ranked = top_k(versions.snapshot(spark, result)[RESERVE], cities.city_order(), n)
    return ranked.withColumn("full_location", location_key(*[F.col(k) for k in KEYS]))


def _above(total: float, other: float) -> bool:
    """Whether a total ranks before another one; Spark puts NaN first."""
    return (math.isnan(total), total) > (math.isnan(other), other)


def reserve_after(changed: DataFrame, reserve: DataFrame | None, outside: float | None, totals: DataFrame,
                  n: int) -> tuple[DataFrame, float | None, bool]:
    """The reserve after some cities ``changed``, the largest total outside, and whether all ``totals`` were ranked anew."""
    size = n * SPARE

    def best(rows: DataFrame) -> tuple[list, float | None]:
        first = rows.select(*KEYS, "total_marketcap").orderBy(*cities.city_order()).limit(size + 1).collect()
        return first[:size], first[size].total_marketcap if len(first) > size else None

    schema = totals.select(*KEYS, "total_marketcap").schema
    rows, anew = changed, reserve is None
    if reserve is not None:
        names = changed.select(*[F.col(k).alias(f"{k}_") for k in KEYS])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in KEYS])
        rows = reserve.select(*KEYS, "total_marketcap").join(names, same, "left_anti").unionByName(changed.select(*KEYS, "total_marketcap"))
    kept, dropped = best(rows)
    if outside is None or (dropped is not None and _above(dropped, outside)):
        outside = dropped
    if outside is not None and not (len(kept) >= n and _above(kept[n - 1].total_marketcap, outside)):
        (kept, outside), anew = best(totals), True
    return changed.sparkSession.createDataFrame(kept, schema), outside, anew


def maintain_cities(stream: DataFrame, result: str, checkpoint: str, n: int = cities.TOP_N,
                    until_done: bool = True) -> StreamingQuery:
    """Keep the market cap per city and the ``n`` top cities current while holdings arrive.

    The running sums are the stream's state.  Totals and ranking of a micro-batch are published in one version, which
    also notes the batch, so that one repeated after a stop is skipped.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = versions.newest(spark, result)[1]
        if before and int(before[BATCH][0]) >= batch_id:
            return
        part = versions.store(batch.withColumn("batch", F.lit(batch_id)), result, CHANGES)
        parts = [*before.get(CHANGES, []), part]
        totals = current(versions.load(spark, result, parts))
        if len(parts) > MERGED_AFTER:
            parts = [versions.store(totals.withColumn("batch", F.lit(batch_id)), result, CHANGES)]
        reserve = versions.load(spark, result, before[RESERVE]) if before else None
        outside = next((float(v) for v in before.get(OUTSIDE, [])), None)
        reserve, outside, _ = reserve_after(versions.load(spark, result, [part]), reserve, outside, totals, n)
        after = {CHANGES: parts, RESERVE: [versions.store(reserve, result, RESERVE)], BATCH: [str(batch_id)]}
        versions.update(spark, result, lambda _: after | {OUTSIDE: [] if outside is None else [repr(outside)]})

    writer = cities.city_marketcap(stream).writeStream.outputMode("update").foreachBatch(store)
    return _run(_trigger(writer.option("checkpointLocation", checkpoint), until_done).start(), until_done)
