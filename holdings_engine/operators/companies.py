"""Comparing companies: with their peers, and between two exports of the holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdings_engine.functions.numeric import to_number
from holdings_engine.operators.ordering import ascending, with_position

PEERS = 5
# Market caps that one task looks at together.
BLOCK = 10_000


def company_peers(holdings: DataFrame, n: int = PEERS) -> DataFrame:
    """For every company, the ``n`` others of its industry whose market cap is closest; ties go to the smaller symbol.

    A company is described by its first line.  It takes part if that has an industry and a finite market cap.

    The closest companies have one of the ``n`` next smaller, the same or the ``n`` next larger caps of the industry, and
    of equal caps the first symbols.  So the distinct caps are put in order, range by range, and each looks at its
    neighbours there.  No industry is held by one task, however many companies it has.
    """
    cap = to_number(holdings, "Marketcap")
    lines = holdings.where(F.col("Symbol").isNotNull()).select(
        "Symbol", F.struct("row_id", "Industry", cap.alias("cap"), to_number(holdings, "Revenuegrowth").alias("growth")).alias("line")
    )
    firsts = lines.groupBy("Symbol").agg(F.min_by("line", "line.row_id").alias("line")).select("Symbol", "line.*")
    companies = firsts.where(F.col("Industry").isNotNull() & (F.abs("cap") < float("inf")))

    # Of equal caps, a company needs the first n symbols other than its own.
    first = F.row_number().over(Window.partitionBy("Industry", "cap").orderBy("Symbol"))
    named = companies.withColumn("first", first).where(F.col("first") <= n + 1)
    caps = named.groupBy("Industry", "cap").agg(F.collect_list(F.struct(F.col("Symbol").alias("peer"), "cap", "growth")).alias("peers"))
    placed = with_position(caps, [ascending("Industry"), ascending("cap")], "place")
    block = lambda shift: F.floor((F.col("place") + shift) / BLOCK)
    # Caps next to a block's edge are seen by both blocks.
    copied = placed.withColumn("own", block(0)).withColumn("block", F.explode(F.array_distinct(F.array(block(-n), block(0), block(n)))))
    near = Window.partitionBy("block").orderBy("place").rowsBetween(-n, n)
    around = copied.withColumn("around", F.collect_list(F.struct("Industry", "peers")).over(near)).where(F.col("own") == F.col("block"))
    same = F.filter("around", lambda a: a["Industry"] == F.col("Industry"))
    pools = around.select("Industry", "cap", F.flatten(F.transform(same, lambda a: a["peers"])).alias("pool"))

    others = F.filter("pool", lambda p: p["peer"] != F.col("Symbol"))
    ranked = F.array_sort(F.transform(others, lambda p: F.struct(F.abs(p["cap"] - F.col("cap")).alias("apart"), p["peer"].alias("peer"), p.alias("p"))))
    rows = companies.join(pools, ["Industry", "cap"]).select("Symbol", F.posexplode(F.slice(ranked, 1, n)).alias("at", "found"))
    return rows.select(
        "Symbol",
        (F.col("at") + 1).cast("bigint").alias("position"),
        F.col("found.peer").alias("peer_symbol"),
        (F.col("found.p.cap") / 1e9).alias("marketcap_bil"),
        F.col("found.p.growth").alias("revenue_growth"),
    )


def portfolio_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Companies that ``joined`` or ``left`` the portfolio between two exports, or were ``reweighted``.

    A company's weight is the sum over its lines, 0 if none tells one.  Weights differ if they do by more than a
    billionth of the larger one.  Both exports are added up in one aggregation, so only one row per company and task is
    shuffled.  Columns: ``Symbol, change, old_weight, new_weight``, the latter null without a line.
    """
    both = [
        rows.where(F.col("Symbol").isNotNull()).select("Symbol", F.coalesce(to_number(rows, "Weight"), F.lit(0.0)).alias("weight"), F.lit(k).alias("export"))
        for k, rows in enumerate((stored, new))
    ]
    weight = [F.sum(F.when(F.col("export") == k, F.col("weight"))) for k in (0, 1)]
    sums = both[0].unionByName(both[1]).groupBy("Symbol").agg(weight[0].alias("old_weight"), weight[1].alias("new_weight"))
    old, now = F.col("old_weight"), F.col("new_weight")
    larger = F.greatest(F.abs(old), F.abs(now))
    # An infinite weight differs from any other one.
    differs = (old != now) & ((larger == float("inf")) | F.isnan(larger) | (F.abs(old - now) > 1e-9 * larger))
    change = F.when(old.isNull(), "joined").when(now.isNull(), "left").when(differs, "reweighted")
    return sums.select("Symbol", change.alias("change"), "old_weight", "new_weight").where(F.col("change").isNotNull())
