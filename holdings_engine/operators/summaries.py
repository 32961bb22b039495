"""What a text service says about business summaries: entities, key phrases and sentiment."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_engine.functions.services import answer, at
from holdings_engine.functions.text import strip_white_space
from holdings_engine.operators.ordering import ascending

# The longest text that the service takes, in characters.
LONGEST = 5120
TOP_PHRASES = 20

ENTITY = "struct<text string, category string, offset int, length int, confidenceScore double>"


def without_overlaps(spans: Column) -> Column:
    """Of entities that overlap, the more confident one, then the longer, then the first.

    One sweep over the spans by their start: what is kept never overlaps, so a new span can only touch the last one kept.
    """
    def rank(e: Column) -> Column:
        return F.struct(F.coalesce(e["confidenceScore"], F.lit(0.0)), e["length"])

    def step(kept: Column, e: Column) -> Column:
        last = F.element_at(kept, -1)
        clear = (F.size(kept) == 0) | (e["offset"] >= last["offset"] + last["length"])
        better = F.concat(F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))), F.array(e))
        return F.when(clear, F.concat(kept, F.array(e))).when(rank(e) > rank(last), better).otherwise(kept)

    by_start = F.array_sort(F.transform(spans, lambda e: F.struct(e["offset"].alias("offset"), (-e["length"]).alias("shorter"), e.alias("e"))))
    return F.aggregate(F.transform(by_start, lambda s: s["e"]), F.filter(spans, lambda e: F.lit(False)), step)


def entities(holdings: DataFrame, replies: DataFrame) -> DataFrame:
    """Named entities of every answered description: ``row_id, position, entity, category, start, end, confidence``.

    ``start`` and ``end`` count the description's characters from 0, and ``entity`` is exactly that piece of it.  No two
    entities of a line overlap.  Spans outside the text, and empty ones, are left out.
    """
    found = at(answer(F.col("entities_status"), F.col("entities_body")), "$.documents[0].entities", f"array<{ENTITY}>")
    answered = replies.select("row_id", found.alias("spans")).where(F.size("spans") > 0)
    text = holdings.select("row_id", F.col("Longbusinesssummary").alias("text"))
    fits = lambda e: (e["offset"] >= 0) & (e["length"] > 0) & (e["offset"] + e["length"] <= F.char_length("text"))
    kept = answered.join(text, "row_id").withColumn("spans", without_overlaps(F.filter("spans", fits)))
    rows = kept.select("row_id", "text", F.posexplode("spans").alias("place", "e"))
    return rows.select(
        "row_id",
        (F.col("place") + 1).alias("position"),
        F.substring("text", F.col("e.offset") + 1, F.col("e.length")).alias("entity"),
        F.col("e.category").alias("category"),
        F.col("e.offset").alias("start"),
        (F.col("e.offset") + F.col("e.length")).alias("end"),
        F.col("e.confidenceScore").alias("confidence"),
    )


def _phrases() -> Column:
    return at(answer(F.col("phrases_status"), F.col("phrases_body")), "$.documents[0].keyPhrases", "array<string>")


def key_phrases(replies: DataFrame) -> DataFrame:
    """Key phrases of every answered description as the service gave them: ``row_id, position, phrase``."""
    rows = replies.select("row_id", F.posexplode(_phrases()).alias("place", "phrase"))
    return rows.select("row_id", (F.col("place") + 1).alias("position"), "phrase")


def sector_phrases(holdings: DataFrame, replies: DataFrame) -> DataFrame:
    """``Sector, phrase``: every line's distinct phrases, in lower case and without outer white space."""
    lower = F.array_distinct(F.transform(_phrases(), lambda p: F.lower(strip_white_space(p))))
    phrases = replies.select("row_id", F.filter(lower, lambda p: F.length(p) > 0).alias("phrases")).where(F.size("phrases") > 0)
    return holdings.select("row_id", "Sector").join(phrases, "row_id").select("Sector", F.explode("phrases").alias("phrase"))


def top_phrases(phrases: DataFrame, n: int = TOP_PHRASES) -> DataFrame:
    """The ``n`` phrases on most lines of each sector; ties go to the smaller text.

    The filter on the row number lets every task send at most ``n`` phrases of a sector to the ranking.
    """
    counts = phrases.groupBy("Sector", "phrase").agg(F.count("*").alias("num_lines"))
    order = Window.partitionBy("Sector").orderBy(F.desc("num_lines"), ascending("phrase"))
    ranked = counts.withColumn("position", F.row_number().over(order).cast("bigint")).where(F.col("position") <= n)
    return ranked.select("Sector", "position", "phrase", "num_lines")


def top_phrases_approx(phrases: DataFrame, n: int = TOP_PHRASES, tracked: int = 10_000) -> DataFrame:
    """Like ``top_phrases`` from a frequent-items sketch of ``tracked`` phrases per sector.

    Tasks send one sketch per sector instead of every phrase.  A count is off by at most 3.5 / ``tracked`` of the
    sector's phrases, and exact while a sector has fewer distinct ones than three quarters of ``tracked``.
    """
    top = phrases.groupBy("Sector").agg(F.expr(f"approx_top_k(phrase, {n}, {tracked})").alias("top"))
    rows = top.select("Sector", F.posexplode("top").alias("place", "found"))
    return rows.select("Sector", (F.col("place") + 1).cast("bigint").alias("position"), F.col("found.item").alias("phrase"), F.col("found.count").alias("num_lines"))


def pieces(text: Column, longest: int = LONGEST) -> Column:
    """The text in pieces of at most ``longest`` characters, cut after white space where there is any."""
    size = f"{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(rf"(?s).{size}(?<=\s|\z)|.{size}"), F.lit(0))


SCORES = ("positive", "neutral", "negative")
Scorer = Callable[[str], tuple[float, float, float]]


def scored_texts(texts: DataFrame, scorer: Scorer, parallelism: int) -> DataFrame:
    """Every distinct ``text`` with its three scores, from one call each; null after a connection error or timeout.

    The result is lazy: write it once and read it back, or calls are repeated.
    """
    def call(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                try:
                    rows.append(scorer(text))
                except (ConnectionError, TimeoutError):
                    rows.append((None, None, None))
            yield pd.concat([batch, pd.DataFrame(rows, columns=SCORES, dtype="float64")], axis=1)

    distinct = texts.select("text").distinct().repartition(parallelism)
    return distinct.mapInPandas(call, "text string, positive double, neutral double, negative double")


def recorded_sentiment(replies: DataFrame) -> DataFrame:
    """``row_id, sentiment`` and the three scores of every good answer."""
    parsed = replies.select("row_id", at(answer(F.col("sentiment_status"), F.col("sentiment_body")), "$.documents[0]", "variant").alias("d"))
    rows = parsed.select("row_id", at(F.col("d"), "$.sentiment").alias("sentiment"), *[at(F.col("d"), f"$.confidenceScores.{s}", "double").alias(s) for s in SCORES])
    return rows.where(F.col("sentiment").isNotNull())


def sentiment(holdings: DataFrame, replies: DataFrame, scorer: Scorer, parallelism: int, folder: str, longest: int = LONGEST) -> DataFrame:
    """The sentiment of every description: ``row_id, sentiment, positive, neutral, negative, num_pieces``.

    Recorded answers are kept (``num_pieces`` 0).  All other texts, too long for the service, never sent or failed, go to
    the caller's ``scorer`` in pieces of at most ``longest`` characters; repeated pieces are sent once.  A text's scores
    are the mean over its pieces by their length, and its sentiment is the largest, or ``mixed`` if some pieces are
    mainly positive and others negative.  If a piece has no answer, neither has the text.  Lines with a null or blank
    description have no row.  The scorer's answers are stored in ``folder``.
    """
    spark = holdings.sparkSession
    recorded = recorded_sentiment(replies).withColumn("num_pieces", F.lit(0))
    lines = holdings.select("row_id", F.col("Longbusinesssummary").alias("whole")).where(F.length(strip_white_space(F.col("whole"))) > 0)
    open_ = lines.join(recorded.select("row_id"), "row_id", "left_anti")
    parts = open_.select("row_id", F.explode(pieces(F.col("whole"), longest)).alias("text"))
    scored_texts(parts, scorer, parallelism).write.parquet(folder)
    found = parts.join(spark.read.parquet(folder), "text")
    weight = F.char_length("text")
    mean = {s: F.when(F.count(s) == F.count("*"), F.sum(F.col(s) * weight) / F.sum(weight)).alias(s) for s in SCORES}
    mainly = {s: F.bool_or(F.col(s) == F.greatest(*SCORES)) for s in ("positive", "negative")}
    totals = found.groupBy("row_id").agg(*mean.values(), (mainly["positive"] & mainly["negative"]).alias("both"), F.count("*").cast("int").alias("num_pieces"))
    best = F.greatest(*SCORES)
    label = F.when(best.isNull(), None).when(F.col("both"), "mixed")
    for s in SCORES:
        label = label.when(F.col(s) == best, s)
    return recorded.join(lines.select("row_id"), "row_id", "left_semi").unionByName(
        totals.select("row_id", label.alias("sentiment"), *SCORES, "num_pieces")
    )
