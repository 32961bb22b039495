"""Exact duplicates: a 128-bit content hash groups texts, and the texts themselves decide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm.tables import stored, texts

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    fingerprint: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Two texts are equal when they are identical after deleting ASCII white space; null counts as the
    empty text.  Of each group the row with the longest original text stays, of equally long ones the
    smallest id.  Rows that repeat an id and a text are counted each for itself and marked alike.

    Only ids, lengths and hashes of all documents are grouped first.  Texts travel once, to find those
    whose hash repeats; among these, grouping by hash *and* text compares the bytes, so a hash that two
    different texts share still gives two groups.  Partial aggregation leaves one row per task of a text
    that very many documents share.
    """
    full = texts(docs, doc_id, text).select(
        "doc_id",
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "").alias("body"),
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
    )
    keyed = full.select("*", F.unhex(fingerprint(F.col("body"))).alias("hash"))
    narrow = stored(keyed.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256")))
    repeated = stored(narrow.groupBy("hash").count().where("count > 1").select("hash"))

    candidates = stored(keyed.join(repeated, "hash", "left_semi"))
    by_length = candidates.groupBy("hash", "body", "n_chars").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = by_length.groupBy("hash", "body").agg(
        F.max_by("first", "n_chars").alias("keep_id"), F.sum("n").alias("group_size")
    )
    grouped = candidates.join(stored(groups), ["hash", "body"]).select(
        "doc_id", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")
    )
    alone = narrow.join(repeated, "hash", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
