"""From raw documents to packed training sequences, in stages that each store their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine.llm import exact_dedup, language_id, near_dedup, packing, substring_dedup
from holdings_engine.llm.tables import keep_rows, read
from holdings_engine.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any recognisable language; fills in a missing ``lang``.

    If no document has a language to learn from, all with letters stay and ``lang`` is left as it is.
    """
    model = language_id.learned(docs, F.lit(True))
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predicted(docs, model, carry=True).where(F.col("lang_pred") != language_id.UNKNOWN)
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("rest")[c] for c in docs.columns}
    columns["lang"] = F.coalesce(columns["lang"], "lang_pred")
    return found.select(*(v.alias(k) for k, v in columns.items()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, one stays."""
    return keep_rows(docs, exact_dedup.duplicate_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % common five-word shingles, one stays."""
    return keep_rows(docs, near_dedup.near_duplicates(docs).where("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more stay only where they occur first."""
    found = substring_dedup.without_repeats(docs, length=50, carry=True)
    own = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return found.select(*((own[c] if c in own else F.col("rest")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents in sequences of 1024 tokens."""
    return packing.packed(docs, size=1024)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; every stage's result is stored in the shared working folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
