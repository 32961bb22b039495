"""The operators of this package, applied to the whole tables of a folder with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    quality_ranking,
    suffix_array,
    token_counts,
    whitening,
)
from holdings_engine.llm.tables import read


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which equal document stays."""
    return exact_dedup.duplicate_groups(read(spark, sf_dir, "documents"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size and digest after removing 100-byte strings that occur earlier."""
    kept = suffix_array.without_repeated_bytes(read(spark, sf_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return token_counts.tokens_by_section(token_counts.lines(read(spark, sf_dir, "documents")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.packed(read(spark, sf_dir, "documents"), size=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    both = bpe.decoded(bpe.encoded(read(spark, sf_dir, "documents")))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fourth of the documents, chosen by a checksum of the id, teach nothing."""
    docs = read(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.predicted(docs, language_id.learned(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(read(spark, sf_dir, "documents"), size=3, similarity=0.85)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_dedup.similar_vectors(read(spark, sf_dir, "embeddings"), cosine=0.98)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components of all of them, each with variance one."""
    return whitening.principal_components(read(spark, sf_dir, "embeddings"), components=8, scale=1024, offset=100_000)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; a third of the documents, chosen by a checksum of the id, teach nothing."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = quality_ranking.scored(docs, quality_ranking.learned(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
