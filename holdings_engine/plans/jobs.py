"""The two batch jobs and the file-based questions around them.

``extract_job`` ingests a holdings export, ranks the top cities and fills
the geocode cache; ``transform_job`` enriches the raw snapshot and stores the
enriched table and the two summaries.  Jobs take every path as an argument
and replace their earlier outputs, except the cache, which is appended to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine.operators import allocation
from holdings_engine.operators.enrich import enrich_holdings
from holdings_engine.operators.ordering import ascending, with_position
from holdings_engine.operators.quality import faulty_lines
from holdings_engine.plans.geocode import RUN_BUDGET, fill_location_cache
from holdings_engine.schemas import COUNTRY_SUMMARY_SCHEMA, SECTOR_SUMMARY_SCHEMA
from holdings_engine.session import work_dir
from holdings_engine.sources.csv_files import MISSING_TOKENS, PLACE, read_csv_text, read_csv_with_schema, write_csv
from holdings_engine.sources.tables import HOLDINGS, LOCATIONS, read_holdings, read_locations, table_path
from holdings_engine.sources.versions import COMPRESSION

ENRICHED, SECTOR_SUMMARY, COUNTRY_SUMMARY = "enriched", "sector_summary", "country_summary"


def ingest_holdings_export(spark: SparkSession, export_path: str, snapshot_path: str,
                           missing_tokens: tuple[str, ...] = MISSING_TOKENS, multiline: bool = True) -> DataFrame:
    """Read a headered holdings CSV with any columns and store a raw Parquet snapshot.

    Values stay text, with missing tokens as null.  ``row_id`` is taken from
    the export when it holds whole numbers, else rows are numbered by file name
    and then by line.  The snapshot is returned as read back.

    Quoted fields may hold line breaks, so by default each CSV file is read
    whole by one task; a large export should therefore come as many files.
    ``multiline=False`` lets Spark split files into byte ranges when no
    field holds a line break.
    """
    rows = read_csv_text(spark, export_path, missing_tokens, multiline)
    columns = [c for c in rows.columns if c not in PLACE]
    numbered = "row_id" in columns and rows.where(F.expr("try_cast(row_id AS BIGINT) IS NULL")).isEmpty()
    if numbered:
        rows = rows.select(*columns).withColumn("row_id", F.col("row_id").cast("bigint"))
    else:
        # An export's own row_id that is no number stays as a text column.
        texts = [F.col(f"`{c}`").alias("row_id_text" if c == "row_id" else c) for c in columns]
        order = [ascending(c) for c in PLACE]
        rows = with_position(rows.select(*texts, *PLACE), order, "row_id").drop(*PLACE)
    rows.write.mode("overwrite").parquet(snapshot_path, compression=COMPRESSION)
    return spark.read.parquet(snapshot_path)


def extract_job(spark: SparkSession, export_path: str, snapshot_path: str, cache_path: str,
                replies: DataFrame, budget: int = RUN_BUDGET, multiline: bool = True) -> DataFrame:
    """Ingest the export, then fill the cache for its top cities; returns the whole cache."""
    holdings = ingest_holdings_export(spark, export_path, snapshot_path, multiline=multiline)
    return fill_location_cache(spark, holdings, cache_path, replies, budget)


def quarantine_holdings(spark: SparkSession, holdings: DataFrame, clean_path: str, faulty_path: str) -> DataFrame:
    """Store the clean lines as one table and the faulty ones, with their reasons, as another.

    Every line is in exactly one of them, unchanged.  Returns ``row_id`` and ``reasons`` of the faulty lines.
    """
    faulty_lines(holdings).write.mode("overwrite").parquet(faulty_path)
    faulty = spark.read.parquet(faulty_path)
    holdings.join(faulty.select("row_id"), "row_id", "left_anti").select(holdings.columns).write.mode("overwrite").parquet(clean_path)
    return faulty.select("row_id", "reasons")


def holdings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "quarantine")
    return quarantine_holdings(
        spark, read_holdings(spark, folder), os.path.join(base, "clean"), os.path.join(base, "faulty")
    )


def store_summaries(sector: DataFrame, country: DataFrame, folder: str) -> None:
    """Store both summaries as single Parquet files in key order, null key last."""
    for name, summary, key in ((SECTOR_SUMMARY, sector, "Sector"), (COUNTRY_SUMMARY, country, "Country")):
        summary.coalesce(1).sortWithinPartitions(ascending(key)).write.mode("overwrite").parquet(
            os.path.join(folder, name)
        )


def transform_job(spark: SparkSession, raw_path: str, cache_path: str, out_folder: str) -> DataFrame:
    """Enrich the raw snapshot with the cache, store it and both summaries.

    A missing input is an error.  The summaries are computed from the stored
    enriched table, so the enrichment join runs once.  Returns the stored
    enriched table.
    """
    raw = spark.read.parquet(raw_path)
    cache = spark.read.parquet(cache_path)
    enriched_path = os.path.join(out_folder, ENRICHED)
    enrich_holdings(raw, cache).write.mode("overwrite").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    store_summaries(allocation.sector_summary(enriched), allocation.country_summary(enriched), out_folder)
    return enriched


def transform_job_on_tables(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The transform job over a folder's holdings and locations tables."""
    out = out_folder or work_dir(spark, "transform")
    return transform_job(spark, table_path(folder, HOLDINGS), table_path(folder, LOCATIONS), out)


def export_summaries_csv(sector: DataFrame, country: DataFrame, folder: str) -> tuple[str, str]:
    """Write both summaries as headered CSV files, sorted by key with the null key last."""
    paths = []
    for name, summary, key in ((SECTOR_SUMMARY, sector, "Sector"), (COUNTRY_SUMMARY, country, "Country")):
        path = os.path.join(folder, f"{name}.csv")
        write_csv(summary.coalesce(1).sortWithinPartitions(ascending(key)), path)
        paths.append(path)
    return paths[0], paths[1]


def summary_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the summaries of a folder's tables; returns the sector file read back."""
    enriched = enrich_holdings(read_holdings(spark, folder), read_locations(spark, folder))
    sector_path, _ = export_summaries_csv(
        allocation.sector_summary(enriched), allocation.country_summary(enriched), work_dir(spark, "summaries")
    )
    return read_csv_with_schema(spark, sector_path, SECTOR_SUMMARY_SCHEMA)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched holdings as CSV and read them back with their schema."""
    enriched = enrich_holdings(read_holdings(spark, folder), read_locations(spark, folder))
    path = os.path.join(work_dir(spark, "csv-roundtrip"), "enriched.csv")
    write_csv(enriched, path)
    return read_csv_with_schema(spark, path, enriched.schema)


__all__ = [
    "ingest_holdings_export", "extract_job", "transform_job", "transform_job_on_tables",
    "store_summaries", "export_summaries_csv", "summary_csv_export", "csv_roundtrip",
    "COUNTRY_SUMMARY_SCHEMA",
]
