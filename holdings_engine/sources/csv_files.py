"""Headered CSV exports: holdings files in, summaries and enriched tables out.

Quoted fields use doubled quotes and may span lines, so files are read with
``multiLine``; such a file cannot be split and is read by one task, which is
why ingest converts it to Parquet once.  The writer keeps outer spaces
(Spark trims them by default) and writes null as an empty field and empty
text as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Field texts that the export format treats as missing values, in every
# column: the empty string and the usual spellings of NA, NaN and null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# File, byte range and order within it of a row that was read.
PLACE = ("__file", "__block", "__line")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str, missing_tokens: tuple[str, ...] = MISSING_TOKENS,
                  multiline: bool = True) -> DataFrame:
    """Every column of a headered CSV as text, missing tokens as null; PLACE tells where each row came from."""
    options = {**CSV_OPTIONS, "multiLine": str(multiline).lower(), "inferSchema": "false"}
    raw = spark.read.options(**options).csv(path)
    tokens = list(missing_tokens)
    file, block, line = PLACE
    return raw.select(
        *[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns],
        F.col("_metadata.file_path").alias(file),
        F.col("_metadata.file_block_start").alias(block),
        F.monotonically_increasing_id().alias(line),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing an earlier one; no index column."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On reading, a bare empty field is reported as this text and then read as
# null, while a quoted empty field stays empty text.  It is a control
# character that the writer never leaves bare.
NULL_FIELD = "\u0000"


def read_csv_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV written by ``write_csv`` back with its stored schema.

    Null (a bare empty field) and empty text (``""``) stay apart.
    """
    return spark.read.options(**CSV_OPTIONS).option("nullValue", NULL_FIELD).schema(schema).csv(path)
