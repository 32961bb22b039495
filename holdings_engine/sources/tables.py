"""Reading the stored tables of a holdings workload from one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

HOLDINGS = "holdings"
LOCATIONS = "locations"
GEOCODE_REPLIES = "geocode_replies"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing table is an error."""
    return spark.read.parquet(table_path(folder, name))


def read_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOLDINGS)


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOCATIONS)


def read_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GEOCODE_REPLIES)
