"""Schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

LOCATION_SCHEMA = StructType(
    [
        StructField("City", StringType()),
        StructField("State", StringType()),
        StructField("Country", StringType()),
        StructField("full_location", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

REPLY_SCHEMA = StructType(
    [
        StructField("full_location", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

SECTOR_SUMMARY_SCHEMA = StructType(
    [
        StructField("Sector", StringType()),
        StructField("total_weight", DoubleType()),
        StructField("avg_revenue_growth", DoubleType()),
        StructField("avg_marketcap_bil", DoubleType()),
        StructField("num_companies", LongType()),
    ]
)

COUNTRY_SUMMARY_SCHEMA = StructType(
    [
        StructField("Country", StringType()),
        StructField("total_weight", DoubleType()),
        StructField("num_companies", LongType()),
    ]
)
