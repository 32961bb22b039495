"""Allocation by sector and country: summaries, headline figures and rankings.

Every aggregate is a plain Spark aggregate, so it runs as a partial
aggregation before the shuffle and a final one after it; a hot sector or
country therefore costs one partial row per task, not a skewed partition.
Sums of weight use ``sum0`` (0 for an empty group), means skip nulls, and
company counts count non-null symbols with repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_engine.functions.numeric import sum0
from holdings_engine.operators.ordering import ascending, descending, with_position

SECTOR_METRICS = ("total_weight", "avg_marketcap_bil", "num_companies")
SECTOR_RANK_METRICS = ("total_weight", "avg_marketcap_bil", "num_companies")


def sector_summary(enriched: DataFrame) -> DataFrame:
    """Per sector (null is a group): total weight, mean growth, mean billions, companies."""
    return enriched.groupBy("Sector").agg(
        sum0("Weight").alias("total_weight"),
        F.avg("Revenuegrowth").alias("avg_revenue_growth"),
        F.avg("MarketcapBillions").alias("avg_marketcap_bil"),
        F.count("Symbol").alias("num_companies"),
    )


def country_summary(enriched: DataFrame) -> DataFrame:
    """Per country (null is a group): total weight and companies."""
    return enriched.groupBy("Country").agg(
        sum0("Weight").alias("total_weight"),
        F.count("Symbol").alias("num_companies"),
    )


def headline_metrics(enriched: DataFrame) -> DataFrame:
    """One row: distinct symbols, sectors and countries (nulls not counted) and total weight."""
    return enriched.agg(
        F.count_distinct("Symbol").alias("total_companies"),
        F.count_distinct("Sector").alias("total_sectors"),
        F.count_distinct("Country").alias("total_countries"),
        sum0("Weight").alias("total_weight"),
    )


def headline_metrics_approx(enriched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As ``headline_metrics`` with HyperLogLog sketch estimates of the distinct counts.

    One pass with fixed-size, mergeable sketches (2^``lg_config_k`` buckets)
    instead of an exact distinct count, which has to shuffle every distinct
    value.  With the default of 14 the relative standard error is about
    0.8%, so an estimate lies within 5% of the exact count far beyond three
    standard errors; the weight stays exact.  The sketch aggregate keeps a
    fixed-size object buffer per task, so it also avoids the per-row cost of
    the older ``approx_count_distinct``, which runs without generated code.
    """
    def estimate(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)), F.lit(0).cast("bigint"))

    return enriched.agg(
        estimate("Symbol").alias("total_companies"),
        estimate("Sector").alias("total_sectors"),
        estimate("Country").alias("total_countries"),
        sum0("Weight").alias("total_weight"),
    )


def sector_summary_in_country(enriched: DataFrame, country: str | None) -> DataFrame:
    """Sector summary of one country's holdings (all when ``country`` is None); not renormalised."""
    rows = enriched if country is None else enriched.where(F.col("Country") == F.lit(country))
    return sector_summary(rows)


def sector_summary_fallback(stored: DataFrame, enriched: DataFrame) -> DataFrame:
    """Use a stored sector summary, or rebuild it when it lacks a metric.

    The rebuilt summary has total weight, mean market cap in billions and
    the company count for every sector of the enriched rows.
    """
    if all(m in stored.columns for m in SECTOR_METRICS):
        return stored
    return enriched.groupBy("Sector").agg(
        sum0("Weight").alias("total_weight"),
        F.avg("MarketcapBillions").alias("avg_marketcap_bil"),
        F.count("Symbol").alias("num_companies"),
    )


def country_summary_fallback(stored: DataFrame, enriched: DataFrame) -> DataFrame:
    """Use a stored country summary, or rebuild its total weight when absent."""
    if "total_weight" in stored.columns:
        return stored
    return enriched.groupBy("Country").agg(sum0("Weight").alias("total_weight"))


def rank_sectors(summary: DataFrame, metric: str = "total_weight", ascending_order: bool = False) -> DataFrame:
    """Sectors ordered by ``metric`` (nulls last either way), ties by sector name."""
    if metric not in SECTOR_RANK_METRICS:
        raise ValueError(f"unknown sector metric {metric!r}; choose one of {SECTOR_RANK_METRICS}")
    first = ascending(metric) if ascending_order else descending(metric)
    # One row per sector: a few dozen at most, numbered in one task.
    return with_position(summary, [first, ascending("Sector")], small=True)


def rank_countries(summary: DataFrame) -> DataFrame:
    """Countries by total weight, largest first, ties by country name."""
    # One row per country: a few hundred at most, numbered in one task.
    return with_position(summary, [descending("total_weight"), ascending("Country")], small=True)


def geocode_coverage(enriched: DataFrame) -> DataFrame:
    """Per country: enriched rows and weight, and how much of each has coordinates."""
    geocoded = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return enriched.groupBy("Country").agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count_if(geocoded).alias("geocoded_rows"),
        sum0("Weight").alias("total_weight"),
        sum0(F.when(geocoded, F.col("Weight"))).alias("geocoded_weight"),
    )


def _weights_agree(a, b, tolerance: float):
    both_finite = ~F.isnan(a) & ~F.isnan(b) & (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both_finite, close).otherwise(a == b)


def allocation_reconciliation(enriched: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Check that the sector and country summaries add up to the headline.

    Grouping sets give the sector, country and overall sums in one pass, and
    their few rows are then added up.
    """
    sums = enriched.groupingSets([["Sector"], ["Country"], []], "Sector", "Country").agg(
        F.grouping_id().alias("level"), sum0("Weight").alias("w"), F.count("Symbol").alias("n")
    )

    def weight(level: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("level") == level, F.col("w"))), F.lit(0.0))

    def companies(level: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("level") == level, F.col("n"))), F.lit(0)).cast("bigint")

    by_sector, by_country, overall = 1, 2, 3
    totals = sums.agg(
        weight(overall).alias("headline_weight"),
        weight(by_sector).alias("sector_weight"),
        weight(by_country).alias("country_weight"),
        companies(by_sector).alias("sector_companies"),
        companies(by_country).alias("country_companies"),
    )
    h, s, c = F.col("headline_weight"), F.col("sector_weight"), F.col("country_weight")
    return totals.withColumns(
        {
            "weights_agree": _weights_agree(h, s, tolerance) & _weights_agree(h, c, tolerance)
            & _weights_agree(s, c, tolerance),
            "companies_agree": F.col("sector_companies") == F.col("country_companies"),
        }
    )
