"""Refreshing the dashboard's panels from the stored job outputs.

Each panel is one small table: the headline, the three sector rankings,
the country ranking, the drill-down pick lists and the map data.  They are
computed from the stored enriched table and summaries (rebuilding a summary
metric that the stored file lacks) and written side by side, so a page can
read each panel without touching the holdings again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine.functions.text import location_key
from holdings_engine.operators import allocation, cities, drilldown
from holdings_engine.plans.jobs import COUNTRY_SUMMARY, ENRICHED, SECTOR_SUMMARY, transform_job_on_tables
from holdings_engine.plans.portfolio import default_drilldown
from holdings_engine.session import checkpoint_dir, work_dir


def dashboard_panels(enriched: DataFrame, sector: DataFrame, country: DataFrame, exposure: DataFrame) -> dict[str, DataFrame]:
    """Every panel, with the busiest country and sector and its first symbol as the choices."""
    sector = allocation.sector_summary_fallback(sector, enriched)
    country = allocation.country_summary_fallback(country, enriched)
    country_choice = drilldown.busiest_value(enriched, "Country")
    sector_choice = drilldown.busiest_value(enriched, "Sector", Country=country_choice)
    symbol_choice = drilldown.first_value(enriched, "Symbol", Country=country_choice, Sector=sector_choice)
    return {
        "headline": allocation.headline_metrics(enriched),
        "sector_rank_weight": allocation.rank_sectors(sector, "total_weight"),
        "sector_rank_marketcap": allocation.rank_sectors(sector, "avg_marketcap_bil"),
        "sector_rank_companies": allocation.rank_sectors(sector, "num_companies", ascending_order=True),
        "country_ranking": allocation.rank_countries(country),
        "facet_countries": drilldown.facet_values(enriched, "Country"),
        "facet_sectors": drilldown.facet_values(enriched, "Sector"),
        "facet_symbols": drilldown.facet_values(enriched, "Symbol", Country=country_choice, Sector=sector_choice),
        "company_profile": drilldown.company_profile(enriched, country_choice, sector_choice, symbol_choice),
        "city_exposure": exposure,
        "city_exposure_sectors": cities.city_exposure_all_sectors(enriched),
        "city_details": cities.city_details(exposure),
        "city_points": cities.city_points(exposure),
        "city_centre": cities.city_centre(exposure),
    }


def refresh_dashboard(spark: SparkSession, stored_folder: str, out_folder: str) -> DataFrame:
    """Recompute and store every panel; returns one row per panel with its row count."""
    enriched = spark.read.parquet(os.path.join(stored_folder, ENRICHED))
    sector = spark.read.parquet(os.path.join(stored_folder, SECTOR_SUMMARY))
    country = spark.read.parquet(os.path.join(stored_folder, COUNTRY_SUMMARY))
    # The map panels all read one stored exposure of at most the top-k size.
    checkpoint_dir(spark)
    exposure = cities.city_exposure(enriched).checkpoint()
    counts = []
    for name, panel in dashboard_panels(enriched, sector, country, exposure).items():
        path = os.path.join(out_folder, name)
        panel.coalesce(1).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("panel"), "rows", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, counts)


@dataclass(frozen=True)
class Selection:
    """What a user picked: a country (None for all), a sector and company of it, and the map's sector (None for all)."""

    country: str | None
    sector: str | None
    symbol: str | None
    map_sector: str | None


def default_selection(enriched: DataFrame) -> Selection:
    """The busiest country, its busiest sector and the first symbol there; the map shows that sector."""
    country, sector = default_drilldown(enriched)
    symbol = drilldown.first_value(enriched, "Symbol", Country=country, Sector=sector)
    return Selection(country, sector, symbol, sector)


PANEL_SCHEMA = (
    "panel string, position bigint, label string, lat double, lon double, "
    "total_marketcap double, total_weight double, num_companies bigint"
)
# What a company's card shows, from top to bottom.
CARD_LINES = ("name_label", "sector_label", "hq_label", "weight_label", "marketcap_label", "growth_label", "summary")


def selection_panels(enriched: DataFrame, chosen: Selection, exposure: DataFrame) -> dict[str, DataFrame]:
    """Every panel that depends on the selection, one row per item; ``exposure`` holds the map's cities."""
    place = {"Country": chosen.country}
    card = drilldown.company_profile(enriched, chosen.country, chosen.sector, chosen.symbol)
    located = exposure.withColumn("label", location_key(F.col("City"), F.col("State"), F.col("Country")))
    return {
        "countries": drilldown.facet_values(enriched, "Country").withColumnRenamed("Country", "label"),
        "sectors": drilldown.facet_values(enriched, "Sector", **place).withColumnRenamed("Sector", "label"),
        "symbols": drilldown.facet_values(enriched, "Symbol", **place, Sector=chosen.sector).withColumnRenamed("Symbol", "label"),
        "card": card.select(F.posexplode(F.array(*CARD_LINES)).alias("line", "label")).select((F.col("line") + 1).alias("position"), "label"),
        "map": located,
        "cities": located.drop("lat", "lon"),
        "centre": exposure.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).where("lat IS NOT NULL").withColumn("position", F.lit(1)),
    }


def store_selection(spark: SparkSession, enriched: DataFrame, chosen: Selection, out_folder: str) -> DataFrame:
    """Build and store the panels of a selection, each in a folder of its own; returns them as read back.

    The pick list of symbols grows with the holdings, so it is written by as many tasks as numbered it.
    """
    checkpoint_dir(spark)
    exposure = cities.city_exposure(enriched, chosen.map_sector).checkpoint()
    columns = spark.createDataFrame([], PANEL_SCHEMA)
    panels = [columns.unionByName(p.withColumn("panel", F.lit(name)).select("panel", *[c for c in columns.columns if c in p.columns]), allowMissingColumns=True)
              for name, p in selection_panels(enriched, chosen, exposure).items()]
    reduce(DataFrame.unionByName, panels).write.partitionBy("panel").parquet(out_folder)
    return spark.read.schema(PANEL_SCHEMA).parquet(out_folder).select(columns.columns)


def dashboard_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The panels of the default selection, from the enriched table that the transform job stored."""
    enriched = transform_job_on_tables(spark, folder)
    return store_selection(spark, enriched, default_selection(enriched), os.path.join(work_dir(spark, "selection"), "panels"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform job over a folder's tables, then refresh the panels from its outputs."""
    stored = work_dir(spark, "transform")
    transform_job_on_tables(spark, folder, stored)
    return refresh_dashboard(spark, stored, work_dir(spark, "dashboard"))
