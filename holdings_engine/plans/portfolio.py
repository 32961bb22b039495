"""Allocation, city, drill-down and data-quality questions over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdings_engine import MEASURES
from holdings_engine.functions.numeric import coerce_measures
from holdings_engine.functions.text import location_key as key_text
from holdings_engine.functions.text import strip_white_space
from holdings_engine.operators import allocation, cities, companies, drilldown, enrich, places, quality
from holdings_engine.operators.enrich import derive_metrics
from holdings_engine.sources.tables import read_holdings, read_locations

# The sector used when a question is asked about one sector's cities.
DEFAULT_MAP_SECTOR = "Machinery"


def enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings with numeric measures, derived metrics and cached coordinates."""
    return enrich.enrich_holdings(read_holdings(spark, folder), read_locations(spark, folder))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    holdings = read_holdings(spark, folder)
    return coerce_measures(holdings.select("row_id", *MEASURES))


def derived_metrics(spark: SparkSession, folder: str) -> DataFrame:
    holdings = read_holdings(spark, folder).select("row_id", "Marketcap", "Weight")
    numbers = coerce_measures(holdings, ("Marketcap", "Weight"))
    return derive_metrics(numbers).select("row_id", "MarketcapBillions", "WeightPercent")


def enrich_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_rows(spark, folder)


def sector_summary(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.sector_summary(enriched_rows(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.country_summary(enriched_rows(spark, folder))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.headline_metrics(enriched_rows(spark, folder))


def headline_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.headline_metrics_approx(enriched_rows(spark, folder))


def sector_rank_weight(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.rank_sectors(sector_summary(spark, folder), "total_weight")


def sector_rank_marketcap(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.rank_sectors(sector_summary(spark, folder), "avg_marketcap_bil")


def sector_rank_companies_asc(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.rank_sectors(sector_summary(spark, folder), "num_companies", ascending_order=True)


def country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.rank_countries(country_summary(spark, folder))


def busiest_country(enriched: DataFrame) -> str | None:
    """The country with most enriched rows: the default drill-down choice."""
    return drilldown.busiest_value(enriched, "Country")


def sector_summary_in_country(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_rows(spark, folder)
    return allocation.sector_summary_in_country(enriched, busiest_country(enriched))


def place_directory(spark: SparkSession, folder: str) -> DataFrame:
    return places.place_directory(read_holdings(spark, folder), read_locations(spark, folder))


def metro_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """All holdings headquartered within 50 km of each city on the map."""
    centres = cities.city_exposure(enriched_rows(spark, folder))
    return places.metro_exposure(centres, read_holdings(spark, folder), read_locations(spark, folder))


def geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.geocode_coverage(enriched_rows(spark, folder))


def allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.allocation_reconciliation(enriched_rows(spark, folder))


def city_marketcap(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_marketcap(read_holdings(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return cities.top_cities(read_holdings(spark, folder))


def location_key(spark: SparkSession, folder: str) -> DataFrame:
    holdings = read_holdings(spark, folder)
    keyed = holdings.select("row_id", key_text(F.col("City"), F.col("State"), F.col("Country")).alias("full_location"))
    return keyed.withColumn("lookup_key", strip_white_space(F.col("full_location")))


def city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_rollup(enriched_rows(spark, folder))


def city_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_exposure(enriched_rows(spark, folder))


def city_exposure_sector(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_exposure(enriched_rows(spark, folder), sector=DEFAULT_MAP_SECTOR)


def city_exposure_all_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_exposure_all_sectors(enriched_rows(spark, folder))


def city_details(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_details(city_exposure(spark, folder))


def city_points(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_points(city_exposure(spark, folder))


def city_centre(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_centre(city_exposure(spark, folder))


def facet_countries(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.facet_values(enriched_rows(spark, folder), "Country")


def facet_sectors(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_rows(spark, folder)
    return drilldown.facet_values(enriched, "Sector", Country=busiest_country(enriched))


def default_drilldown(enriched: DataFrame) -> tuple[str | None, str | None]:
    """Default country and sector: the busiest country, then its busiest sector."""
    country = busiest_country(enriched)
    sector = drilldown.busiest_value(enriched, "Sector", Country=country)
    return country, sector


def facet_symbols(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_rows(spark, folder)
    country, sector = default_drilldown(enriched)
    return drilldown.facet_values(enriched, "Symbol", Country=country, Sector=sector)


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The card of the first symbol in the default country and sector."""
    enriched = enriched_rows(spark, folder)
    country, sector = default_drilldown(enriched)
    symbol = drilldown.first_value(enriched, "Symbol", Country=country, Sector=sector)
    return drilldown.company_profile(enriched, country, sector, symbol)


def company_profiles_all(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.company_profiles_all(enrich.coerce_and_derive(read_holdings(spark, folder)))


def number_labels(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.number_labels(read_holdings(spark, folder))


def text_labels(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.text_labels(read_holdings(spark, folder))


def numeric_coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_coercion_failures(read_holdings(spark, folder))


def duplicate_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_symbols(read_holdings(spark, folder))


def cache_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cache_duplicate_keys(read_locations(spark, folder))


def enrich_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enrich_fanout(read_holdings(spark, folder), read_locations(spark, folder))


def company_peers(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_peers(read_holdings(spark, folder))
