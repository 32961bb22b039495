"""The reference pipeline's own test inputs, with the values they should give."""

import os

import pytest
from holdings_engine.operators import allocation, cities, geocoding
from holdings_engine.operators.enrich import enrich_holdings
from holdings_engine.plans.geocode import fill_location_cache
from holdings_engine.plans.jobs import ingest_holdings_export
from holdings_engine.schemas import LOCATION_SCHEMA, REPLY_SCHEMA

BOSTON = ("Boston", "MA", "USA", "Boston, MA, USA", 42.36, -71.05)


def test_ingest_accepts_any_columns(spark, scratch):
    export = os.path.join(scratch, "stocks.csv")
    with _local_open(export) as out:
        out.write("Ticker,Marketcap\nAAA,10\nBBB,20\n")
    snapshot = os.path.join(scratch, "raw")
    rows = ingest_holdings_export(spark, export, snapshot)
    assert rows.count() == 2
    assert rows.columns == ["row_id", "Ticker", "Marketcap"]
    assert sorted(r.Ticker for r in rows.collect()) == ["AAA", "BBB"]
    assert spark.read.parquet(snapshot).count() == 2


def _local_open(path):
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(os.path.dirname(local), exist_ok=True)
    return open(local, "w")


def test_cache_hit_needs_no_lookup(spark, scratch):
    cache_path = os.path.join(scratch, "cache")
    spark.createDataFrame([BOSTON], LOCATION_SCHEMA).write.parquet(cache_path)
    holdings = spark.createDataFrame(
        [(1, "B1", "Boston", "MA", "USA", "1")], "row_id long, Symbol string, City string, State string, Country string, Marketcap string"
    )
    top = cities.top_cities(holdings)
    assert geocoding.cache_misses(top, spark.read.parquet(cache_path)).count() == 0
    replies = spark.createDataFrame([], REPLY_SCHEMA)
    cache = fill_location_cache(spark, holdings, cache_path, replies, budget=50)
    assert [tuple(r) for r in cache.collect()] == [BOSTON]


def test_enrichment_of_text_holding(spark):
    holding = spark.createDataFrame(
        [("AAA", "Tech", "Boston", "MA", "USA", "10", "1000000000", "5", "0.10", "100", "0.02")],
        "Symbol string, Sector string, City string, State string, Country string, Currentprice string, "
        "Marketcap string, Ebitda string, Revenuegrowth string, Fulltimeemployees string, Weight string",
    )
    cache = spark.createDataFrame([BOSTON], LOCATION_SCHEMA)
    row = enrich_holdings(holding, cache).collect()
    assert len(row) == 1
    assert row[0].MarketcapBillions == 1.0
    assert row[0].WeightPercent == pytest.approx(2.0)
    assert (row[0].lat, row[0].lon) == (42.36, -71.05)
    assert row[0].full_location == "Boston, MA, USA"


def test_sector_and_country_summaries(spark):
    enriched = spark.createDataFrame(
        [("AAA", "Tech", "USA", 0.02, 0.10, 1.0), ("BBB", "Tech", "USA", 0.03, 0.20, 2.0),
         ("CCC", "Health", "UK", 0.05, 0.00, 3.0)],
        "Symbol string, Sector string, Country string, Weight double, Revenuegrowth double, MarketcapBillions double",
    )
    sector = {r.Sector: r for r in allocation.sector_summary(enriched).collect()}
    assert sector["Health"][1:] == pytest.approx((0.05, 0.0, 3.0, 1))
    assert sector["Tech"][1:] == pytest.approx((0.05, 0.15, 1.5, 2))
    country = {r.Country: tuple(r)[1:] for r in allocation.country_summary(enriched).collect()}
    assert country == {"UK": pytest.approx((0.05, 1)), "USA": pytest.approx((0.05, 2))}
