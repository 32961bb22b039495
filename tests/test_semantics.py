"""Edge cases of nulls, ties, budgets, fallbacks and CSV text."""

import os

import pytest

from holdings_engine.operators import allocation, cities, drilldown, geocoding
from holdings_engine.operators.enrich import attach_locations, enrich_holdings
from holdings_engine.schemas import LOCATION_SCHEMA, REPLY_SCHEMA
from holdings_engine.sources.csv_files import read_csv_with_schema, write_csv
from holdings_engine.sources.location_cache import load_location_cache

HOLDING_COLUMNS = ("row_id long, Symbol string, Longname string, Sector string, Industry string, City string, "
                   "State string, Country string, Currentprice string, Marketcap string, Ebitda string, "
                   "Revenuegrowth string, Fulltimeemployees string, Weight string, Longbusinesssummary string")


def holdings(spark, rows):
    full = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, HOLDING_COLUMNS)


def h(symbol, sector, city, state, country, cap, weight, growth="0.1", name=None, summary=None):
    return (symbol, name, sector, "Ind", city, state, country, "1", cap, "1", growth, "1", weight, summary)


def test_null_sector_with_no_measures_is_one_group(spark):
    rows = [h("A", None, "X", "S", "C", None, None, growth=None), h("B", None, "X", "S", "C", "n/a", "NaN", growth="NaN")]
    enriched = enrich_holdings(holdings(spark, rows), spark.createDataFrame([], LOCATION_SCHEMA))
    out = allocation.sector_summary(enriched).collect()
    assert [tuple(r) for r in out] == [(None, 0.0, None, None, 2)]


def test_company_counts_repeat_but_headline_is_distinct(spark):
    rows = [h("A", "S1", "X", "S", "C", "1", "0.1"), h("A", "S1", "X", "S", "C", "2", "0.1"),
            h(None, "S1", "X", "S", "C", "3", "0.1")]
    enriched = enrich_holdings(holdings(spark, rows), spark.createDataFrame([], LOCATION_SCHEMA))
    assert allocation.sector_summary(enriched).first().num_companies == 2
    assert allocation.headline_metrics(enriched).first().total_companies == 1
    card = drilldown.company_profile(enriched, None, "S1", "A").collect()
    assert len(card) == 1 and card[0].marketcap_label == "0.00"


def test_null_state_matches_null_state(spark):
    rows = [h("A", "S1", "Dublin", None, "Ireland", "1", "0.1")]
    cache = spark.createDataFrame([("Dublin", None, "Ireland", "Dublin, , Ireland", 53.3, -6.2)], LOCATION_SCHEMA)
    row = enrich_holdings(holdings(spark, rows), cache).first()
    assert (row.lat, row.lon, row.full_location) == (53.3, -6.2, "Dublin, , Ireland")
    top = cities.top_cities(holdings(spark, rows)).first()
    assert top.full_location == "Dublin, , Ireland"


def test_rankings_put_nulls_last_and_break_ties_by_key(spark):
    summary = spark.createDataFrame(
        [("B", 1.0, None, 2.0, 3), ("A", 1.0, None, None, 3), (None, 2.0, None, 5.0, 1), ("C", None, None, 1.0, 0)],
        "Sector string, total_weight double, avg_revenue_growth double, avg_marketcap_bil double, num_companies long",
    )
    desc = [r.Sector for r in allocation.rank_sectors(summary, "total_weight").orderBy("position").collect()]
    assert desc == [None, "A", "B", "C"]
    asc = [r.Sector for r in allocation.rank_sectors(summary, "avg_marketcap_bil", True).orderBy("position").collect()]
    assert asc == ["C", "B", None, "A"]
    with pytest.raises(ValueError):
        allocation.rank_sectors(summary, "Sector")


def test_city_without_caps_is_on_the_map_but_not_ranked(spark):
    rows = [h("A", "S1", "Nocap", "S", "C", None, "0.1"), h("B", "S1", "Capped", "S", "C", "5", "0.2")]
    cache = spark.createDataFrame([("Nocap", "S", "C", "Nocap, S, C", 1.0, 2.0)], LOCATION_SCHEMA)
    ranked = [r.City for r in cities.top_cities(holdings(spark, rows)).collect()]
    assert ranked == ["Capped"]
    enriched = enrich_holdings(holdings(spark, rows), cache)
    exposure = cities.city_exposure(enriched).collect()
    assert [(r.City, r.total_marketcap, r.num_companies) for r in exposure] == [("Nocap", 0.0, 1)]


def replies_of(spark, rows):
    return spark.createDataFrame(rows, REPLY_SCHEMA)


GOOD = '{"results":[{"geometry":{"location":{"lat":1.5,"lng":2.5}}}]}'


def five_places(spark):
    # Made-up places ranked by cap: a cached one, then an HTTP error, an empty
    # reply and two good replies.
    rows = [h(s, "S", city, "ST", "C", cap, "0.1") for s, city, cap in
            [("A", "Hit", "50"), ("B", "Err", "40"), ("C", "Empty", "30"), ("D", "Good1", "20"), ("E", "Good2", "10")]]
    cache = spark.createDataFrame([("Hit", "ST", "C", "Hit, ST, C", 0.0, 0.0)], LOCATION_SCHEMA)
    replies = replies_of(spark, [("Err, ST, C", 500, None), ("Empty, ST, C", 200, '{"results":[]}'),
                                 ("Good1, ST, C", 200, GOOD), ("Good2, ST, C", 200, GOOD)])
    return holdings(spark, rows), cache, replies


def test_budget_walk_charges_only_answers(spark):
    hold, cache, replies = five_places(spark)
    marked = geocoding.budget_lookups(cities.top_cities(hold), cache, replies, budget=2).orderBy("position").collect()
    assert [(r.lookup_key, r.outcome, r.attempted, r.charged, r.added) for r in marked] == [
        ("Err, ST, C", "failure", True, False, False),
        ("Empty, ST, C", "empty", True, True, False),
        ("Good1, ST, C", "ok", True, True, True),
        ("Good2, ST, C", "ok", False, False, False),
    ]
    filled = geocoding.fill_cache(cities.top_cities(hold), cache, replies, budget=2).collect()
    assert sorted(r.full_location for r in filled) == ["Good1, ST, C", "Hit, ST, C"]


def test_waves_attempt_what_the_walk_attempts(spark, scratch):
    hold, cache, replies = five_places(spark)
    misses = geocoding.cache_misses(cities.top_cities(hold), cache)
    sent = []

    def resolve(keys):
        sent.extend(r.full_location for r in keys.collect())
        return geocoding.recorded_resolver(replies)(keys)

    waves = geocoding.budget_waves(spark, misses, resolve, 2, scratch).orderBy("position").collect()
    walk = geocoding.budget_lookups(cities.top_cities(hold), cache, replies, 2).orderBy("position").collect()
    assert [(r.attempted, r.charged, r.added) for r in waves] == [(r.attempted, r.charged, r.added) for r in walk]
    assert sorted(sent) == sorted(["Err, ST, C", "Empty, ST, C", "Good1, ST, C"])
    assert waves[-1].outcome is None


def test_zero_budget_without_cache(spark, scratch):
    hold, _, replies = five_places(spark)
    path = os.path.join(scratch, "missing-cache")
    empty = load_location_cache(spark, path)
    assert empty.count() == 0 and empty.columns == [f.name for f in LOCATION_SCHEMA.fields]
    marked = geocoding.budget_lookups(cities.top_cities(hold), empty, replies, budget=0).collect()
    assert not any(r.attempted for r in marked)


def test_fallbacks_rebuild_missing_metrics_in_billions(spark):
    rows = [h("A", "S1", "X", "S", "C", "2000000000", "0.1"), h("B", "S1", "X", "S", "C", "4000000000", "0.3")]
    enriched = enrich_holdings(holdings(spark, rows), spark.createDataFrame([], LOCATION_SCHEMA))
    stored = allocation.sector_summary(enriched).drop("num_companies")
    rebuilt = allocation.sector_summary_fallback(stored, enriched).first()
    assert (rebuilt.avg_marketcap_bil, rebuilt.num_companies) == (3.0, 2)
    complete = allocation.sector_summary(enriched)
    assert allocation.sector_summary_fallback(complete, enriched) is complete
    country = allocation.country_summary_fallback(allocation.country_summary(enriched).drop("total_weight"), enriched)
    assert country.first().total_weight == pytest.approx(0.4)


def test_repeated_cache_rows_multiply_holdings(spark):
    rows = [h("A", "S1", "X", "S", "C", "1", "0.1")]
    cache = spark.createDataFrame([("X", "S", "C", "X, S, C", 1.0, 1.0)] * 2, LOCATION_SCHEMA)
    assert enrich_holdings(holdings(spark, rows), cache).count() == 2


def test_unknown_symbol_and_missing_texts(spark):
    rows = [h("A", "S1", "X", None, "C", "2500000000", "0.125", growth="0.02675", name=None, summary=None)]
    enriched = enrich_holdings(holdings(spark, rows), spark.createDataFrame([], LOCATION_SCHEMA))
    assert drilldown.company_profile(enriched, None, "S1", "ZZZ").count() == 0
    card = drilldown.company_profile(enriched, "C", "S1", "A").first()
    assert card.name_label == "A (A)"
    assert card.summary == "No summary available."
    assert card.hq_label == "Headquarters: X, , C"
    assert (card.weight_label, card.marketcap_label, card.growth_label) == ("0.12", "2.50", "2.67%")
    lean = enriched.drop("Longname", "Longbusinesssummary", "Revenuegrowth", "MarketcapBillions", "State")
    lean_card = drilldown.company_profile(lean, "C", "S1", "A").first()
    assert (lean_card.marketcap_label, lean_card.growth_label) == ("2.50e+09", None)


def test_blank_and_all_null_keys(spark):
    rows = [h("A", "S", "  ", None, None, "30", "0.1"), h("B", "S", None, None, None, "20", "0.1")]
    top = cities.top_cities(holdings(spark, rows))
    misses = geocoding.cache_misses(top, spark.createDataFrame([], LOCATION_SCHEMA)).collect()
    assert [r.lookup_key for r in misses] == [", ,", ", ,"]
    given = spark.createDataFrame(
        [(1, None, None, None, " \u00a0\t"), (2, None, None, None, ", , ")],
        "position long, City string, State string, Country string, full_location string",
    )
    cached = spark.createDataFrame([(None, None, None, ", , ", None, None)], LOCATION_SCHEMA)
    assert [r.lookup_key for r in geocoding.cache_misses(given, cached).collect()] == [", ,"]


def test_clashing_columns_get_suffixes(spark):
    hold = spark.createDataFrame([("X", "S", "C", 9.0)], "City string, State string, Country string, lat double")
    cache = spark.createDataFrame([("X", "S", "C", "X, S, C", 1.0, 2.0)], LOCATION_SCHEMA)
    out = attach_locations(hold, cache)
    assert out.columns == ["City", "State", "Country", "lat_x", "full_location", "lat_y", "lon"]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up awkward texts: commas, doubled quotes, line breaks, outer spaces.
    rows = [(1, ' a, "quoted"\nsecond line ', "", None, float("inf")), (2, "Zoë\r\nx", " ", "NA", -0.0)]
    df = spark.createDataFrame(rows, "id long, t string, e string, n string, x double")
    path = os.path.join(scratch, "awkward.csv")
    write_csv(df, path)
    back = sorted(read_csv_with_schema(spark, path, df.schema).collect())
    assert back == sorted(df.collect())


def test_resolver_failures_are_free(spark):
    keys = spark.createDataFrame([("ok",), ("boom",)], "full_location string")

    def resolver(key):
        if key == "boom":
            raise ConnectionError("made-up outage")
        return 200, '{"results":[{"geometry":{"location":{"lat":1,"lng":2}}}]}'

    out = {r.full_location: (r.http_status, r.body) for r in geocoding.resolve_keys(keys, resolver, 2).collect()}
    assert out["boom"] == (None, None)
    assert out["ok"][0] == 200


def test_approximate_headline_is_exact_on_small_inputs_and_close_on_large(spark):
    schema = "Symbol string, Sector string, Country string, Weight double"
    for rows in ([], [(None, None, None, None)], [("A", "x", None, 1.0), ("A", None, None, 2.0), ("B", "y", "N", None)]):
        df = spark.createDataFrame(rows, schema)
        assert allocation.headline_metrics_approx(df).first() == allocation.headline_metrics(df).first()
    many = spark.range(200_000).selectExpr(
        "concat('S', id % 150000) AS Symbol", "concat('X', id % 37) AS Sector", "CAST(NULL AS STRING) AS Country",
        "CAST(id % 7 AS DOUBLE) AS Weight",
    )
    approx, exact = allocation.headline_metrics_approx(many).first(), allocation.headline_metrics(many).first()
    assert abs(approx.total_companies - exact.total_companies) <= 0.05 * exact.total_companies
    assert (approx.total_sectors, approx.total_countries, approx.total_weight) == (37, 0, exact.total_weight)
