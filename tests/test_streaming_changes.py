"""Streams that write only what changed: city totals, the top cities and the shared geocode cache."""

import random
import threading

import pytest

from holdings_engine import streaming
from holdings_engine.operators import cities
from holdings_engine.plans import geocode
from holdings_engine.schemas import LOCATION_SCHEMA
from holdings_engine.sources import location_cache, versions
from holdings_engine.streaming import city_totals

HOLDINGS = "City string, State string, Country string, Marketcap string"


def test_top_cities_stay_right_when_totals_fall(spark, scratch, monkeypatch):
    monkeypatch.setattr(city_totals, "SPARE", 2)
    monkeypatch.setattr(city_totals, "MERGED_AFTER", 3)
    rng, source, seen = random.Random(6), f"{scratch}/in", []
    result, checkpoint = f"{scratch}/out", f"{scratch}/state"
    for batch in range(6):
        # Made-up holdings; negative caps make totals fall, and every batch but the first touches few cities.
        names = [f"c{i}" for i in range(30)] if not batch else rng.sample([f"c{i}" for i in range(30)], 3)
        rows = [(None if n == "c7" else n, None, "NO", str(rng.choice([1, 5, 90]) * (-1) ** (batch + i % 2))) for i, n in enumerate(names)]
        seen += rows
        spark.createDataFrame(rows, HOLDINGS).coalesce(1).write.mode("append").parquet(source)
        stream = streaming.file_stream(spark, source, spark.createDataFrame([], HOLDINGS).schema)
        city_totals.maintain_cities(stream, result, checkpoint, n=4)  # starts anew each time, as after a stop
        whole = spark.createDataFrame(seen, HOLDINGS)
        assert sorted(map(str, city_totals.city_totals(spark, result).collect())) == sorted(map(str, cities.city_marketcap(whole).collect()))
        assert city_totals.current_top_cities(spark, result, 4).orderBy("position").collect() == cities.top_cities(whole, 4).collect()
        if batch and batch < 2:
            newest = versions.newest(spark, result)[1][city_totals.CHANGES][-1]
            assert versions.load(spark, result, [newest]).count() == 3


def test_reserve_is_ranked_anew_only_when_it_must_be(spark):
    table = lambda totals: spark.createDataFrame([(k, None, None, float(v)) for k, v in totals.items()], "City string, State string, Country string, total_marketcap double")
    totals = {f"c{i:02d}": 100 - i for i in range(20)}
    reserve, outside, anew = city_totals.reserve_after(table(totals), None, None, table(totals), 2)
    assert (reserve.count(), outside, anew) == (10, 90.0, True)
    for change, expected in (({"c00": 95.5}, False), ({"c15": 500}, False), ({f"c{i:02d}": 1 for i in range(10)}, True)):
        totals |= change
        reserve, outside, anew = city_totals.reserve_after(table(change), reserve, outside, table(totals), 2)
        assert anew == expected
        best = sorted(totals, key=lambda k: (-totals[k], k))[:2]
        assert [r.City for r in reserve.orderBy(*cities.city_order()).limit(2).collect()] == best


REPLY = '{"results":[{"geometry":{"location":{"lat":%d,"lng":2.5}}}],"status":"OK"}'


@pytest.mark.parametrize("order", ["stream first", "fill first", "together"])
def test_stream_and_batch_fill_share_a_cache(spark, scratch, order):
    # Made-up places: two spellings share one key, one key is cached already, one lookup fails, one is not held.
    places = [("Aa", "NO"), ("Aa", "NO "), ("Old", "NO"), ("Down", "NO"), ("Zz", None)]
    holdings = spark.createDataFrame([(c, None, n, str(9 - i)) for i, (c, n) in enumerate(places * 2)], HOLDINGS)
    replies = spark.createDataFrame(
        [("Aa, , NO", 200, REPLY % 1), ("Old, , NO", 200, REPLY % 2), ("Down, , NO", 500, None), ("Zz, ,", 200, REPLY % 3), ("Far, , SE", 200, REPLY % 4)],
        "full_location string, http_status int, body string",
    )
    old = spark.createDataFrame([("Old", "x", "NO", "Old, , NO", 5.0, 5.0)], LOCATION_SCHEMA)
    cache, source = f"{scratch}/cache", f"{scratch}/in"
    location_cache.create_shared_cache(spark, old, cache)

    def fill():
        geocode.fill_cache_from_resolver(spark, holdings, cache, geocode.geocoding.recorded_resolver(replies), budget=1)

    def stream():
        for part in (replies.limit(2), replies):  # the second run gets repeated answers, as after a restart
            part.coalesce(1).write.mode("append").parquet(source)
            arriving = streaming.file_stream(spark, source, replies.schema)
            streaming.fill_shared_cache(arriving, cache, f"{scratch}/state", holdings)

    if order == "together":
        both = [threading.Thread(target=fill), threading.Thread(target=stream)]
        for t in both:
            t.start()
        for t in both:
            t.join()
    else:
        for step in (stream, fill) if order == "stream first" else (fill, stream):
            step()
    found = sorted((r.City, r.Country or "", r.full_location, r.lat) for r in location_cache.load_location_cache(spark, cache).collect())
    assert found == [("Aa", "NO", "Aa, , NO", 1.0), ("Aa", "NO ", "Aa, , NO", 1.0), ("Old", "NO", "Old, , NO", 5.0), ("Zz", "", "Zz, ,", 3.0)]


def test_keys_name_their_place(spark):
    keys = spark.createDataFrame([("Bo, ST, NO",), ("Bo, , NO",), (", ST, NO",), ("Bo",), ("a, b, c, d",)], "full_location string")
    assert [tuple(r) for r in keys.select(*streaming.place_of_key()).collect()] == [
        ("Bo", "ST", "NO"), ("Bo", None, "NO"), (None, "ST", "NO"), ("Bo", None, None), ("a, b, c, d", None, None),
    ]
