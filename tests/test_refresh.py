"""Tables that are published together, and the cache that several writers share."""

import threading

import pytest
from pyspark.sql import functions as F

from holdings_engine.operators import allocation
from holdings_engine.operators.enrich import enrich_holdings
from holdings_engine.plans import jobs, refresh
from holdings_engine.schemas import LOCATION_SCHEMA
from holdings_engine.sources import location_cache, versions
from holdings_engine.sources.tables import read_holdings, read_locations
from tests.oracle import differences, tables_dir


def same(left, right) -> bool:
    return differences(left.select(right.columns).collect(), right.collect()) == []


def test_versions_are_published_once_and_in_order(spark, scratch):
    first = versions.store(spark.range(3), scratch, "t")
    assert versions.newest(spark, scratch) == (0, {})
    assert versions.publish(spark, scratch, {"t": [first]}, after=0)
    assert not versions.publish(spark, scratch, {"t": []}, after=0)
    before = versions.snapshot(spark, scratch)["t"]
    second = versions.store(spark.range(3, 5), scratch, "t")
    assert versions.update(spark, scratch, lambda t: {"t": [*t["t"], second]}) == 2
    assert versions.update(spark, scratch, lambda t: None) == 2
    assert (before.count(), versions.snapshot(spark, scratch)["t"].count()) == (3, 5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_a_full_run(spark, scratch, scale, monkeypatch):
    folder = tables_dir(scale)
    holdings, after = read_holdings(spark, folder), read_locations(spark, folder)
    # The earlier cache lacks some places, and has one coordinate pair that was corrected later.
    before = after.where("hash(City) % 5 <> 0").withColumn("lat", F.expr("if(hash(City) % 7 = 1, lat + 1, lat)"))
    refresh.publish_portfolio(spark, holdings, before, scratch)
    first = versions.newest(spark, scratch)[1]

    def broken(*_):
        raise OSError("made-up stop before the version is published")

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "_with_results", broken)
        with pytest.raises(OSError):
            refresh.refresh_portfolio(spark, after, scratch)
    assert same(versions.snapshot(spark, scratch)["enriched"], enrich_holdings(holdings, before))

    assert refresh.refresh_portfolio(spark, after, scratch) == 2
    expected, found = enrich_holdings(holdings, after), versions.snapshot(spark, scratch)
    assert same(found["enriched"], expected)
    assert same(found[jobs.SECTOR_SUMMARY], allocation.sector_summary(expected))
    assert same(found[jobs.COUNTRY_SUMMARY], allocation.country_summary(expected))
    assert refresh.refresh_portfolio(spark, after, scratch) == 2
    kept = set(first["enriched"]) & set(versions.newest(spark, scratch)[1]["enriched"])
    assert kept, "buckets without changed places are not written again"


def test_added_places_leave_located_holdings_as_stored(spark, scratch):
    folder = tables_dir("sf0.01")
    holdings, after = read_holdings(spark, folder), read_locations(spark, folder)
    refresh.publish_portfolio(spark, holdings, after.where("hash(City) % 5 <> 0"), scratch)
    first = versions.newest(spark, scratch)[1]["enriched"]
    located = {p for p in first if refresh.BUCKETS <= refresh.bucket_of(p) < 2 * refresh.BUCKETS}
    refresh.refresh_portfolio(spark, after, scratch)
    assert located and located <= set(versions.newest(spark, scratch)[1]["enriched"])
    assert same(versions.snapshot(spark, scratch)["enriched"], enrich_holdings(holdings, after))


def test_exports_are_stored_compactly(spark, scratch):
    part = versions.store(spark.range(3), scratch, "t")
    assert all(".zstd." in f for f in versions.load(spark, scratch, [part]).inputFiles())


def test_refresh_without_holdings(spark, scratch):
    folder = tables_dir("sf0.001")
    holdings, locations = read_holdings(spark, folder).where("false"), read_locations(spark, folder)
    refresh.publish_portfolio(spark, holdings, locations.where("false"), scratch)
    refresh.refresh_portfolio(spark, locations, scratch)
    assert versions.snapshot(spark, scratch)["enriched"].count() == 0


def test_writers_of_a_shared_cache_add_every_place_once(spark, scratch):
    rows = lambda names: spark.createDataFrame([(n, None, "NO", f"{n}, , NO", 1.0, 2.0) for n in names], LOCATION_SCHEMA)
    location_cache.create_shared_cache(spark, rows(["old", "old"]), scratch)
    with pytest.raises(FileExistsError):
        location_cache.create_shared_cache(spark, rows([]), scratch)
    # Made-up places that overlap between writers running at once.
    writers = [threading.Thread(target=location_cache.append_to_cache, args=(spark, rows(f"c{i}" for i in range(k, k + 6)), scratch)) for k in range(4)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    location_cache.append_to_cache(spark, rows(["c0"]), scratch)
    found = sorted(r.City for r in location_cache.load_location_cache(spark, scratch).collect())
    assert found == [f"c{i}" for i in range(9)] + ["old", "old"]
