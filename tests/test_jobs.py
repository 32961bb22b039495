"""Jobs over files: row order at ingest, stored order, late stream files and filling the cache from a resolver."""

import os
import time

import pytest
from pyspark.sql import functions as F

from holdings_engine import streaming
from holdings_engine.functions.labels import with_labels
from holdings_engine.functions.numeric import number_from_text
from holdings_engine.operators import drilldown, geocoding
from holdings_engine.plans import geocode, jobs
from holdings_engine.sources.location_cache import load_location_cache

LOCATION = "City string, State string, Country string, full_location string, lat double, lon double"


def test_a_very_long_cell_of_digits_is_judged_quickly(spark):
    rows = spark.createDataFrame([("1" * 100_000 + "x",), ("12.",), (".5e3",)], "t string")
    began = time.time()
    assert [r[0] for r in rows.select(number_from_text(F.col("t"))).collect()] == [None, 12.0, 500.0]
    assert time.time() - began < 10


def test_labels_of_huge_values_equal_python(spark):
    values = [1e35, 2.0**115, 1.7976931348623157e308, -1.234567e300, 9.995e40, 2.0**63, 1e22]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    kinds = {"f": ("fixed2", F.col("v")), "e": ("scientific2", F.col("v")), "p": ("percent2", F.col("v") / 1e3)}
    for r in with_labels(rows, kinds).collect():
        assert (r.f, r.e, r.p) == (f"{r.v:.2f}", f"{r.v:.2e}", f"{r.v / 1e3:.2%}")


def write_exports(folder: str, header: str, files: list[list[str]]) -> str:
    os.makedirs(folder)
    for k, lines in enumerate(files):
        with open(f"{folder}/part-{k}.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([header, *lines]) + "\n")
    return folder


def test_ingest_numbers_rows_by_file_and_line(spark, scratch):
    # Made-up files of unequal size: Spark reads the largest first.
    files = [["a0", "a1"], [f"b{i:05d}" for i in range(5000)], ["c0"]]
    export = write_exports(f"{scratch}/export".removeprefix("file:"), "Symbol", files)
    rows = jobs.ingest_holdings_export(spark, export, f"{scratch}/raw").orderBy("row_id").collect()
    assert [r.Symbol for r in rows] == [s for f in files for s in f]
    assert [r.row_id for r in rows] == list(range(1, len(rows) + 1))


def test_ingest_accepts_a_row_id_that_is_text(spark, scratch):
    export = write_exports(f"{scratch}/export".removeprefix("file:"), "row_id,Symbol", [["x7,A", "8,B"]])
    rows = jobs.ingest_holdings_export(spark, export, f"{scratch}/raw").orderBy("row_id").collect()
    assert [(r.row_id, r.row_id_text, r.Symbol) for r in rows] == [(1, "x7", "A"), (2, "8", "B")]


def test_stored_summaries_are_in_key_order(spark, scratch):
    keys = [f"s{i:04d}" for i in range(2000)] + [None]
    table = spark.createDataFrame([(k, 1.0) for k in reversed(keys)], "Sector string, w double").repartition(9)
    countries = table.withColumnRenamed("Sector", "Country")
    jobs.store_summaries(table, countries, scratch)
    assert [r.Sector for r in spark.read.parquet(f"{scratch}/{jobs.SECTOR_SUMMARY}").collect()] == keys


def test_only_the_country_choice_is_optional(spark):
    rows = spark.createDataFrame([("NO", "Tech", "A"), ("NO", None, "B")], "Country string, Sector string, Symbol string")
    assert drilldown.facet_values(rows, "Symbol", Country=None, Sector="Tech").count() == 1
    assert drilldown.facet_values(rows, "Symbol", Country="NO", Sector=None).count() == 0


def test_a_table_with_other_columns_is_no_cache(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/other")
    with pytest.raises(ValueError, match="lacks"):
        load_location_cache(spark, f"{scratch}/other")


def test_cache_is_filled_from_a_live_resolver_within_its_budget(spark, scratch):
    # Made-up cities whose lookups partly fail; two share one key but for outer spaces.
    cities = [("Aa", 9), ("Down", 8), ("Bb", 7), ("Bb ", 6), ("Down ", 5), ("Cc", 4), ("Dd", 3)]
    holdings = spark.createDataFrame(
        [(c, None, "NO" if c.strip() == c else "NO ", str(m)) for c, m in cities],
        "City string, State string, Country string, Marketcap string",
    )
    log = f"{scratch}/calls".removeprefix("file:")
    os.makedirs(log)

    def resolver(key):
        with open(f"{log}/calls", "a", encoding="utf-8") as out:
            out.write(key + "\n")
        if key.startswith("Down"):
            raise ConnectionError(key)
        return 200, '{"results":[{"geometry":{"location":{"lat":1.5,"lng":2.5}}}],"status":"OK"}'

    path = f"{scratch}/cache"
    resolve = geocoding.live_resolver(resolver, 2)
    first = geocode.fill_cache_from_resolver(spark, holdings, path, resolve, budget=3)
    assert [r.City for r in first.orderBy("City").collect()] == ["Aa", "Bb", "Bb "]
    again = geocode.fill_cache_from_resolver(spark, holdings, path, resolve, budget=3)
    assert sorted(r.City for r in again.collect()) == ["Aa", "Bb", "Bb ", "Cc", "Dd"]

    def broken(key):
        raise KeyError(key)

    with pytest.raises(Exception, match="KeyError"):
        geocode.fill_cache_from_resolver(spark, holdings, path, geocoding.live_resolver(broken, 1), budget=3)


def test_streams_take_files_that_arrive_late(spark, scratch):
    source, sink, checkpoint = (f"{scratch}/{n}".removeprefix("file:") for n in ("in", "out", "state"))
    schema = spark.range(1).schema
    for k, age in ((1, 0), (2, 10), (3, 0)):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(source)
        newest = max((f for f in os.scandir(source) if f.name.endswith(".parquet")), key=lambda f: f.stat().st_ctime_ns)
        then = time.time() - age * 86_400
        os.utime(newest.path, (then, then))
        streaming.append_rows(streaming.file_stream(spark, source, schema), sink, checkpoint)
    assert sorted(r.id for r in spark.read.parquet(sink).collect()) == [1, 2, 3]
