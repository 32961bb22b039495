"""Places, metropolitan areas and faulty lines against plain Python over the same tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdings_engine import KEYS, MEASURES
from holdings_engine.operators.places import metro_exposure
from holdings_engine.plans import jobs, portfolio
from holdings_engine.sources.csv_files import MISSING_TOKENS
from holdings_engine.sources.tables import read_holdings, read_locations
from tests.oracle import tables_dir


def usable(value):
    return value is not None and not math.isnan(value)


def same_place(parts):
    return tuple((p or "").strip().lower() for p in parts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_directory_names_every_place_once(spark, scale):
    folder = tables_dir(scale)
    spelled = defaultdict(Counter)
    for row in read_holdings(spark, folder).select(*KEYS).collect():
        spelled[same_place(row)][tuple(row)] += 1
    pairs = defaultdict(set)
    for *place, lat, lon in read_locations(spark, folder).select(*KEYS, "lat", "lon").collect():
        if usable(lat) and usable(lon):
            pairs[same_place(place)].add((lat, lon))
    found = portfolio.place_directory(spark, folder).collect()
    assert len(found) == len(spelled)
    for *name, spellings, rows, geocoded, lat, lon in found:
        counts, known = spelled[same_place(name)], pairs[same_place(name)]
        best = min(counts, key=lambda s: (-counts[s], [(p is None, p or "") for p in s]))
        assert (tuple(name), spellings, rows) == (best, len(counts), sum(counts.values()))
        assert geocoded == bool(known) and ((lat, lon) in known if known else (lat, lon) == (None, None))


def km_between(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
    return 6371.0088 * math.acos(max(-1.0, min(1.0, cosine)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_metro_areas_match_all_distances(spark, scale):
    folder = tables_dir(scale)
    rows = portfolio.enriched_rows(spark, folder).select("row_id", "Marketcap", "Weight", "Symbol", "lat", "lon").collect()
    found = portfolio.metro_exposure(spark, folder).collect()
    assert len(found) == portfolio.city_exposure(spark, folder).count()
    for r in found:
        near = {x.row_id: x for x in rows if usable(x.lat) and usable(x.lon) and km_between((x.lat, x.lon), (r.lat, r.lon)) <= 50}
        assert r.num_companies == sum(x.Symbol is not None for x in near.values())
        assert r.total_marketcap == pytest.approx(sum(x.Marketcap or 0 for x in near.values()))
        assert r.total_weight == pytest.approx(sum(x.Weight or 0 for x in near.values()))


def test_metro_area_crosses_the_date_line(spark):
    locations = spark.createDataFrame([("East", None, "X", 0.0, 179.9), ("West", None, "X", 0.0, -179.9), ("Far", None, "X", 1.0, 179.9)],
                                      "City string, State string, Country string, lat double, lon double")
    holdings = spark.createDataFrame([(c, None, "X", c, "2", "0.5") for c in ("East", "West", "Far")],
                                     "City string, State string, Country string, Symbol string, Marketcap string, Weight string")
    centres = locations.where("City = 'East'").withColumn("position", F.lit(1))
    assert [r.num_companies for r in metro_exposure(centres, holdings, locations).collect()] == [2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_is_clean_or_faulty(spark, tmp_path, scale):
    holdings = read_holdings(spark, tables_dir(scale))
    clean, faulty = str(tmp_path / "clean"), str(tmp_path / "faulty")
    found = {r.row_id: r.reasons for r in jobs.quarantine_holdings(spark, holdings, clean, faulty).collect()}
    numbers = {r.row_id: r for r in portfolio.coerce_numeric(spark, tables_dir(scale)).collect()}
    seen, expected = set(), {}
    for row in holdings.orderBy("row_id").collect():
        reasons = [m for m in MEASURES if row[m] is not None and row[m] not in MISSING_TOKENS and numbers[row.row_id][m] is None]
        line = tuple(row[c] for c in holdings.columns if c != "row_id")
        reasons += ["repeated"] if line in seen else []
        seen.add(line)
        if reasons:
            expected[row.row_id] = ", ".join(reasons)
    assert found == expected
    stored = spark.read.parquet(clean).unionByName(spark.read.parquet(faulty).drop("reasons"))
    assert stored.exceptAll(holdings).isEmpty() and holdings.exceptAll(stored).isEmpty()
