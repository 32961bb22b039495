"""Column functions: numeric coercion, keys, labels and reply parsing."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from holdings_engine.functions.labels import with_fixed2, with_percent2, with_scientific2
from holdings_engine.functions.numeric import number_from_text, to_number
from holdings_engine.functions.replies import body_kind, first_coordinates, parse_body
from holdings_engine.functions.text import location_key, strip_white_space

PARSED = {" 10 ": 10.0, "1e3": 1000.0, ".5": 0.5, "inf": math.inf, "-Infinity": -math.inf, "1.": 1.0,
          "\t7\n": 7.0, "2.5e+09": 2.5e9, "+.5e-3": 0.0005, "1e999": math.inf}
UNPARSED = ["NaN", "1,000", "5%", "10d", "0x1p3", "1_000", "", "n/a", "unknown", "1 000", "--1", "e5", "1e", "12 "]


def test_number_from_text(spark):
    rows = [(t,) for t in [*PARSED, *UNPARSED, None]]
    got = dict(spark.createDataFrame(rows, "s string").select("s", number_from_text(F.col("s")).alias("n")).collect())
    for text, value in PARSED.items():
        assert got[text] == value, text
    for text in UNPARSED:
        assert got[text] is None, text
    assert got[None] is None


def test_numeric_columns_lose_nan(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(to_number(df, "x")).collect()] == [1.5, None, None]


def test_location_key_and_strip(spark):
    rows = [("Dublin", None, "Ireland"), (None, None, None), ("  Lyon\t", "ARA", " France 　"),
            ("  ", None, None)]
    df = spark.createDataFrame(rows, "City string, State string, Country string")
    keyed = df.select(location_key(F.col("City"), F.col("State"), F.col("Country")).alias("k"))
    out = keyed.select("k", strip_white_space(F.col("k")).alias("s")).collect()
    assert out[0] == ("Dublin, , Ireland", "Dublin, , Ireland")
    assert out[1] == (", , ", ", ,")
    assert out[2].s == ("  Lyon\t, ARA,  France 　".strip())
    assert out[3].s == ("  , , ".strip())


def _python_labels(x):
    if x is None:
        return None, None, None
    return f"{x:.2f}", f"{x:.2e}", f"{x:.2%}"


def test_labels_match_python_formatting(spark):
    random.seed(7)
    values = [0.125, 2.675, -0.001, 1125000000.0, 1e23, 2.0**60, 9.996, 999.5, 0.995, -0.0, 0.0,
              float("inf"), float("-inf"), None, 8.5e15, 1e-300, 12345.5, 1015.0, float("nan"),
              2.0**63, 2.0**63 - 1024, 2.0**64 - 2048, 2.0**100 + 2.0**48, 2.0**108 + 2.0**60, 1e32,
              999.9999, 1234500.0, 1235500.0, 1234500.5]
    for _ in range(3000):
        kind = random.randrange(3)
        if kind == 0:
            values.append(random.uniform(-1e4, 1e4))
        elif kind == 1:
            values.append(10 ** random.uniform(-12, 30) * random.choice([1, -1]))
        else:
            values.append(random.randint(0, 10**7) / random.choice([8, 40, 200, 1000]))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    df = with_fixed2(df, "f", F.col("x"))
    df = with_scientific2(df, "e", F.col("x"))
    df = with_percent2(df, "p", F.col("x"))
    for row in df.collect():
        assert (row.f, row.e, row.p) == _python_labels(row.x), row.x


# Made-up geocoder bodies for the test.
BODIES = {
    "good": (json.dumps({"results": [{"geometry": {"location": {"lat": -2.5, "lng": 3}}},
                                     {"geometry": {"location": {"lat": 0, "lng": 0}}}]}), "ok", (-2.5, 3.0)),
    "truncated": ('{"results":[{"geometry":{"location":{"lat":-2.30', "malformed", None),
    "string lat": (json.dumps({"results": [{"geometry": {"location": {"lat": "1.5", "lng": 3}}}]}), "malformed", None),
    "no geometry": (json.dumps({"results": [{"formatted_address": "x"}]}), "malformed", None),
    "empty results": ('{"results":[],"status":"ZERO_RESULTS"}', "empty", None),
    "no results": ("{}", "empty", None),
    "error text": ('{"error_message":"request failed","status":"ERROR"}', "empty", None),
    "null body": (None, "malformed", None),
    "not json": ("Service Unavailable", "malformed", None),
}


def test_reply_bodies(spark):
    rows = [(name, body) for name, (body, _, _) in BODIES.items()]
    df = spark.createDataFrame(rows, "name string, body string").withColumn("v", parse_body(F.col("body")))
    df = df.withColumn("c", first_coordinates(F.col("v")))
    got = {r.name: (r.kind, r.c) for r in df.select("name", body_kind(F.col("v"), F.col("c")).alias("kind"), "c").collect()}
    for name, (_, kind, coords) in BODIES.items():
        assert got[name][0] == kind, name
        assert (tuple(got[name][1]) if got[name][1] else None) == coords, name


@pytest.mark.parametrize("text", ["1.0", "-0.5", "3"])
def test_plain_numbers_round_trip(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(number_from_text(F.col("s"))).first()[0] == float(text)
