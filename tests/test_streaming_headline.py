"""The running headline of a holdings stream equals the batch headline, across a restart."""

import math
import os

from holdings_engine import streaming
from holdings_engine.operators.allocation import headline_metrics
from holdings_engine.operators.enrich import enrich_holdings

SCHEMA = (
    "row_id bigint, Symbol string, Sector string, City string, State string, Country string, "
    "Currentprice string, Marketcap string, Ebitda string, Revenuegrowth string, "
    "Fulltimeemployees string, Weight string"
)


def _row(i, symbol, sector, country, weight, city="Oslo"):
    return (i, symbol, sector, city, None, country, "1", "1e9", "1", "0.1", "10", weight)


# Repeated symbols across files, null keys, a bad and a missing weight.
ROUNDS = [
    [_row(1, "AAA", "Tech", "Norway", "1.5"), _row(2, "BBB", "Tech", "Norway", "2.25"),
     _row(3, None, "Energy", None, "n/a")],
    [_row(4, "AAA", "Tech", "Norway", "0.75"), _row(5, "CCC", None, "Sweden", None)],
    [_row(6, "DDD", "Energy", "Sweden", "3"), _row(7, "BBB", "Tech", "Denmark", "-1")],
    [_row(8, "EEE", "Health", None, "0.5", city=None)],
]


def test_running_headline_survives_a_restart(spark, scratch):
    source, result, checkpoint = (os.path.join(scratch, n) for n in ("arriving", "result", "checkpoint"))
    locations = spark.createDataFrame([("Oslo", None, "Norway", "Oslo, Norway", 59.9, 10.7)],
                                      "City string, State string, Country string, full_location string, "
                                      "lat double, lon double")
    schema = spark.createDataFrame([], SCHEMA).schema

    for first, last in ((0, 2), (2, 4)):
        for rows in ROUNDS[first:last]:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = streaming.file_stream(spark, source, schema, files_per_trigger=1)
        streaming.maintain_result(streaming.headline_stream(stream, locations), result, checkpoint)

    got = streaming.current_result(spark, result).first()
    everything = spark.createDataFrame([r for rows in ROUNDS for r in rows], SCHEMA)
    want = headline_metrics(enrich_holdings(everything, locations)).first()
    assert got[:3] == want[:3] == (5, 3, 3)
    assert math.isclose(got["total_weight"], want["total_weight"]) and want["total_weight"] == 7.0
    assert streaming.current_result(spark, result).count() == 1
