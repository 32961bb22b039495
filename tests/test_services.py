"""Answers of remote services: as-of weather, entities, phrases, sentiment and chained lookups, against plain Python."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdings_engine.operators import lookups, summaries
from holdings_engine.operators.asof import latest_before
from holdings_engine.plans import services
from holdings_engine.schemas import LOCATION_SCHEMA
from holdings_engine.sources.tables import read_table
from tests.oracle import tables_dir


def test_as_of_join_equals_a_search_per_event(spark):
    rng = random.Random(9)
    time = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(24 * 90))
    facts = [(rng.choice([None, 1, 2, 2, 2]), rng.choice([time(), time(), time(), None]), i, f"f{i}") for i in range(60)]
    events = [(i, rng.choice([None, 1, 2, 3]), rng.choice([time(), time(), None])) for i in range(150)]
    events += [(150, 2, next(f[1] for f in facts if f[0] == 2 and f[1]))]
    found = latest_before(
        spark.createDataFrame(events, "event long, k int, asked timestamp"),
        spark.createDataFrame(facts, "k int, arrived timestamp, id long, value string"),
        ["k"], "asked", "arrived", "id", days=7,
    ).select("event", "fact.id", "fact.value").collect()
    assert len(found) == len(events)
    for event, k, asked in events:
        before = [(f[1], f[2]) for f in facts if f[0] == k and f[1] and asked and f[1] <= asked]
        assert next(r.id for r in found if r.event == event) == (max(before)[1] if before else None)


def test_weather_falls_back_to_older_answers(spark):
    folder = tables_dir("sf0.01")
    replies = read_table(spark, folder, "weather_replies").collect()
    newest, failed = {}, 0
    for r in sorted(replies, key=lambda r: (r.received_at, r.reply_id)):
        if r.http_status == 200 and r.body and "dt" in json.loads(r.body):
            newest[r.lat, r.lon] = r
        else:
            failed += (r.lat, r.lon) in newest
    assert failed > 0
    found = services.hq_weather_lookup(spark, folder).collect()
    assert any(r.condition for r in found)
    for r in found:
        answer = newest.get((r.lat, r.lon))
        assert r.received_at == (answer.received_at if answer else None)
        assert r.temperature == (json.loads(answer.body)["main"].get("temp") if answer else None)


def kept(spans):
    """The same choice made without a sweep: the newest span drops or yields to the one it touches."""
    found = []
    for e in sorted(spans, key=lambda e: (e["offset"], -e["length"])):
        if not found or e["offset"] >= found[-1]["offset"] + found[-1]["length"]:
            found.append(e)
        elif (e["confidenceScore"], e["length"]) > (found[-1]["confidenceScore"], found[-1]["length"]):
            found[-1] = e
    return [(e["offset"], e["offset"] + e["length"]) for e in found]


def test_entities_are_pieces_of_their_description(spark):
    folder = tables_dir("sf0.01")
    texts = {r.row_id: r.Longbusinesssummary for r in read_table(spark, folder, "holdings").collect()}
    rows = services.summary_entities(spark, folder).collect()
    spans = {}
    for r in sorted(rows, key=lambda r: (r.row_id, r.position)):
        assert r.entity == texts[r.row_id][r.start : r.end]
        spans.setdefault(r.row_id, []).append((r.start, r.end))
    assert all(a[1] <= b[0] for own in spans.values() for a, b in zip(own, own[1:]))
    overlaps = 0
    for r in read_table(spark, folder, "summary_replies").where("entities_status = 200").collect():
        try:
            found = [e for d in json.loads(r.entities_body)["documents"] for e in d["entities"]]
        except (TypeError, ValueError):
            found = []
        assert spans.get(r.row_id, []) == kept(found)
        overlaps += len(found) - len(kept(found))
    assert overlaps > 0


def test_frequent_phrases_are_within_the_stated_error(spark):
    # Made-up phrases: a few frequent ones among very many that occur once.
    rng, tracked = random.Random(1), 512
    phrases = [f"common {int(rng.paretovariate(1))}" for _ in range(20_000)] + [f"rare {i}" for i in range(20_000)]
    rng.shuffle(phrases)
    table = spark.createDataFrame([("s", p) for p in phrases], "Sector string, phrase string").repartition(7)
    exact = Counter(phrases)
    found = summaries.top_phrases_approx(table, 5, tracked).collect()
    assert [r.phrase for r in sorted(found, key=lambda r: r.position)][:3] == [p for p, _ in exact.most_common(3)]
    assert all(abs(r.num_lines - exact[r.phrase]) <= 3.5 / tracked * len(phrases) for r in found)
    assert summaries.top_phrases(table, 3).count() == 3


def test_long_descriptions_are_scored_in_pieces(spark, scratch):
    # Made-up descriptions and a made-up service that takes 20 characters at most and is sometimes down.
    good, bad = "good " * 7, "bad bad bad bad " + "good " * 4
    lines = [(1, "good day"), (2, good), (3, bad), (4, None), (5, "  "), (6, "x" * 45), (7, "down " * 5), (8, "sent before"), (9, good)]
    holdings = spark.createDataFrame(lines, "row_id long, Longbusinesssummary string")
    body = '{"documents":[{"id":"1","sentiment":"neutral","confidenceScores":{"positive":0.1,"neutral":0.8,"negative":0.1}}],"errors":[]}'
    replies = spark.createDataFrame([(8, 200, body), (1, 429, body)], "row_id long, sentiment_status int, sentiment_body string")
    calls = f"{scratch}/calls".removeprefix("file:")
    os.makedirs(calls)

    def scorer(text):
        assert 0 < len(text) <= 20
        with open(f"{calls}/log", "a", encoding="utf-8") as out:
            out.write(text.replace("\n", " ") + "\n")
        if "down" in text:
            raise TimeoutError
        return (0.9, 0.1, 0.0) if "good" in text else (0.0, 0.1, 0.9) if "bad" in text else (0.0, 1.0, 0.0)

    found = {r.row_id: r for r in summaries.sentiment(holdings, replies, scorer, 2, f"{scratch}/scores", longest=20).collect()}
    assert {k: r.sentiment for k, r in found.items()} == {
        1: "positive", 2: "positive", 3: "mixed", 6: "neutral", 7: None, 8: "neutral", 9: "positive",
    }
    assert (found[8].num_pieces, found[2].num_pieces, found[6].num_pieces) == (0, 2, 3)
    assert found[2].positive == pytest.approx(0.9)
    with open(f"{calls}/log", encoding="utf-8") as log:
        assert max(Counter(log.read().splitlines()).values()) == 1


def test_pieces_join_to_the_text(spark):
    texts = ["a b", "word " * 30 + "\n\nend ", "é" * 55, " " * 40, "👩 x" * 30]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", summaries.pieces(F.col("t"), 20).alias("p")).collect()
    for r in rows:
        assert "".join(r.p) == r.t and all(0 < len(p) <= 20 for p in r.p)


def test_a_restart_repeats_no_finished_lookup(spark, scratch):
    # Made-up places; the place service stops answering in the middle of the first run, and one key is down then.
    names = [f"c{i}" for i in range(9)]
    locations = spark.createDataFrame([(n, None, "NO", f"{n}, , NO ", 1.0, 2.0) for n in [*names, "c0"]] + [("no", None, None, "no", None, 2.0)], LOCATION_SCHEMA)
    calls, state = f"{scratch}/calls".removeprefix("file:"), f"{scratch}/broken".removeprefix("file:")
    os.makedirs(calls)
    os.makedirs(state)

    def ask(service):
        def resolver(key):
            with open(f"{calls}/{service}", "a", encoding="utf-8") as out:
                out.write(key + "\n")
            if service == "geocoder":
                if key.startswith("c1") and os.path.exists(state):
                    return 503, None
                return 200, json.dumps({"results": [{"place_id": f"id-{key[:2]}"}] if key[:2] != "c2" else []})
            if key in ("id-c5", "id-c6") and os.path.exists(state):
                raise KeyError(key)
            return 200, json.dumps({"result": {"name": key.upper(), "types": ["a"]}, "status": "OK"})

        return lookups.live(resolver, 1)

    def run():
        return lookups.place_details(spark, locations, ask("geocoder"), ask("places"), f"{scratch}/ledger", chunk=2)

    with pytest.raises(Exception, match="KeyError"):
        run()
    os.rmdir(state)
    found = {r.City: (r.name, r.outcome) for r in run().collect()}
    assert found == {n: (None, "unknown") if n == "c2" else (f"ID-{n.upper()}", "found") for n in names}
    geocoder = Counter(open(f"{calls}/geocoder", encoding="utf-8").read().splitlines())
    assert geocoder == Counter({f"{n}, , NO": 2 if n == "c1" else 1 for n in names})
    places = Counter(open(f"{calls}/places", encoding="utf-8").read().splitlines())
    assert {k for k, n in places.items() if n > 1} <= {f"id-{n}" for n in names} and sum(places.values()) <= 8 + 2
    assert run().where("outcome = 'found'").count() == 8
    assert sum(1 for _ in open(f"{calls}/geocoder", encoding="utf-8")) == 10
