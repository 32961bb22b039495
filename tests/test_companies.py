"""Peers and portfolio changes on made-up companies with ties and odd weights."""

import random

from holdings_engine.operators import companies


def test_peers_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(companies, "BLOCK", 7)
    rng = random.Random(5)
    caps = {f"S{i:03d}": (rng.choice("AB"), float(rng.choice([1, 1, 1, 5, 6, 7, 20, 21, 40, rng.randint(0, 99)]))) for i in range(160)}
    rows = [(i, s, ind, str(cap), "0.5") for i, (s, (ind, cap)) in enumerate(caps.items())]
    rows += [(900, "S000", "A", "1e9", None), (901, "X", None, "1", None), (902, "Y", "A", "inf", None), (903, "Z", "alone", "3", None), (904, None, "A", "1", None)]
    holdings = spark.createDataFrame(rows, "row_id long, Symbol string, Industry string, Marketcap string, Revenuegrowth string")
    found = {}
    for r in sorted(companies.company_peers(holdings.repartition(4)).collect(), key=lambda r: r.position):
        found.setdefault(r.Symbol, []).append(r.peer_symbol)
    assert found == {
        s: [p for _, p in sorted((abs(cap - c), p) for p, (i, c) in caps.items() if i == ind and p != s)[:5]]
        for s, (ind, cap) in caps.items()
    }


def test_changes_between_exports(spark):
    table = lambda rows: spark.createDataFrame(rows, "Symbol string, Weight string")
    old = table([("same", "0.1"), ("same", "0.2"), ("gone", None), ("up", "1"), ("near", "1"), ("inf", "inf"), ("big", "1"), (None, "1")])
    new = table([("same", "0.2"), ("same", "0.1"), ("new", "x"), ("up", "1.1"), ("near", "1.0000000001"), ("inf", "inf"), ("big", "inf"), (None, "2")])
    found = {r.Symbol: (r.change, r.old_weight, r.new_weight) for r in companies.portfolio_changes(old, new).collect()}
    assert found == {
        "gone": ("left", 0.0, None), "new": ("joined", None, 0.0),
        "up": ("reweighted", 1.0, 1.1), "big": ("reweighted", 1.0, float("inf")),
    }
    assert companies.portfolio_changes(old, old).collect() == []
