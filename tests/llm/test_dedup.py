"""Deduplication operators against brute force, on small made-up texts with odd rows among them."""

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdings_engine.llm import components as components_module
from holdings_engine.llm import embedding_dedup, exact_dedup, near_dedup, suffix_array
from holdings_engine.llm.components import connected_components
from holdings_engine.llm.queries import exact_duplicates
from tests.oracle import differences, duckdb_rows, tables_dir

SCHEMA = "doc_id long, text string, rest string, n string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and a very long and some empty texts."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("o", "é", "n", "X", "")]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(25)]
    passage = " ".join(rng.choices(words, k=40))
    near = []
    for text in base[:8]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        near.append(" ".join(parts))
    long = " ".join(rng.choices(words, k=30_000))
    odd = [None, "", " \n\t", "one", "one two", "ONE  two", "\u00a0", "ab" * 300, "x " * 200]
    return base + near + [f"{t}\n{passage} {i}" for i, t in enumerate(base[9:15])] + base[20:23] + [long] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 101, t, "clash", "n") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(20)] + [(rng.randint(30, 90), rng.randint(30, 90)) for _ in range(40)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    ids = {x for a, b in links if a != b for x in (a, b)}
    assert {r.id: r.component_id for r in found.collect()} == components(ids, [x for x in links if x[0] != x[1]])


def test_components_stop_when_every_id_points_at_its_root(spark, monkeypatch):
    tables, store = [], components_module.stored
    monkeypatch.setattr(components_module, "stored", lambda df: tables.append(df) or store(df))
    found = connected_components(spark.createDataFrame([(0, 1), (1, 2), (5, 6)], "a long, b long"))
    assert {r.id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 0, 5: 5, 6: 5}
    # The links and the result of one pass.
    assert len(tables) == 2


def test_components_of_few_links_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    sc, group = spark.sparkContext, "components of few links"
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sc.setJobGroup(group, group)
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.component_id for r in found.collect()} == {0}
    status = sc.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    # A few steps deal the links to 60 tasks; the many passes over them don't.
    assert 0 < tasks < 20 * 60


@pytest.mark.parametrize("fingerprint", [F.md5, lambda body: F.lit("00")])
def test_exact_groups_hold_even_if_all_hashes_collide(docs, fingerprint):
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, fingerprint=fingerprint).collect()}
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    assert len(found) == docs.count()
    for body, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            digest = hashlib.sha256(body.encode()).hexdigest()
            assert tuple(found[i]) == (i, keep, len(members), i == keep, digest)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exact_groups_match_sql(spark, scale):
    sql = (Path(exact_dedup.__file__).parent / "sql" / "exact_duplicates.sql").read_text()
    columns, expected = duckdb_rows(sql, tables_dir(scale))
    result = exact_duplicates(spark, tables_dir(scale))
    assert result.columns == columns
    assert differences([tuple(r) for r in result.collect()], expected) == []


@pytest.mark.parametrize("size, similarity", [(3, 0.85), (5, 0.8)])
def test_near_copies_match_all_pairs(docs, size, similarity):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").encode().lower().split()
        n = min(size, len(words))
        sets[r.doc_id] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    found = near_dedup.near_duplicates(docs, size=size, similarity=similarity).collect()
    assert links and {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), expected[i]) for i, s in sets.items()
    }


@pytest.mark.parametrize("similarity", [0.85, 0.8])
def test_pairs_at_the_threshold_meet_in_the_deepest_nodes(spark, similarity):
    # Made-up sketches: row 2k and row 2k + 1 agree in each minwise hash with the probability ``similarity``.
    rng = np.random.default_rng(6)
    left = rng.integers(0, 2**32, (6000, near_dedup.COORDINATES), dtype=np.uint32)
    right = np.where(rng.random(left.shape) < similarity, left, left ^ 1)
    sketches = np.stack([left, right], 1).reshape(-1, near_dedup.COORDINATES)
    sets = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(sketches)], "id long, sketch binary").cache()
    # Every pair has roots of its own, as pairs of one root share its choices.
    rows, subtrees = sets.withColumn("nodes", F.array(F.xxhash64(F.floor(F.col("id") / 2)))), 10
    for _ in range(0, near_dedup.LEVELS, near_dedup.STEP):
        nodes = near_dedup.grown(rows, similarity, near_dedup.STEP, subtrees)
        both = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
        shared = nodes.join(both, "node").groupBy("id").agg(F.collect_list("node").alias("nodes"))
        rows, subtrees = shared.join(sets, "id"), near_dedup.further_subtrees(similarity)
    met = both.select(F.floor(F.col("first") / 2)).distinct().count()
    assert met >= 0.998 * len(left)


@pytest.mark.parametrize("comparisons", [near_dedup.COMPARISONS, 2])
def test_crowds_of_near_copies_match_all_pairs(spark, monkeypatch, comparisons):
    # Made-up versions of one text, each with 2 to 9 of its 120 words changed.
    monkeypatch.setattr(near_dedup, "COMPARISONS", comparisons)
    rng, versions, grown = random.Random(8), [], []
    for i in range(200):
        words = [f"w{k}" for k in range(120)]
        for k in rng.sample(range(120), rng.randint(2, 9)):
            words[k] = f"new{i}"
        versions.append(words)
    branch = near_dedup.grown
    monkeypatch.setattr(near_dedup, "grown", lambda *args: grown.append(args) or branch(*args))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(versions)], "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, size=3, similarity=0.85).collect()
    sets = [{tuple(w[k : k + 3]) for k in range(118)} for w in versions]
    links = [(a, b) for a in range(200) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(range(200), links)
    assert 1 < len(set(expected.values())) < 200
    assert {r.doc_id: r.component_id for r in found} == expected
    # Branching can't part near copies, so a crowd is compared at once, unless it is too large for that.
    assert (len(grown) == 1) == (comparisons > 2)


def repeated(docs, tokens, length):
    """Which tokens an earlier window of the same content covers."""
    seen, out = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        own = tokens((r.text or "").encode())
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - length + 1):
            window = tuple(own[k : k + length])
            gone[k : k + length] |= window in seen
            seen.add(window)
        out[r.doc_id] = own, gone
    return out


def test_copies_are_linked_however_few_leaders_come_first(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NEAREST", 0)
    words = [f"word{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:98])), (3, " ".join(words[2:])), (4, "another text"), (5, " ".join(map(str, range(90)))), (6, " ".join(map(str, range(88))))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_repeated_bytes_match_brute_force(docs):
    found = {r.doc_id: r for r in suffix_array.without_repeated_bytes(docs, length=100).collect()}
    for i, (own, gone) in repeated(docs, bytes, 100).items():
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert tuple(found[i]) == (i, kept, len(own), gone.sum(), spans)


def test_multikey_quicksort_orders_and_groups():
    rng = np.random.default_rng(2)
    letters = [rng.integers(0, 4, 500).astype(np.uint64) for _ in range(3)]
    order, new = suffix_array.equal_suffixes(letters)
    rows = list(zip(*(x[order].tolist() for x in letters)))
    assert rows == sorted(rows)
    assert new.tolist() == [k == 0 or rows[k] != rows[k - 1] for k in range(len(rows))]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 32))
    near = base[:20] + rng.standard_normal((20, 32)) * 0.15
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*base, *near, *base[:5]])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, base[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 100}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] @ units[b] >= 0.98]
    expected = components([r[0] for r in rows], links)
    for r in embedding_dedup.similar_vectors(table).collect():
        assert (r.n_links, r.component_id) == (sum(r.vec_id in x for x in links), expected[r.vec_id])


@pytest.mark.parametrize("dimensions, blocks", [(2, 1), (16, 1), (48, 3), (64, 4), (256, 4), (768, 4)])
def test_linked_vectors_share_one_of_few_filters(dimensions, blocks):
    # Made-up pairs of vectors exactly at the threshold.
    rng = np.random.default_rng(dimensions)
    a, b = rng.standard_normal((2, 2000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    slack = 1.6 * embedding_dedup.typical_difference(dimensions, 0.98)
    first, second = (set(zip(*(x.tolist() for x in embedding_dedup.passed_filters(v, blocks, 32, slack)))) for v in (a, b))
    assert len({row for row, _ in first & second}) >= 0.99 * len(a)
    assert len(first) <= 50 * len(a)
