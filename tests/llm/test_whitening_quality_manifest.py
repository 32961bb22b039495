"""Principal components, quality ranking and the dataset manifest, against direct computations on small rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdings_engine.llm import manifest, quality_ranking, whitening
from holdings_engine.llm.queries import text_quality
from tests.oracle import tables_dir

VECTORS = "vec_id long, embedding array<float>, x string, n int"


def test_components_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 7))  # rank 5 in 7 dimensions
    rows = [(i, [float(v) for v in row], "own", 1) for i, row in enumerate(mixed.astype(np.float32))]
    rows += [(3, rows[3][1], "own", 1), (900, None, None, 0), (901, [None] * 7, "", 0), (902, [math.nan] * 7, "", 0)]
    rows += [(903, [math.inf] + [0.0] * 6, "", 0), (904, [], "", 0), (905, [1.0], "", 0)]
    found = whitening.principal_components(spark.createDataFrame(rows, VECTORS).repartition(5), components=9, scale=1024, offset=50)
    found = found.toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows[:301]])).astype(int) + 50
    n, total = len(x), x.sum(0)
    values, vectors = np.linalg.eigh((x - total / n).T @ (x - total / n) / n)
    # Rounding to whole numbers gives the two missing dimensions a little variance.
    assert sorted(set(found.component)) == list(range(1, 8)) and set(found.n) == {301}
    assert found.identity_error.max() < 1e-6
    assert found.groupby("component").explained.first().tolist() == pytest.approx((values[::-1] / values.sum()).tolist(), rel=1e-6)
    first = found[(found.vec_id == 7)].sort_values("component")
    assert set(first.deviation) == {int(((n * x[7] - total) ** 2).sum())}
    direct = (x[7] - total / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert first.whitened.abs().tolist() == pytest.approx(np.abs(direct).tolist(), rel=1e-6)
    assert (found.vec_id == 3).sum() == 14


def test_the_factor_shows_the_rank():
    rng = np.random.default_rng(2)
    half = rng.normal(size=(9, 4))
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, half @ half.T)
    columns = whitening.orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, half @ half.T)
    assert np.allclose(columns.T @ columns, np.diag((columns**2).sum(0)))
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "", 0)], [(1, [0.5, 1.0], "", 0), (2, [0.5, 1.0], "", 0)]):
        assert whitening.principal_components(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_distances_beyond_64_bits_are_null():
    model = whitening.Whitening(3, np.array([0, 0]), np.zeros((2, 0)), np.zeros(0), np.zeros(0))
    assert model.deviation(np.array([[2**31, 1], [2**10, 1]])) == [None, 9 * (2**20 + 1)]


def test_quality_of_unseen_documents(spark):
    folder = tables_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = text_quality(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = found.join(labels, "doc_id").where("held_out").toPandas()
    assert len(held) > 50 and (held.predicted == held.quality).mean() > 0.95
    good, bad = held[held.quality == 1].score, held[held.quality == 0].score
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()) > 0.97


def test_quality_of_odd_texts_and_labels(spark):
    # Made-up texts: plain sentences, shouted ones, and odd rows.
    plain = [(i, f"The river number {i} runs down to a quiet town.", 1) for i in range(40)]
    loud = [(100 + i, f"BUY!! NUMBER!! {i}!! NOW!! NOW!! NOW!!", 0) for i in range(9)]
    odd = [(200, None, 5), (201, "", None), (202, "word " * 200_000, None), (202, "\ud800".encode("utf-8", "replace").decode(), None)]
    docs = spark.createDataFrame(plain + loud + odd, "doc_id long, text string, good int")
    labels = docs.select("doc_id", F.col("good").alias("quality"))
    ranking = quality_ranking.learned(docs, labels)
    found = quality_ranking.scored(docs, ranking).toPandas()
    assert len(found) == len(plain + loud + odd) and found.score.between(0, 1).all()
    by_id = found.drop_duplicates("doc_id").set_index("doc_id").good
    assert by_id[[i for i, *_ in plain]].all() and not by_id[[i for i, *_ in loud]].any()
    for kept, score in ((labels.where("quality = 1"), 1), (labels.where("quality = 0"), 0), (labels.where("false"), 0.5)):
        same = quality_ranking.scored(docs, quality_ranking.learned(docs, kept)).select("score").distinct().collect()
        assert [r.score for r in same] == pytest.approx([score])
    assert quality_ranking.scored(docs.where("false"), ranking).collect() == []


def test_every_labelled_document_teaches(spark):
    # Made-up texts: of thousands, only the last hundred in order of a hash of the ids have doubled percent signs.
    docs = spark.range(3200).select(F.col("id").alias("doc_id"), (F.col("id") >= 20).cast("int").alias("quality"))
    last = [r.doc_id for r in docs.where("quality = 1").orderBy(F.xxhash64("doc_id").desc()).take(100)]
    text = F.when(F.col("doc_id").isin(last), "plain %% words").when(F.col("quality") == 1, "plain words").otherwise("LOUD! WORDS!")
    docs = docs.withColumn("text", text)
    seen = quality_ranking.kind("%") * (quality_ranking.KINDS + 1)
    assert quality_ranking.learned(docs, docs.select("doc_id", "quality")).weights[seen] > 0


def test_long_texts_are_read_to_their_end():
    clean = "plain words " * 60_000
    assert not np.allclose(quality_ranking.features(clean + "LOUD!! " * 500), quality_ranking.features(clean), atol=0.05)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def read_out(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and the siblings on every leaf's way to it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % 3
            paths[k].append((nodes[first:i], nodes[i + 1 : first + 3]))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


ROWS = "doc_id long, source string, text string, leaf string, path string"


@pytest.mark.parametrize("levels", [2, manifest.LEVELS])
def test_proofs_equal_a_plain_hash_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {"hot": 120, None: 10, "é": 9, "": 1, "b": 28}
    rows = [(i * 10 + k, s, None if i % 7 == 0 else f"text\n{i}", "x", "y") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, ROWS)
    received = docs.where("doc_id <> 20").withColumn("text", F.expr("if(doc_id % 3 = 0, replace(text, '\n'), text)"))
    found = {r.doc_id: r for r in manifest.audited(docs, received, ["doc_id", "text"]).collect()}
    assert len(found) == len(rows)

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    leaf = lambda i, text: digest(read_out(i), read_out(text))
    members = {s: sorted(r[0] for r in rows if r[1] == s) for s in sources}
    texts = {r[0]: r[2] for r in rows}
    trees = {s: tree([leaf(i, texts[i]) for i in members[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    for s, top in zip(sources, tops):
        for i, path in zip(members[s], trees[s][1]):
            r, path = found[i], path + top
            assert (r.leaf, r.subroot, r.root) == (leaf(i, texts[i]), trees[s][0], root)
            assert r.proof_sha256 == digest(*[node for a, b in path for node in a + b])
            changed = texts[i].replace("\n", "") if texts[i] and i % 3 == 0 else texts[i]
            node = leaf(i, changed)
            for a, b in path:
                node = digest(*a, node, *b)
            assert r.verified == (i != 20 and changed == texts[i])
            assert r.folded_root == (None if i == 20 else node)


def test_manifest_of_repeated_and_of_no_rows(spark):
    rows = [(1, "a", "t", "", ""), (1, "a", "t", "", ""), (None, "a", "u", "", "")]
    docs = spark.createDataFrame(rows, ROWS)
    found = manifest.audited(docs, docs, ["doc_id", "source", "text"]).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert manifest.audited(docs.where("false"), docs, ["text"]).collect() == []


def test_every_node_has_its_own_place_in_the_log():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 28):
        levels = manifest.height(leaves)
        sizes = [-(-leaves // 3**level) for level in range(levels + 1)]
        log = manifest.postorder([str(i) for i in range(leaves)], levels)
        places = [manifest.position(level, k, leaves) for level, size in enumerate(sizes) for k in range(size)]
        assert sorted(places) == list(range(len(log)))
        assert [log[manifest.position(0, k, leaves)] for k in range(leaves)] == [str(i) for i in range(leaves)]
