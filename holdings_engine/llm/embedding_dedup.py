"""Near-duplicate vectors: random product codes assign vectors to spherical caps, and caps are compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm.components import connected_components
from holdings_engine.llm.tables import shuffle_partitions, stored

# Members of one cap that a task compares with as many others at a time.
BLOCK = 2048
# Coordinates that a block of the code has at least; random directions in fewer are too alike to tell vectors apart.
WIDTH = 16


def codes(dimensions: int, blocks: int, words: int, seed: int = 11) -> list[np.ndarray]:
    """For every block of coordinates, random directions; one of each block together make a filter."""
    rng = np.random.default_rng(seed)
    found = [rng.standard_normal((len(b), words)) for b in np.array_split(np.arange(dimensions), blocks)]
    return [c / np.linalg.norm(c, axis=0) / blocks**0.5 for c in found]


def passed_filters(vectors: np.ndarray, blocks: int, words: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """List decoding: every filter whose direction a unit vector exceeds, with the vector's row.

    A vector's threshold is its largest product with any filter, less ``margin``.  Products add up over the
    blocks, so partial sums that have lost more than the margin are dropped at once.
    """
    row, filter_, lost, at = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors)), 0
    for directions in codes(vectors.shape[1], blocks, words):
        part = vectors[:, at : at + len(directions)] @ directions
        at += len(directions)
        total = lost[:, None] + (part.max(1, keepdims=True) - part)[row]
        i, word = np.nonzero(total <= margin)
        row, filter_, lost = row[i], filter_[i] * words + word, total[i, word]
    return row, filter_


def typical_difference(dimensions: int, cosine: float) -> float:
    """What two unit vectors with this cosine differ by in a random direction: their distance, spread over all dimensions."""
    return ((2 - 2 * cosine) / dimensions) ** 0.5


def similar_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = 0.98,
    blocks: int = 4,
    words: int = 32,
    margin: float = 1.6,
) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of at least ``cosine``.

    Returns one row per row of ``vectors``: ``vec_id, n_links, component_id`` (the smallest id reachable by links)
    ``, kept``.  Vectors that are null, empty, zero or hold null or non-finite components link with nothing, and so do
    those without a label or id, or of another length.  Rows that repeat an id count as copies of each other.

    Equal vectors are collapsed first and count as links of each other.  The rest goes to all filters
    within a slack of its best one, which is ``margin`` times what the vectors of a linked pair typically differ by in
    one direction.  Linked vectors nearly always share a filter, and a vector has about 30 of them at most, whatever its length.  Filters that hold one vector are dropped.  A large one is
    split into blocks, and every two blocks are compared by one task.  A pair counts where it first meets.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"), F.col(label).alias("label"))
    usable = F.expr("vec_id is not null and label is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('inf'))")
    rows = rows.withColumn("v", F.when(F.coalesce(usable & F.exists("v", lambda x: x != 0), F.lit(False)), F.col("v")))
    distinct = stored(
        rows.where("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    def caps(batches):
        for batch in batches:
            ids, lists = batch.column("id").to_numpy(), batch.column("v")
            sizes = np.array([len(x) for x in lists])
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                unit = units(lists.take(pa.array(own)))
                row, filter_ = passed_filters(unit, min(blocks, max(1, size // WIDTH)), words, margin * typical_difference(size, cosine))
                yield pa.RecordBatch.from_pydict(
                    {"id": ids[own[row]], "label": batch.column("label").take(pa.array(own[row])), "size": np.full(len(row), size, np.int32), "filter": filter_}
                )

    kind = dict(distinct.dtypes)["label"]
    filed = stored(distinct.mapInArrow(caps, f"id long, label {kind}, size int, filter long"))
    cap = ["label", "size", "filter"]
    shared = filed.groupBy(*cap).count().where("count > 1")
    members = stored(filed.join(shared, cap))
    split = F.ceil(F.col("count") / BLOCK).cast("int")
    own = members.withColumn("own", F.pmod(F.xxhash64("id"), split).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), split - 1))
    )
    filters = members.groupBy("id").agg(F.sort_array(F.collect_list("filter")).alias("filters"))
    placed = own.select(*cap, "id", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    full = placed.join(filters, "id").join(distinct.select("id", "v", "copies"), "id")
    task = [*cap, "x", "y"]
    dealt = full.repartition(shuffle_partitions(vectors.sparkSession), *task).sortWithinPartitions(*task)

    def compare(batches):
        batches = list(batches)
        if not batches or not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, copies, own, x, y, filter_ = (table.column(k).to_numpy() for k in ("id", "copies", "own", "x", "y", "filter"))
        labels = table.column("label").combine_chunks().dictionary_encode()
        labels = (labels.chunk(0) if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()
        size = table.column("size").to_numpy()
        changes = np.any([np.diff(c) != 0 for c in (labels, size, filter_, x, y)], axis=0)
        bounds = np.r_[0, np.flatnonzero(changes) + 1, len(ids)]
        out = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a < 2:
                continue
            vectors_ = units(table.column("v").slice(a, b - a).combine_chunks())
            near = vectors_ @ vectors_.T >= cosine
            np.fill_diagonal(near, False)
            if x[a] != y[a]:
                near &= own[a:b, None] != own[None, a:b]
            if not near.any():
                continue
            lists = table.column("filters").slice(a, b - a).to_pylist()
            earlier = sorted({f for fs in lists for f in fs if f < filter_[a]})
            place = {f: k for k, f in enumerate(earlier)}
            held = np.zeros((b - a, len(earlier)), np.float32)
            for i, fs in enumerate(lists):
                held[i, [place[f] for f in fs if f in place]] = 1
            counted = (near & ~(held @ held.T > 0)) @ copies[a:b]
            root = np.arange(b - a)
            while True:
                least = np.minimum(root, np.where(near, root[None, :], b - a).min(1))
                if (least == root).all():
                    break
                root = least
            some = np.flatnonzero(near.any(1))
            out.append((ids[a:b][some], counted[some], ids[a:b][root[some]]))
        if out:
            found = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "n", "b"])

    links = stored(dealt.mapInArrow(compare, "a long, n long, b long"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(links.select("a", "b"))
    judged = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("found")
    )
    return rows.join(stored(judged), ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("found", "vec_id").alias("component_id"),
        F.coalesce("found", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def units(lists: pa.Array) -> np.ndarray:
    """The vectors, scaled to length one in double precision."""
    found = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    found = found / np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)
