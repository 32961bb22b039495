"""Near-duplicate documents: a set similarity join by chosen paths over minwise hashes of word shingles."""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from holdings_engine.llm.components import connected_components
from holdings_engine.llm.passages import mixed, rolling
from holdings_engine.llm.tables import dealt, stored, texts

# Minwise hashes per document.
COORDINATES = 128
FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
# Levels branched before nodes are counted, each time, and at most.
STEP, LEVELS = 3, 9
# A node is compared exhaustively when that takes at most so many comparisons per member.  In blocks they cost less than
# more branching, which copies each member into several nodes and can't part near copies anyway.
COMPARISONS = 1000
# Nodes with at most so many comparisons per member list their pairs; others are compared in blocks of so many members.
LISTED, BLOCK = 2, 500
# Leaders that a document's full set is compared with first, those with the most similar sketches.
NEAREST = 3
# Times that a crowded group of near copies gets another leader, before its last members are compared in blocks.
ROUNDS = 4
# Rows whose ids are sent to every task to pick their documents (some 16 MB); for more, texts are shuffled instead.
SHORT_LIST = 500_000
# Shingle sets that a task remembers while it confirms pairs.
REMEMBERED = 4000


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of every ``size`` consecutive words; of all words if there are fewer.

    Words are runs without ASCII white space; only A to Z are lower-cased.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    values = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(rolling(values, min(size, len(words)))) if words else values


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash`` (128 bits) and ``sketch``, the minwise hashes of the set."""

    def sketch(batches):
        for batch in batches:
            sets = [shingles(t, size) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_hash": pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                    "sketch": pa.array([least(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                }
            )

    def least(values: np.ndarray) -> np.ndarray:
        parts = (values[k : k + 4096] for k in range(0, len(values), 4096))
        return reduce(np.minimum, (((p * FACTORS[:, None]) >> np.uint64(32)).min(1) for p in parts)).astype(np.uint32)

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set_hash binary, sketch binary")


def branched(node: np.ndarray, row: np.ndarray, sketch: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The children of each node that its member goes to, and the member's row in ``sketch``.

    A node chooses one coordinate, and a second one so often that it chooses ``1 / similarity`` on average.  Members
    with the same minwise hash there go on together.  Two documents of that similarity then meet again in
    one child on average, however deep the tree gets.
    """
    second = np.flatnonzero((mixed(node ^ np.uint64(2)) >> np.uint64(11)).astype(float) / 2**53 < 1 / similarity - 1)
    node, row = np.r_[node, node[second]], np.r_[row, row[second]]
    turn = np.r_[np.ones(len(node) - len(second), np.uint64), np.full(len(second), 3, np.uint64)]
    choice = mixed(node + turn) % np.uint64(COORDINATES)
    value = sketch[row, choice.astype(np.int64)].astype(np.uint64)
    return mixed(mixed(node + turn) ^ mixed(value + (choice << np.uint64(32)))), row


def brief(sketch: Column) -> Column:
    """The lowest byte of every minwise hash of a sketch."""
    digits = F.hex(sketch)
    return F.unhex(F.regexp_replace(digits, "(..)......", "$1"))


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), COORDINATES)


def further_subtrees(similarity: float) -> int:
    """Independent subtrees into which a node too crowded to be compared is branched.

    The lower the similarity, the more often a pair at the threshold is parted on its way down.
    """
    return 2 if similarity >= 0.85 else 3


def replanted(node: np.ndarray, subtrees: int) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``subtrees`` independent trees below each row's node, and the number of the row."""
    turn = np.repeat(np.arange(1, subtrees + 1, dtype=np.uint64), len(node))
    return mixed(np.tile(node, subtrees) + turn), np.tile(np.arange(len(node)), subtrees)


def grown(rows: DataFrame, similarity: float, levels: int, subtrees: int) -> DataFrame:
    """``node, id`` after branching by so many levels in each subtree of every node.

    ``rows`` has ``id, sketch`` and the list ``nodes`` that the id is in, so that a sketch is sent only once.
    """

    def grow(batches):
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            sketch, nodes = matrix(batch.column("sketch")), batch.column("nodes")
            member = np.repeat(np.arange(len(sketch)), pa.compute.list_value_length(nodes).to_numpy())
            node, entry = replanted(nodes.flatten().to_numpy().view(np.uint64), subtrees)
            row = member[entry]
            for _ in range(levels):
                node, row = branched(node, row, sketch, similarity)
            yield pa.RecordBatch.from_pydict({"node": node.view(np.int64), "id": batch.column("id").take(pa.array(row))})

    return rows.mapInArrow(grow, "node long, id long")


def likely(pairs: DataFrame, sets: DataFrame, similarity: float, n: int | None = None) -> DataFrame:
    """The pairs ``a, b`` that can have the Jaccard similarity, with ``same``, the equal share of their sketches.

    Four standard deviations are allowed for.  One byte of every minwise hash is compared, which keeps rows short;
    unequal hashes agree in it once in 256 times.  There are at most ``n`` pairs, if that is known.
    """
    least = similarity - 4 * (similarity * (1 - similarity) / COORDINATES) ** 0.5

    def close(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8) for c in ("brief_a", "brief_b"))
            same = (a == b).reshape(-1, COORDINATES).mean(1)
            rows = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(same)], ["a", "b", "same"])
            yield rows.filter(pa.array(same >= least))

    own = sets.select(F.col("id").alias("a"), F.col("brief").alias("brief_a"))
    other = sets.select(F.col("id").alias("b"), F.col("brief").alias("brief_b"))
    return dealt(dealt(pairs.join(own, "a"), n).join(other, "b"), n).mapInArrow(close, "a long, b long, same double")


def picked(docs: DataFrame, rows: DataFrame, *ids: str) -> DataFrame:
    """``doc_id, text`` of the documents that the id columns of the stored ``rows`` name.

    Rows that repeat an id count as one document.
    """
    wanted = rows.select(F.explode(F.array(*ids)).alias("doc_id")).distinct()
    wanted = F.broadcast(wanted) if rows.count() <= SHORT_LIST else wanted
    return docs.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets have at least the Jaccard similarity.  Only their texts are fetched."""
    percent = round(similarity * 100)

    def linked(batches):
        known: dict[int, np.ndarray] = {}

        def set_of(id_: int, text) -> np.ndarray:
            if id_ not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[id_] = shingles(text.as_py(), size)
            return known[id_]

        for batch in batches:
            found = []
            for a, b, text_a, text_b in zip(
                batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")
            ):
                own, held = set_of(a, text_a), set_of(b, text_b)
                both = len(np.intersect1d(own, held, assume_unique=True))
                found.append(100 * both >= percent * (len(own) + len(held) - both))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    pairs = stored(pairs.select("a", "b"))
    found = picked(docs, pairs, "a", "b")
    text_a = found.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    text_b = found.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(text_a, "a").join(text_b, "b").mapInArrow(linked, "a long, b long")


def common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common values of every set on the left with every one on the right."""
    sets = left + right
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        both += has[: len(left)] @ has[len(left) :].T
    return both


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """As few links ``row, column`` of the matrix as connect all that it connects."""
    found, open_rows = [], np.ones(linked.shape[0], bool)
    open_columns = np.ones(linked.shape[1], bool)
    for first in range(len(open_rows)):
        queue = [first] if open_rows[first] else []
        open_rows[first] = False
        while queue:
            row = queue.pop()
            for column in np.flatnonzero(linked[row] & open_columns):
                open_columns[column] = False
                found.append((row, column))
                rows = np.flatnonzero(linked[:, column] & open_rows)
                open_rows[rows] = False
                found.extend((r, column) for r in rows)
                queue.extend(rows)
    return found


def compared(members: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links ``a, b`` that connect the similar members of crowded nodes.

    ``members`` has ``node, id, class`` and the node's ``largest`` class, ``n`` members and ``others`` outside that
    class.  Blocks of those others meet blocks of all members in one task each, so rows grow with the members and
    not with their pairs, and a task holds two blocks of sets at most.
    """
    percent = round(similarity * 100)

    def hashed(batches):
        for batch in batches:
            sets = [shingles(t, size).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "set"])

    def links(cell: pa.Table) -> pa.Table:
        sides = [cell.filter(pa.array(cell.column("other").to_numpy() == side)) for side in (True, False)]
        ids = [side.column("id").to_numpy() for side in sides]
        sets = [[np.frombuffer(s, np.uint64) for s in side.column("set").to_pylist()] for side in sides]
        if not all(sets):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = common(*sets).astype(np.int64)
        lengths = [np.array([len(s) for s in side]) for side in sets]
        either = lengths[0][:, None] + lengths[1] - both
        found = np.array(forest(100 * both >= percent * either), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[0][found[:, 0]], "b": ids[1][found[:, 1]]})

    blocks = {c: F.ceil(F.col(c) / BLOCK).cast("int") for c in ("n", "others")}
    members = stored(members)
    place = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = members.select(
        "node", "id", F.lit(False).alias("other"), F.explode(F.sequence(F.lit(0), blocks["others"] - 1)).alias("x"), place(blocks["n"]).alias("y")
    )
    others = members.where(F.col("class") != F.col("largest")).select(
        "node", "id", F.lit(True).alias("other"), place(blocks["others"]).alias("x"), F.explode(F.sequence(F.lit(0), blocks["n"] - 1)).alias("y")
    )
    sets = picked(docs, members, "id").withColumnRenamed("doc_id", "id").mapInArrow(hashed, "id long, set binary")
    return every.unionByName(others).join(sets, "id").groupBy("node", "x", "y").applyInArrow(links, "a long, b long")


def nearest(pairs: DataFrame, sets: DataFrame, similarity: float, n: int) -> tuple[DataFrame, DataFrame]:
    """Of the at most ``n`` likely pairs, those with the most similar sketches for each ``a``, and all others."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("same"), "b"))
    ranked = stored(dealt(likely(pairs, sets, similarity, n).select("a", "b", rank.alias("rank")), n))
    return ranked.where(F.col("rank") <= NEAREST), ranked.where(F.col("rank") > NEAREST)


def unconnected(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that links found so far leave in different classes, with the larger id as ``a``."""
    own = classes.select(F.col("id").alias("a"), F.col("component_id").alias("class_a"))
    other = classes.select(F.col("id").alias("b"), F.col("component_id").alias("class_b"))
    joined = pairs.join(own, "a", "left").join(other, "b", "left")
    apart = joined.where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b"))
    return apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def labelled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, id`` with the ``class`` that links found so far give."""
    return members.join(classes, "id", "left").select("node", "id", F.coalesce("component_id", "id").alias("class"))


def summarised(rows: DataFrame, count: int) -> DataFrame:
    """Per node of ``count`` rows: its ``n`` members, the ``largest`` class, ``others`` outside of it and ``comparisons`` between classes."""
    per_class = dealt(rows.groupBy("node", "class").agg(F.count("*").alias("n")), count)
    nodes = per_class.groupBy("node").agg(
        F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("others"),
        F.max_by("class", "n").alias("largest"),
        ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("comparisons"),
    )
    return dealt(nodes, count)


def ties(classes: DataFrame) -> DataFrame:
    """One link ``a, b`` from every member of a class to its smallest id: they connect what all links found so far do."""
    return classes.select(F.col("id").alias("a"), F.col("component_id").alias("b"))


def gathered(members: DataFrame, links: DataFrame, sets: DataFrame, docs: DataFrame, size: int, similarity: float) -> tuple[DataFrame, list[DataFrame]]:
    """The classes that the links and further leaders in crowded groups of near copies give.

    The pairs that have not been compared yet, as others were nearer, come last.

    Branching can't part near copies.  A crowded node with a tenth of its members or more in one class is such a group.
    Each round, one of those outside that class is compared with all members of other classes than its own.  As
    the nodes of all trees choose for themselves, a few rounds leave few members outside.
    """
    classes, left = stored(connected_components(links)), []
    n = members.count()
    members = dealt(members, n)
    for turn in range(ROUNDS):
        rows = stored(dealt(labelled(members, classes), n))
        groups = summarised(rows, n).where((F.col("comparisons") > COMPARISONS * F.col("n")) & (10 * (F.col("n") - F.col("others")) >= F.col("n")))
        open_ = stored(dealt(rows.join(groups.select("node", "largest"), "node"), n))
        if open_.isEmpty():
            break
        leader = F.min_by(F.struct("id", "class"), F.xxhash64("node", "id", F.lit(turn))).alias("leader")
        leaders = dealt(open_.where(F.col("class") != F.col("largest")).groupBy("node").agg(leader), n)
        stars = dealt(open_.join(leaders, "node"), n).where(F.col("class") != F.col("leader.class"))
        pairs = dealt(stars.select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct(), n)
        first, others = nearest(pairs, sets, similarity, n)
        left.append(others)
        classes = stored(connected_components(ties(classes).unionByName(confirmed(first, docs, size, similarity))))
    return classes, left


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 5,
    similarity: float = 0.8,
    trees: int = 10,
) -> DataFrame:
    """Groups of documents linked by similar sets of ``size``-word shingles.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id`` (the smallest id reachable by links)
    ``, kept`` (whether that is the row's own id).  Texts without words, null ones included, are linked with nothing.

    Equal sets are collapsed first.  Every tree branches the others by chosen minwise hashes until few
    share a node, and small nodes are compared exhaustively.  A pair at the threshold is lost on one path more often
    the deeper it gets, so crowded nodes go on in several subtrees.  With ten trees and a similarity of 0.8 or more,
    all of them together miss such a pair with a probability under 0.001 at any depth.

    Large groups of near copies cannot be branched apart.  Links found so far give classes, and only members of
    different classes are compared, as other links could not change the result.  Before all such members
    of a node are, each is compared with leaders of the node, which gather most of such a group in one class.
    """
    docs = texts(docs, doc_id, text)
    sketched = stored(sketches(docs, size))
    named = sketched.where("n_shingles > 0 and doc_id is not null")
    sets = stored(
        named.groupBy("set_hash", "sketch").agg(F.min("doc_id").alias("id")).withColumn("brief", brief(F.col("sketch")))
    )

    rows = grown(sets.select(F.array(F.lit(0).cast("long")).alias("nodes"), "id", "sketch"), similarity, STEP, trees)
    shared = rows.groupBy("node").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(rows.join(shared, "node"))
    stars = members.where("id > leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    first, others = nearest(stars, sets, similarity, members.count())
    links = confirmed(first, docs, size, similarity)
    classes, left = gathered(members.where("n > 2").select("node", "id"), links, sets, docs, size, similarity)
    open_ = members.where("n > 2").select("node", "id")
    # A document may meet a further leader in no other node, so what is still unconnected is compared too.
    listed, crowded = [unconnected(reduce(DataFrame.unionByName, left, others), classes)], []
    for level in range(STEP, LEVELS + 1, STEP):
        rows = stored(labelled(open_, classes))
        count = rows.count()
        rows = dealt(rows, count)
        nodes = summarised(rows, count)
        few = (F.col("comparisons") <= COMPARISONS * F.col("n")) | F.lit(level == LEVELS)
        sized = stored(nodes.where("comparisons > 0").withColumn("few", few))
        small = dealt(rows.join(sized.where("few"), "node"), count)
        sparse = F.col("comparisons") <= LISTED * F.col("n")
        crowded.append(small.where(~sparse))
        left, right = (small.where(sparse).select("node", F.col("id").alias(i), F.col("class").alias(c)) for i, c in ("ax", "by"))
        pairs = left.join(right, "node").where("x < y")
        listed.append(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        large = sized.where("not few")
        if large.isEmpty():
            break
        nodes_of = rows.join(large, "node").groupBy("id").agg(F.collect_list("node").alias("nodes"))
        open_ = grown(nodes_of.join(sets.select("id", "sketch"), "id"), similarity, STEP, further_subtrees(similarity)).distinct()
    pairs = likely(reduce(DataFrame.unionByName, listed).distinct(), sets, similarity)
    more = confirmed(pairs, docs, size, similarity).unionByName(
        compared(reduce(DataFrame.unionByName, crowded), docs, size, similarity)
    )

    found = connected_components(ties(classes).unionByName(more))
    final = sets.join(found, "id", "left").select("set_hash", F.coalesce("component_id", "id").alias("component_id"))
    joined = sketched.drop("sketch").join(final, "set_hash", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
