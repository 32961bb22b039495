"""Merkle manifest of a dataset: a hash tree per source, kept as postorder logs, with a proof for every row."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from holdings_engine.llm.tables import shuffle_partitions, stored

# Nodes that share a parent.
RUN = 3
# Levels that one builder completes, and the leaves below it.
LEVELS = 7
BLOCK = RUN**LEVELS


def field(value: Column) -> Column:
    """``-`` for null, else the number of UTF-8 bytes, a colon and the value as text: no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """The digest of a row with these values, as lower-case hex like every digest here."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while RUN**levels < leaves:
        levels += 1
    return levels


def postorder(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree of so many levels in the order in which they are completed, the root last."""
    log: list[str] = []
    open_: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        open_[level].append(node)
        if level < levels and len(open_[level]) == RUN:
            close(level)

    def close(level: int) -> None:
        run, open_[level] = open_[level], []
        add(level + 1, digest(run))

    for node in leaves:
        add(0, node)
    for level in range(levels):
        if open_[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Where a node lies in the postorder log of a tree with so many leaves, all counted from 0.

    Before it are the nodes of its own and lower levels up to its last leaf, and higher nodes that end further ahead.
    """
    lower = sum(min((index + 1) * RUN ** (level - k), -(-leaves // RUN**k)) for k in range(level + 1))
    higher, above = 0, index // RUN
    while above:
        higher, above = higher + above, above // RUN
    return lower + higher - 1


@lru_cache(maxsize=256)
def addresses(leaves: int, levels: int) -> list[list[tuple[list[int], list[int]]]]:
    """For every level and node, the log positions of its siblings to the left and to the right."""
    found = []
    for level in range(levels):
        size = -(-leaves // RUN**level)
        places = [position(level, k, leaves) for k in range(size)]
        runs = [(k, k - k % RUN, min(size, k - k % RUN + RUN)) for k in range(size)]
        found.append([(places[a:k], places[k + 1 : b]) for k, a, b in runs])
    return found


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``place`` (from 0) within the row's ``tree`` and the tree's ``size``; rows are ordered by ``key``, then ``leaf``.

    Rows are range-partitioned by tree and key, so a tree of any size is spread over tasks that each number their part.
    """
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("key"), F.asc("leaf")]
    sorted_ = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()
    tagged = stored(sorted_.select("*", F.shiftright(at, 33).alias("part"), at.alias("at")))
    parts = tagged.groupBy("tree", "part").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select(
        F.col("tree").alias("tree_"), F.col("part").alias("part_"), (before - F.col("begin")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    joined = tagged.join(parts, F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("part") == F.col("part_")))
    return joined.select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def built(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of each tree's nodes (``tree, size, place, leaf`` and any others), each with the log of its subtree.

    Returns ``tree, size, block, rows, log``.  A block holds ``BLOCK`` nodes at most, however large its tree is.
    """

    def logs(batches):
        for batch in batches:
            found = []
            for size, rows in zip(batch.column("size").to_pylist(), batch.column("rows")):
                found.append(postorder(rows.values.field("leaf").to_pylist(), LEVELS if size > BLOCK else height(size)))
            yield batch.append_column("log", pa.array(found, pa.list_(pa.string())))

    others = [c for c in nodes.columns if c not in ("tree", "size", "place")]
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *others))).alias("rows")
    )
    schema = StructType([*blocks.schema.fields, StructField("log", ArrayType(StringType()))])
    return stored(blocks.mapInArrow(logs, schema))


def tree_layers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, then those over their roots, and so on until every tree has one root."""
    layers = [built(nodes)]
    while not (open_ := layers[-1].where(F.col("size") > BLOCK)).isEmpty():
        layers.append(
            built(open_.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.element_at("log", -1).alias("leaf")))
        )
    return layers


def roots(layers: list[DataFrame]) -> DataFrame:
    """``tree, leaf``: the root of every tree."""
    tops = [layer.where(F.col("size") <= BLOCK).select("tree", F.element_at("log", -1).alias("leaf")) for layer in layers]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


# For every level upwards, the digests to the left and to the right.
PATH = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def with_paths(blocks: DataFrame) -> DataFrame:
    """Every row of the blocks with its ``path`` of siblings up to the block's root, and the block's other columns."""

    def siblings(batches):
        for batch in (b.slice(k, 1) for b in batches for k in range(b.num_rows)):
            size, log = batch.column("size")[0].as_py(), batch.column("log")[0].as_py()
            rows = batch.column("rows").flatten()
            found = [
                [{"left": "".join(log[k] for k in a), "right": "".join(log[k] for k in b)} for a, b in level]
                for level in addresses(len(rows), LEVELS if size > BLOCK else height(size))
            ]
            paths = [[level[k // RUN**up] for up, level in enumerate(found)] for k in range(len(rows))]
            same = batch.drop_columns(["rows", "log"]).take(pa.array([0] * len(rows)))
            yield same.append_column("row", rows).append_column("path", pa.array(paths, path_type))

    path_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    row = StructField("row", blocks.schema["rows"].dataType.elementType)
    schema = StructType([*blocks.drop("rows", "log").schema.fields, row, StructField("path", PATH)])
    return blocks.mapInArrow(siblings, schema)


def extended(layers: list[DataFrame], roots_: DataFrame) -> DataFrame:
    """Rows of the lowest layer, as ``row``, with their path upwards; ``roots_`` has each ``tree``'s own ``path`` and others.

    From the top, every block takes over the path of its root, which is a row of the layer above it.
    """
    others = [c for c in roots_.columns if c not in ("tree", "path")]

    def continued(blocks: DataFrame, above: DataFrame) -> DataFrame:
        renamed = above.select(F.col("tree").alias("tree_"), F.col("block").alias("block_"), F.col("path").alias("above"), *others)
        same = F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("block") == F.col("block_"))
        return blocks.join(renamed, same).drop("tree_", "block_")

    single = roots_.withColumn("block", F.lit(0).cast("long"))
    rows = None
    for layer in reversed(layers):
        blocks = continued(layer.where(F.col("size") <= BLOCK), single)
        if rows is not None:
            upper = stored(rows.withColumn("block", F.col("row.place")).drop("row"))
            blocks = blocks.unionByName(continued(layer.where(F.col("size") > BLOCK), upper))
        rows = with_paths(blocks).select("tree", "row", F.concat("path", "above").alias("path"), *others)
    return rows


def proofs(rows: DataFrame) -> DataFrame:
    """The rows (``tree, key, leaf`` and any others) with their tree's ``subroot``, the ``root`` over all trees and their ``path``.

    ``path`` holds each level's siblings, as digests to the left and to the right.
    """
    layers = tree_layers(numbered(rows))
    top = tree_layers(numbered(roots(layers).select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("key"), "leaf")))
    start = roots(top).select("tree", F.col("leaf").alias("root"), F.array().cast(PATH).alias("path"))
    subroots = extended(top, start).select(F.col("row.key").alias("tree"), F.col("row.leaf").alias("subroot"), "root", "path")
    others = [F.col(f"row.{c}") for c in rows.columns if c != "tree"]
    return extended(layers, subroots).select("tree", *others, "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a path, upwards and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda run: F.concat(run["left"], run["right"]))), 256)


def audited(docs: DataFrame, received: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """Checks ``received``, a copy of ``docs``, against the manifest of ``docs``.

    Returns one row per row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.  Each
    ``group`` (null is one) is a tree of its rows in the order of ``key``, and the trees' roots in the order of
    ``group`` are the leaves of the last one.  ``columns`` are what a leaf covers.  ``folded_root`` follows from the received
    row and the original siblings; a row that was not received has none and is not verified.  Keys should be unique:
    rows of ``docs`` that repeat one are leaves of their own, but of the received ones only one counts.
    """
    covered = [F.col(f"`{c}`") for c in columns]
    own = docs.select(F.col(f"`{group}`").alias("tree"), F.col(f"`{key}`").alias("key"), leaf(*covered).alias("leaf"))
    copies = received.select(F.col(f"`{key}`").alias("key_"), leaf(*covered).alias("found")).groupBy("key_").agg(F.min("found").alias("found"))
    rows = proofs(own.join(copies, F.col("key").eqNullSafe(F.col("key_")), "left").drop("key_"))
    checked = rows.withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return checked.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
