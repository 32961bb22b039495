"""Repeated byte strings, found in a suffix array that is sorted in range-partitioned buckets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm.passages import (
    by_document,
    covered,
    flushed,
    gathered,
    mixed,
    repeated_runs,
    rolling,
    spots,
    spread,
)
from holdings_engine.llm.tables import shuffle_partitions, stored, texts

# A 64-bit token for every byte value.
BYTE_TOKENS = mixed(np.arange(1, 257, dtype=np.uint64))

# Bytes of a bucket that are sorted at a time.
SLICE = 1 << 21


def byte_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_TOKENS[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(t) for t in texts], np.int64)


def equal_suffixes(letters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort: an order of the suffixes, and where in it a new string begins.

    All suffixes are ordered by their first letter; only those that tie go on to the next one.  Ties
    in every letter keep their given order.
    """
    order = np.argsort(letters[0], kind="stable")
    new = np.r_[True, np.diff(letters[0][order]) != 0] if len(order) else np.empty(0, bool)
    for letter in letters[1:]:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        group = np.cumsum(new)[tied]
        inner = np.lexsort((letter[order[tied]], group))
        order[tied] = order[tied][inner]
        value = letter[order[tied]]
        new[tied] |= np.r_[True, (np.diff(value) != 0)] if len(tied) else new[tied]
    return order, new


def later_copies(docs: DataFrame, length: int) -> DataFrame:
    """Documents whose whole text, of ``length`` bytes at least, is also that of one with a smaller id: ``doc_id, n_bytes``."""
    known = docs.where("doc_id is not null").select("doc_id", F.octet_length("text").alias("n_bytes"), F.unhex(F.md5("text")).alias("hash"))
    known = stored(known.where(F.col("n_bytes") >= length))
    firsts = known.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return stored(known.join(firsts, "hash").where("doc_id > first").select("doc_id", "n_bytes"))


def repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Strings of ``length`` UTF-8 bytes that also start earlier: ``doc_id`` and lists ``first, last`` of their starts.

    Earlier means in a document with a smaller id, or further ahead in the same one.  In a whole copy of an earlier
    document every string starts earlier, so only the first of equal documents is sorted.  Only stretches
    whose anchor repeats take part (see ``passages``).  Spark samples splitters and range-partitions them
    by their leading token, the anchor, and then by document, so that a string which very many
    documents share is spread over several buckets.  Each bucket sorts its suffixes, in slices of limited
    size.  The first and last leading tokens of a slice can go on in the neighbouring one: the earliest suffix of
    each string there is compared once more across the boundaries.  A letter is a 64-bit hash of half the string.
    """
    docs = texts(docs, doc_id, text)
    parts = shuffle_partitions(docs.sparkSession)
    gram, half = max(1, length * 9 // 25), (length + 1) // 2
    copies = later_copies(docs, length)
    runs = repeated_runs(docs, byte_tokens, length, gram).join(copies, "doc_id", "left_anti")

    def stretches(batches):
        for batch in batches:
            some = batch.filter(pa.compute.and_(batch.column("first").is_valid(), batch.column("text").is_valid()))
            held = {"gram": [], "doc_id": [], "first": [], "stretch": []}
            texts_ = some.column("text").cast(pa.binary()).to_pylist()
            for doc, body, first, last, key in zip(some.column("doc_id"), texts_, *(some.column(k) for k in ("first", "last", "gram"))):
                starts = first.values.to_numpy()
                held["gram"].append(key.values.to_numpy())
                held["doc_id"].append(np.full(len(starts), doc.as_py(), np.int64))
                held["first"].append(starts)
                held["stretch"] += [body[a : b + length] for a, b in zip(starts.tolist(), last.values.to_pylist())]
            if held["first"]:
                yield pa.RecordBatch.from_pydict(
                    {k: pa.array(v if k == "stretch" else np.concatenate(v)) for k, v in held.items()}
                )

    def slices(batches):
        """The stretches of a bucket in the order of their leading tokens, a few million bytes at a time."""
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("gram", "ascending"), ("doc_id", "ascending"), ("first", "ascending")])
        held = np.cumsum(pa.compute.binary_length(table.column("stretch")).to_numpy(), dtype=np.int64) // SLICE
        bounds = np.r_[0, np.flatnonzero(np.diff(held)) + 1, len(held)].tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield from compared(table.slice(a, b - a))

    def compared(table):
        key, doc, first = (table.column(k).to_numpy() for k in ("gram", "doc_id", "first"))
        in_order = np.lexsort((first, doc))
        key, doc, first = key[in_order], doc[in_order], first[in_order]
        stretch = table.column("stretch").take(pa.array(in_order)).to_pylist()
        edge = (key == key.min()) | (key == key.max())
        tokens, sizes = byte_tokens(stretch)
        begin = np.cumsum(sizes) - sizes
        windows = np.maximum(sizes - length + 1, 0)
        at = spread(begin, begin + windows - 1)
        owner = np.repeat(np.arange(len(sizes)), windows)
        start = (first[owner] + (at - begin[owner])).astype(np.int32)
        letter = rolling(tokens, half)
        front, back = letter[at], letter[at + length - half]
        order, new = equal_suffixes([front, back])
        head = np.flatnonzero(new)
        leader = np.repeat(order[head], np.diff(np.r_[head, len(order)]))
        later = np.zeros(len(order), bool)
        later[order] = (doc[owner[order]] != doc[owner[leader]]) | (start[order] != start[leader])
        settled = np.flatnonzero(later)
        if len(settled):
            breaks = np.flatnonzero((np.diff(owner[settled]) != 0) | (np.diff(start[settled]) != 1))
            a, b = settled[np.r_[0, breaks + 1]], settled[np.r_[breaks, len(settled) - 1]]
            yield doc[owner[a]], start[a], start[b], np.zeros(len(a), np.int64), np.ones(len(a), bool)
        open_ = np.flatnonzero(~later & edge[owner])
        node = mixed(front[open_] ^ mixed(back[open_])).view(np.int64)
        yield doc[owner[open_]], start[open_], start[open_], node, np.zeros(len(open_), bool)

    def buckets(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        yield from flushed(
            (
                (mixed(np.where(settled, doc, node).view(np.uint64)) % np.uint64(parts)).astype(np.int32),
                {"doc": doc, "first": first, "last": last, "node": node, "settled": settled},
            )
            for doc, first, last, node, settled in slices(held)
        )

    def boundaries(batches):
        doc, first, last, node, settled = gathered(batches, ["doc", "first", "last", "node", "settled"])
        settled = settled.astype(bool)
        open_ = np.flatnonzero(~settled)
        order = open_[np.lexsort((first[open_], doc[open_], node[open_]))]
        if len(order):
            head = np.flatnonzero(np.r_[True, np.diff(node[order]) != 0])
            leader = order[np.repeat(head, np.diff(np.r_[head, len(order)]))]
            settled[order] = (doc[order] != doc[leader]) | (first[order] != first[leader])
        yield from flushed([spots(parts, doc[settled], {"first": first[settled], "last": last[settled]})])

    joined = docs.join(runs, "doc_id", "left").select("doc_id", "text", "first", "last", "gram")
    suffixes = joined.mapInArrow(stretches, "gram long, doc_id long, first int, stretch binary")
    lists = "part int, doc array<long>, first array<int>, last array<int>, node array<long>, settled array<boolean>"
    sorted_ = suffixes.repartitionByRange(parts, "gram", "doc_id", "first").mapInArrow(buckets, lists)
    found = sorted_.repartitionById(parts, F.col("part")).mapInArrow(
        boundaries, "part int, doc array<long>, first array<int>, last array<int>"
    )
    whole = copies.select("doc_id", F.array(F.lit(0)).alias("first"), F.array((F.col("n_bytes") - length).cast("int")).alias("last"))
    return by_document(found, "first", "last").unionByName(whole)


def without_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Every document without the bytes that an earlier string of ``length`` bytes already has.

    Returns one row per row of ``docs``: ``doc_id, kept`` (binary, as a cut can fall inside a character),
    ``n_bytes, n_removed, n_spans`` (removed stretches).  Null counts as the empty text.  Rows without an id are
    compared with nothing.  Ids should be unique: rows that share an id are cut at the same places.
    """
    full = texts(docs, doc_id, text)

    def cut(batches):
        for batch in batches:
            bodies = batch.column("text").cast(pa.binary()).to_pylist()
            out = {"doc_id": batch.column("doc_id"), "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for body, first, last in zip(bodies, batch.column("first"), batch.column("last")):
                body, removed, spans = body or b"", 0, 0
                out["n_bytes"].append(len(body))
                if first.is_valid:
                    gone = covered(len(body), spread(first.values.to_numpy(), last.values.to_numpy()), length)
                    removed, spans = int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())
                    body = np.frombuffer(body, np.uint8)[~gone].tobytes()
                for k, v in (("kept", body), ("n_removed", removed), ("n_spans", spans)):
                    out[k].append(v)
            out["kept"] = pa.array(out["kept"], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    joined = full.join(repeated_bytes(docs, doc_id, text, length), "doc_id", "left").select("doc_id", "text", "first", "last")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
