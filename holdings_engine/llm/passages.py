"""Finding repeated stretches of tokens in a corpus without sending every position through a shuffle.

A *gram* is a few consecutive tokens.  Of the grams inside a window of ``length`` tokens, the one with the
smallest hash is the window's anchor.  Equal windows have equal anchors at equal offsets, so a window can
only repeat if its anchor's gram does.  Neighbouring windows mostly share their anchor, which leaves one
anchor for about ``(length - gram) / 2`` positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm.tables import shuffle_partitions

# Bytes of text handled at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 18
# Entries a task gathers before it sends them on.
FLUSH = 1 << 21


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with well spread bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def rolling(tokens: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive tokens (64-bit values)."""
    if len(tokens) < length:
        return np.empty(0, np.uint64)
    done, found, block, size, rest = 0, None, tokens, 1, length
    while rest:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        if rest & 1:
            n = len(tokens) - done - size + 1
            found = block[:n] if found is None else found[:n] * factor + block[done : done + n]
            done += size
        rest >>= 1
        if rest:
            block = block[:-size] * factor + block[size:]
            size *= 2
    return mixed(found)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchored_runs(tokens: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: first start, last start, hash of the anchor's gram, and whether it repeats.

    ``tokens`` holds several documents of ``sizes`` tokens one after another; no window spans two of them.  In a
    stretch of one repeated token every window has an anchor of its own, all with the same gram: such neighbours are one run.
    """
    n = len(tokens) - length + 1
    nothing = np.empty(0, np.int64)
    if n <= 0:
        return nothing, nothing, nothing.view(np.uint64), nothing.astype(bool)
    grams = rolling(tokens, gram)
    packed = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_minimum(packed, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(doc[:n] == doc[length - 1 :])
    anchors = anchors[starts]
    if not len(starts):
        return nothing, nothing, nothing.view(np.uint64), nothing.astype(bool)
    turn = np.flatnonzero(np.diff(anchors))
    first, last = np.r_[0, turn + 1], np.r_[turn, len(starts) - 1]
    key = grams[anchors[first]]
    new = np.r_[True, (np.diff(key) != 0) | (starts[first[1:]] != starts[last[:-1]] + 1)]
    begin = np.flatnonzero(new)
    joined = np.diff(np.r_[begin, len(new)])
    return starts[first[begin]], starts[last[begin + joined - 1]], key[begin], joined > 1


def in_chunks(ids: list, texts: list[bytes]) -> Iterator[tuple[list, list[bytes]]]:
    """The documents in groups of about CHUNK bytes; a longer one comes alone."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > CHUNK:
            yield ids[first:i], texts[first:i]
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield ids[first:], texts[first:]


def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of the rows that have both."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary())
        present = pa.compute.and_(ids.is_valid(), texts.is_valid())
        yield from in_chunks(ids.filter(present).to_pylist(), texts.filter(present).to_pylist())


def dealt(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part: its entries, as a list in every column."""
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    offsets = pa.array(np.r_[first, len(part)].astype(np.int32))
    lists = {k: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(parts.astype(np.int32)), **lists})


def gathered(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """All entries of the lists in a partition, one array per column."""
    held = [[batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in names] for batch in batches]
    return [np.concatenate(x) for x in zip(*held)] if held else [np.empty(0, np.int64) for _ in names]


def flushed(entries: Iterable[tuple[np.ndarray, dict[str, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """Gathers (part, columns) entries and deals them out a few million at a time."""
    held: list[tuple[np.ndarray, dict[str, np.ndarray]]] = []

    def out() -> pa.RecordBatch:
        return dealt(np.concatenate([p for p, _ in held]), {k: np.concatenate([c[k] for _, c in held]) for k in held[0][1]})

    for entry in entries:
        if len(entry[0]):
            held.append(entry)
        if sum(len(p) for p, _ in held) >= FLUSH:
            yield out()
            held = []
    if held:
        yield out()


def spots(parts: int, doc: np.ndarray, values: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Entries about documents, with the part that gathers each document."""
    return (mixed(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int32), {"doc": doc, **values}


def by_document(entries: DataFrame, *names: str) -> DataFrame:
    """One row per document with all its entries: ``doc_id`` and a list for every name; the lists match each other."""

    def gather(batches):
        doc, *values = gathered(batches, ["doc", *names])
        if len(doc):
            order = np.argsort(doc, kind="stable")
            ids, first = np.unique(doc[order], return_index=True)
            offsets = pa.array(np.r_[first, len(doc)].astype(np.int32))
            lists = {k: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for k, v in zip(names, values)}
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids), **lists})

    schema = "doc_id long, " + ", ".join(f"{k} {dict(entries.dtypes)[k]}" for k in names)
    return entries.repartitionById(shuffle_partitions(entries.sparkSession), F.col("part")).mapInArrow(gather, schema)


def repeated_runs(docs: DataFrame, tokens: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], length: int, gram: int) -> DataFrame:
    """Runs of windows whose anchor's gram occurs more than once: ``doc_id`` and lists ``first, last, gram``.

    ``tokens`` turns texts into the 64-bit tokens of all of them and the number of each.
    """
    parts = shuffle_partitions(docs.sparkSession)

    def anchors(batches):
        def entries():
            for ids, texts in documents(batches):
                values, sizes = tokens(texts)
                first, last, key, often = anchored_runs(values, sizes, length, gram)
                ends = np.cumsum(sizes)
                at = np.searchsorted(ends, first, side="right")
                begin = (ends - sizes)[at]
                yield (key % np.uint64(parts)).astype(np.int32), {
                    "gram": key.view(np.int64),
                    "doc": np.array(ids, np.int64)[at],
                    "first": (first - begin).astype(np.int32),
                    "more": (last - first).astype(np.int32),
                    "often": often,
                }

        yield from flushed(entries())

    def repeated(batches):
        gram_, doc, first, more, often = gathered(batches, ["gram", "doc", "first", "more", "often"])
        order = np.argsort(gram_)
        same = np.diff(gram_[order]) == 0
        again = order[np.r_[same, False] | np.r_[False, same] | often[order].astype(bool)] if len(order) else order
        last = first[again] + more[again]
        yield from flushed([spots(parts, doc[again], {"first": first[again], "last": last, "gram": gram_[again]})])

    sent = docs.mapInArrow(anchors, "part int, gram array<long>, doc array<long>, first array<int>, more array<int>, often array<boolean>")
    found = sent.repartitionById(parts, F.col("part")).mapInArrow(
        repeated, "part int, doc array<long>, first array<int>, last array<int>, gram array<long>"
    )
    return by_document(found, "first", "last", "gram")


def spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Every number of the ranges from ``first`` to ``last``, range after range."""
    sizes = last - first + 1
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` tokens lie in one of the windows."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, np.minimum(starts, n), 1)
    np.add.at(edge, np.minimum(starts + length, n), -1)
    return np.cumsum(edge[:n]) > 0
