"""Packing documents, in order, into training sequences of limited length."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from holdings_engine.llm import tokenizer
from holdings_engine.llm.tables import texts

# Tokens whose cuts are chosen together.
STRETCH = 1 << 18


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Where to cut tokens 0 to ``places[-1]`` into windows of at most ``size`` at the least total cost.

    ``places`` are the allowed cuts, in order, at most ``size`` apart; the last one is always used.  A window
    costs its padding up to ``size`` plus the penalty of the cut that ends it.  As padding is linear in the
    window's start, the best start for each end is the minimum of ``cost + place`` over the reachable places,
    which a monotone queue hands over in constant time.
    """
    at, fine = [0, *places.tolist()], [0.0, *penalties.tolist()]
    before = [0] * len(at)
    queue = deque([(0.0, 0, 0)])  # cost plus place, place, index
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - size:
            queue.popleft()
        least, _, before[j] = queue[0]
        value = least + size + fine[j]  # cost of ending a window here, plus here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, size: int, inside: float, within: float):
    """Places after documents (free), after sentences (``inside``) and, in long sentences, between words (``within``)."""
    fine = np.full(len(ids) + 1, np.inf)
    fine[np.flatnonzero(ends[ids]) + 1] = inside
    fine[doc_ends] = 0
    places = np.flatnonzero(fine < np.inf)
    places = places[places > 0]
    step = max(1, size // 64)
    gaps = np.flatnonzero(np.diff(np.r_[0, places]) > step)
    if len(gaps):
        first = np.r_[0, places][gaps]
        extra = np.concatenate([np.arange(a + step, b, step) for a, b in zip(first.tolist(), places[gaps].tolist())])
        fine[extra] = within
        places = np.union1d(places, extra)
    return places, fine[places]


def packed(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 1024,
    end_id: int = 0,
    sentence_penalty: float = 1.0,
    word_penalty: float = 4.0,
    folder: str | None = None,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens.

    Every document is encoded whole and followed by ``end_id``; null counts as the empty text.  Returns
    ``doc_id, start`` (tokens of the document before the piece)``, length, ids`` (binary, little-endian unsigned
    32-bit)``, doc_tokens, sequence_id, offset``.  Every token lies in exactly one piece.

    Each task packs the rows that it reads, in their order, so nothing is shuffled.  Cuts minimise padding
    plus penalties: cutting between documents is free, after a sentence it costs ``sentence_penalty``, inside
    a long sentence ``word_penalty`` (in tokens of padding).  What is left at a task's end is cut into
    powers of two, the lengths that need no padding.  Rows that share an id are packed each for itself.
    """
    folder = folder or tokenizer.default_folder()

    def pieces(window_ends: np.ndarray, held: list, first_sequence: int) -> pa.RecordBatch:
        """Every document's part of every window; ``held`` has the id, tokens, start and total of each."""
        sizes = np.array([len(x[1]) for x in held])
        doc_ends = np.cumsum(sizes)
        ends = np.union1d(window_ends, doc_ends[doc_ends <= window_ends[-1]])
        begins = np.r_[0, ends[:-1]]
        doc, window = np.searchsorted(doc_ends, begins, "right"), np.searchsorted(window_ends, begins, "right")
        doc_begin, window_begin = (doc_ends - sizes)[doc], np.r_[0, window_ends[:-1]][window]
        parts = [held[d][1][a:b].tobytes() for d, a, b in zip(doc.tolist(), (begins - doc_begin).tolist(), (ends - doc_begin).tolist())]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([held[d][0] for d in doc.tolist()], pa.int64()),
                "start": begins - doc_begin + np.array([x[2] for x in held], np.int64)[doc],
                "length": ends - begins,
                "ids": pa.array(parts, pa.binary()),
                "doc_tokens": np.array([x[3] for x in held], np.int64)[doc],
                "sequence_id": first_sequence + window,
                "offset": begins - window_begin,
            }
        )

    def pack(batches):
        ends = tokenizer.sentence_ends(folder)
        sequence, held, total = TaskContext.get().partitionId() << 32, [], 0

        def cut(last: bool) -> tuple[np.ndarray, int]:
            doc_ends = np.cumsum([len(x[1]) for x in held])
            places, fine = allowed_cuts(np.concatenate([x[1] for x in held]), doc_ends, ends, size, sentence_penalty, word_penalty)
            cuts = best_cuts(places, fine, size)
            if last:
                rest, at = cuts[-1] - (cuts[-2] if len(cuts) > 1 else 0), cuts.pop()
                at -= rest
                for k in reversed(range(size.bit_length())):
                    if rest >> k & 1:
                        cuts.append(at := at + (1 << k))
            elif len(cuts) > 1:
                cuts.pop()
            return np.array(cuts, np.int64), len(cuts)

        for batch in batches:
            for doc, body in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokenizer.encode(body.as_py() or "", folder), np.uint32(end_id)).astype("<u4")
                held.append((doc, ids, 0, len(ids)))
                total += len(ids)
                if total < STRETCH:
                    continue
                cuts, n = cut(last=False)
                yield pieces(cuts, held, sequence)
                sequence, done = sequence + n, int(cuts[-1])
                while held and done >= len(held[0][1]):
                    done -= len(held.pop(0)[1])
                if done:
                    held[0] = (held[0][0], held[0][1][done:], held[0][2] + done, held[0][3])
                total = sum(len(x[1]) for x in held)
        if held:
            yield pieces(cut(last=True)[0], held, sequence)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return texts(docs, doc_id, text).mapInArrow(pack, schema)
