"""How many tokens each section of a document takes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm import tokenizer
from holdings_engine.llm.tables import texts


def lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    r"""The lines of every text as sections: ``doc_id, text, sections`` with ``start`` and ``end`` in code points.

    A line includes the ``\n`` that ends it.  Null and empty texts have no section.
    """
    full = texts(docs, doc_id, text)

    def spans(batches):
        for batch in batches:
            bodies = batch.column("text").to_pylist()
            sizes = [[len(x) for x in (body or "").split("\n")] for body in bodies]
            ends = [np.cumsum([n + 1 for n in s[:-1]] + ([s[-1]] if s[-1] else []), dtype=np.int64) for s in sizes]
            flat = np.concatenate([np.empty(0, np.int64), *ends])
            begins = np.concatenate([np.empty(0, np.int64), *(np.r_[0, e[:-1]] if len(e) else e for e in ends)])
            offsets = pa.array(np.cumsum([0, *map(len, ends)]).astype(np.int32))
            both = pa.StructArray.from_arrays([pa.array(begins), pa.array(flat)], ["start", "end"])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "sections": pa.ListArray.from_arrays(offsets, both)}
            )

    return full.mapInArrow(spans, "doc_id long, text string, sections array<struct<start:long,end:long>>")


def tokens_by_section(marked: DataFrame, crossing: str = "first", folder: str | None = None) -> DataFrame:
    """Tokens of each section: ``doc_id, section`` (from 0)``, start, end, n_tokens``.

    ``marked`` has ``doc_id, text, sections``: an array of ``start`` and ``end`` in code points, in order and not
    overlapping.  Each text is encoded once, as a whole, and the tokens' spans are joined to the
    sections' intervals.  A token that crosses a boundary counts once: with ``crossing="first"`` for the section
    that has its first byte, with ``crossing="most"`` for the one that has most of its bytes, the earlier one
    of two with equally many.  Tokens outside all sections are not counted.  Rows with a null id, text or sections give none.
    """
    if crossing not in ("first", "most"):
        raise ValueError(f"unknown rule for crossing tokens: {crossing}")
    folder = folder or tokenizer.default_folder()

    def count(batches):
        sizes = tokenizer.piece_sizes(folder)
        for batch in batches:
            out = {k: [] for k in ("doc_id", "section", "start", "end", "n_tokens")}
            for doc, body, sections in zip(*(batch.column(k) for k in ("doc_id", "text", "sections"))):
                if not (sections.is_valid and body.is_valid and len(sections)):
                    continue
                text = body.as_py()
                start, end = (sections.values.field(k).to_numpy() for k in ("start", "end"))
                raw = np.frombuffer(text.encode(), np.uint8)
                place = np.r_[np.flatnonzero((raw & 0xC0) != 0x80), len(raw)]  # byte where each character begins
                first, last = place[np.minimum(start, len(place) - 1)], place[np.minimum(end, len(place) - 1)]
                token_end = np.cumsum(sizes[tokenizer.encode(text, folder)])
                token = np.r_[0, token_end[:-1]] if len(token_end) else token_end
                at = np.searchsorted(first, token, "right") - 1
                inside = (at >= 0) & (token < last[at])
                if crossing == "most":
                    for i in np.flatnonzero((token_end > last[at]) | ~inside).tolist():
                        shares = np.minimum(last, token_end[i]) - np.maximum(first, token[i])
                        at[i], inside[i] = int(shares.argmax()), shares.max() > 0
                out["doc_id"].append(np.full(len(start), doc.as_py(), np.int64))
                out["section"].append(np.arange(len(start)))
                out["start"].append(start)
                out["end"].append(end)
                out["n_tokens"].append(np.bincount(at[inside], minlength=len(start)))
            if out["doc_id"]:
                yield pa.RecordBatch.from_pydict({k: np.concatenate(v).astype(np.int64) for k, v in out.items()})

    named = marked.where(F.col("doc_id").isNotNull()).select("doc_id", "text", "sections")
    return named.mapInArrow(count, "doc_id long, section long, start long, end long, n_tokens long")
