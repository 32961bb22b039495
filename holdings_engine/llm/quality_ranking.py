"""Text quality by Bradley-Terry ranking: scores learned from pairs of a better and a worse document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine.llm.tables import stored, texts
from holdings_engine.operators.ordering import with_position

# Kinds of characters: four of letters and spaces, digits, and the rest by code point.
KINDS = 32
LOWER, UPPER, OTHER_LETTER, SPACE, BREAK, DIGIT = range(6)
# Characters that are looked at together.
PIECE = 1 << 18
WORD_FEATURES = 4
SIZE = KINDS * KINDS + WORD_FEATURES
# Weight of the squared weights against the likelihood, which keeps rare features from deciding alone.
PENALTY = 0.002


def kind(char: str) -> int:
    for found, test in ((LOWER, str.islower), (UPPER, str.isupper), (OTHER_LETTER, str.isalpha), (DIGIT, str.isdigit)):
        if test(char):
            return found
    if char.isspace():
        return BREAK if char == "\n" else SPACE
    return DIGIT + 1 + ord(char) % (KINDS - DIGIT - 1)


KIND = np.array([kind(chr(c)) for c in range(1 << 16)], np.uint8)


def features(text: str) -> np.ndarray:
    """What a text looks like: how often each kind of character follows each other, and how its words repeat.

    Frequencies are on a log scale, so that a short stretch of junk in a long text still counts.  The whole text is
    read, in pieces; an empty one has only zeros.
    """
    follows, words = np.zeros(KINDS * KINDS), np.zeros(WORD_FEATURES)
    n_words = 0
    for begin in range(0, len(text), PIECE):
        piece = text[max(0, begin - 1) : begin + PIECE]
        points = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        kinds = KIND[np.minimum(points, len(KIND) - 1)].astype(np.int64)
        follows += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        found = piece.split()
        n_words += len(found)
        again = sum(a == b for a, b in zip(found, found[1:]))
        words += again, len(set(found)), sum(len(w) > 20 for w in found), sum(len(w) for w in found) / 10
    return np.r_[np.log1p(1000 * follows / max(1, len(text))), words / max(1, n_words)].astype(np.float32)


@dataclass
class Ranking:
    """Learned feature weights, and the score that parts good texts from others."""

    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, 0.5 at the threshold."""
        return 1 / (1 + np.exp(np.clip(self.threshold - rows @ self.weights, -500, 500)))


def described(docs: DataFrame) -> DataFrame:
    """``good, number`` and the ``row`` of features of every text."""

    def describe(batches):
        for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
            rows = np.concatenate([features(t or "") for t in batch.column("text").to_pylist()])
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SIZE)
            yield batch.select(["good", "number"]).append_column("row", pa.ListArray.from_arrays(ends, pa.array(rows)))

    return docs.mapInArrow(describe, "good int, number long, row array<float>")


def differences(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Pairs of a good and another document, as the ``features`` of one less those of the other.

    ``rows`` has ``good, number, row``; each kind is numbered from 1 to its size.  All documents take part, those of the
    smaller kind several times.  In every second pair the other document comes first, which ``label`` 0 tells.
    """
    sides = []
    for good, name in enumerate(("worse", "better")):
        turns = F.sequence(F.col("number") - 1, F.lit(max(sizes) - 1), F.lit(sizes[good]).cast("long"))
        sides.append(rows.where(F.col("good") == good).select(F.explode(turns).alias("pair"), F.col("row").alias(name)))
    label = (F.col("pair") % 2).cast("double")
    difference = F.zip_with("better", "worse", lambda a, b: (a - b) * (2 * label - 1))
    return sides[0].join(sides[1], "pair").select(label.alias("label"), array_to_vector(difference).alias("features"))


def learned(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> Ranking:
    """A ranking learned from all documents labelled 1 or 0.  Other labels and null teach nothing.

    The probability that the first of two documents is the better one is the logistic function of the difference of
    their scores; the weights are the most likely ones for pairs of a good and another document.  The
    threshold is where a document is as likely to be good as not.  Both are fitted by passes over distributed rows.  With
    one kind of document only there are no pairs: all texts then score 1 or 0, or 0.5 without any document.
    """
    docs = texts(docs, doc_id, text)
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("good")).where("good in (0, 1)").distinct()
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    order = [F.xxhash64("doc_id").asc(), F.col("doc_id").asc()]
    sides = [with_position(known.where(F.col("good") == good), order, "number") for good in (0, 1)]
    sizes = [side.count() for side in sides]
    if not all(sizes):
        return Ranking(np.zeros(SIZE), 0.0 if not any(sizes) else -500.0 if sizes[1] else 500.0)
    rows = stored(described(docs.join(sides[0].unionByName(sides[1]), "doc_id")))
    pairs = LogisticRegression(fitIntercept=False, regParam=PENALTY, standardization=False)
    weights = pairs.fit(differences(rows, sizes)).coefficients.toArray()

    def rank(batches):
        for batch in batches:
            found = batch.column("row").flatten().to_numpy().reshape(-1, SIZE) @ weights
            yield pa.RecordBatch.from_pydict({"label": batch.column("good").cast("double"), "rank": found})

    ranks = rows.mapInArrow(rank, "label double, rank double").select("label", array_to_vector(F.array("rank")).alias("features"))
    line = LogisticRegression(regParam=PENALTY).fit(ranks)
    return Ranking(weights * line.coefficients[0], -line.intercept)


def scored(docs: DataFrame, ranking: Ranking, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` (0 to 1) and ``good``, whether the score is at least 0.5.  A null text is an empty one."""

    def score(batches):
        for batch in batches:
            rows = np.array([features(t or "") for t in batch.column("text").to_pylist()]).reshape(batch.num_rows, SIZE)
            found = ranking.scores(rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": found, "good": found >= 0.5})

    return texts(docs, doc_id, text).mapInArrow(score, "doc_id long, score double, good boolean")
