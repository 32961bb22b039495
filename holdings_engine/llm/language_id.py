"""Language identification of words and texts with a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_engine.llm.passages import in_chunks, mixed
from holdings_engine.llm.tables import texts, with_fields

UNKNOWN = "und"
# Feature weights are kept in a table of this many rows, found by hash.
SLOTS = 1 << 18
# Longest n-gram, in characters.
LONGEST = 4
# Words in one chain; longer texts are several chains.
CHAIN = 128
# Characters whose features are made at a time, which takes about 100 bytes for each.
CHARACTERS = 1 << 18


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots of every position, where each word begins, and the words and texts they belong to.

    A word is a run of letters, lower-cased, with a mark at either end.  Its features are its n-grams of one to
    four characters, which with a mark are its prefixes and suffixes, and itself as a lexicon entry.
    Returns slots (position x feature, 0 for none), first positions and the text's number per word.
    """
    points = np.frombuffer(("\0".join(["", *texts]) + "\0" * LONGEST).lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(letters()[points], points, 0).astype(np.uint64)
    letter = points > 0
    begin = np.flatnonzero(letter[1:] & ~letter[:-1])  # the mark before the word
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1  # the mark after it
    slots = np.zeros((len(points), LONGEST + 1), np.int32)
    value, inner = np.zeros(len(points), np.uint64), np.ones(len(points), bool)
    for n in range(1, LONGEST + 1):
        size = len(points) - n + 1
        value = mixed(value[:size] * np.uint64(31) + points[n - 1 :] + np.uint64(n))
        # No mark inside; a single mark is no feature.
        inner = inner[:size] & (letter[n - 2 :][:size] if n > 2 else True)
        real = inner & (letter[:size] | letter[n - 1 :])
        slots[:size, n - 1] = np.where(real, value % np.uint64(SLOTS - 1) + np.uint64(1), 0)
    if len(begin):
        total = np.cumsum(mixed(points * np.uint64(131) + (np.arange(len(points)) - begin[np.maximum(np.searchsorted(begin, np.arange(len(points)), "right") - 1, 0)]).astype(np.uint64)) * letter)
        slots[begin, LONGEST] = mixed(total[end] - total[begin]) % np.uint64(SLOTS - 1) + np.uint64(1)
    lengths = np.array([len(t.lower()) for t in texts]) + 1
    return slots, begin, end, np.searchsorted(np.cumsum(lengths), begin, "right")


def in_parts(texts: list[str], size: int = CHARACTERS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """All texts, about ``size`` characters at a time, with the number of the text that each part is from.

    A longer text is cut after the word in which it exceeds the size, so that every word stays whole.
    """
    numbers, parts, held = [], [], 0
    for number, text in enumerate(texts):
        for part in re.findall(rf"(?s).{{1,{size}}}[^\W\d_]*", text):
            if held and held + len(part) > size:
                yield np.array(numbers), parts
                numbers, parts, held = [], [], 0
            numbers.append(number)
            parts.append(part)
            held += len(part)
    if parts:
        yield np.array(numbers), parts


def emissions(weights: np.ndarray, slots: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The score of every label for every word: the mean weight of its features, times ten."""
    if not len(begin):
        return np.zeros((0, weights.shape[1]), np.float32)
    sums = np.zeros((len(slots), weights.shape[1]), np.float32)
    for k in range(slots.shape[1]):
        sums += weights[slots[:, k]]
    bounds = np.stack([begin, end], 1).ravel()
    return np.add.reduceat(sums, bounds, axis=0)[::2] * (10 / (LONGEST * (end - begin))[:, None]).astype(np.float32)


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length (time x chain x label).

    Returns each word's label probabilities and the expected number of each move between labels.
    """
    steps, chains, labels = scores.shape
    near = np.exp(scores - scores.max(2, keepdims=True))
    go = np.exp(moves)
    ahead, back = np.empty_like(near), np.empty_like(near)
    ahead[0], back[-1] = near[0] / near[0].sum(1, keepdims=True), 1
    for t in range(1, steps):
        ahead[t] = near[t] * (ahead[t - 1] @ go)
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        back[t] = (near[t + 1] * back[t + 1]) @ go.T
        back[t] /= back[t].sum(1, keepdims=True)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    pair = np.einsum("tci,tcj->tcij", ahead[:-1], near[1:] * back[1:]) * go
    pair /= np.maximum(pair.sum((2, 3), keepdims=True), 1e-30)
    return both, pair.sum((0, 1))


@dataclass
class Model:
    """Learned labels, feature weights and transition scores."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Every word's label probabilities, and the number of the text that it is in."""
        slots, begin, end, owner = features(texts)
        scores = emissions(self.weights, slots, begin, end)
        if not len(scores):
            return scores, owner
        # Chains of up to CHAIN words, none over two texts; padded words say nothing.
        new = np.r_[True, np.diff(owner) != 0]
        place = np.arange(len(owner)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        chain = np.cumsum(new | (place % CHAIN == 0)) - 1
        padded = np.zeros((min(CHAIN, int(place.max()) + 1), chain[-1] + 1, len(self.labels)), np.float32)
        padded[place % CHAIN, chain] = scores
        return forward_backward(padded, self.moves)[place % CHAIN, chain], owner

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The label with the highest mean probability over the words of each text, and that mean."""
        if not self.labels:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        count, sums = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.labels)))
        for numbers, parts in in_parts(texts):
            found, owner = self.probabilities(parts)
            count += np.bincount(numbers[owner], minlength=len(texts))
            for k in range(len(self.labels)):
                sums[:, k] += np.bincount(numbers[owner], found[:, k], len(texts))
        best = sums.argmax(1)
        means = np.clip(sums[np.arange(len(texts)), best] / np.maximum(count, 1), 0, 1)
        return [self.labels[b] if n else UNKNOWN for b, n in zip(best, count)], means.tolist()


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The label probabilities alone, without the moves."""
    near, go = np.exp(scores - scores.max(2, keepdims=True)), np.exp(moves).astype(np.float32)
    back = np.ones_like(near)
    for t in range(len(near) - 2, -1, -1):
        back[t] = (near[t + 1] * back[t + 1]) @ go.T
        back[t] /= back[t].sum(1, keepdims=True)
    ahead = near[0]
    for t in range(len(near)):
        ahead = near[t] * (ahead @ go) if t else ahead
        ahead /= ahead.sum(1, keepdims=True)
        back[t] *= ahead
    return back / back.sum(2, keepdims=True)


def sample_features(texts: list[str]) -> tuple[np.ndarray, ...]:
    """``features`` of many texts, made part by part, as making them takes several times their own size."""
    found, characters = [], 0
    for numbers, parts in in_parts(texts):
        slots, begin, end, owner = features(parts)
        found.append((slots, begin + characters, end + characters, numbers[owner]))
        characters += len(slots)
    return tuple(np.concatenate(x) for x in zip(*found))


def fit(samples: list[tuple[str, str]], passes: int = 6, chain: int = 48, piece: int = 12, seed: int = 7) -> Model:
    """Maximum-likelihood weights from (text, label) samples, by AdaGrad.

    Labels hold for whole texts, while a text to be labelled may change its language.  Training chains are
    therefore joined from pieces of ``piece`` words of random texts, which also teaches the transitions.
    Texts without letters teach nothing; if there are no others, the model has no labels.
    """
    samples = [(text, label) for text, label in samples if any(map(str.isalpha, text))]
    labels = sorted({label for _, label in samples})
    weights, moves = np.zeros((SLOTS, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    if not labels:
        return Model(labels, weights, moves)
    slots, begin, end, owner = sample_features([t for t, _ in samples])
    truth = np.array([labels.index(label) for _, label in samples])[owner]
    rng = np.random.default_rng(seed)
    whole = np.flatnonzero(owner[: len(owner) - piece + 1] == owner[piece - 1 :])[::piece] if len(owner) >= piece else []
    if not len(whole):
        whole, piece = np.arange(len(owner)), 1
    per_chain, sums, sums_moves = max(1, chain // piece), np.full((SLOTS, 1), 1e-6, np.float32), np.full(moves.shape, 1e-6)
    for _ in range(passes):
        order = rng.permutation(whole)
        order = np.resize(order, (max(1, len(order) // per_chain), per_chain))
        for k in range(0, len(order), 256):
            words = (order[k : k + 256, :, None] + np.arange(piece)).reshape(len(order[k : k + 256]), -1).T
            flat = words.ravel()
            own = [slots[a:b].ravel() for a, b in zip(begin[flat].tolist(), end[flat].tolist())]
            sizes = np.array([len(x) for x in own])
            slot, word = np.concatenate(own), np.repeat(np.arange(len(flat)), sizes)
            factor = (10 / (LONGEST * (end - begin)[flat])).astype(np.float32)
            scores = np.stack([np.bincount(word, weights[slot, c], len(flat)) for c in range(len(labels))], 1) * factor[:, None]
            found, expected = marginals(scores.reshape(*words.shape, -1), moves)
            right = np.eye(len(labels))[truth[words]]
            error = ((right - found).reshape(len(flat), -1) * factor[:, None]).astype(np.float32)
            used, at = np.unique(slot, return_inverse=True)
            change = np.stack([np.bincount(at, error[word, c], len(used)) for c in range(len(labels))], 1).astype(np.float32)
            change[used == 0] = 0
            sums[used] += (change**2).mean(1, keepdims=True)
            weights[used] += 0.3 * change / np.sqrt(sums[used])
            seen = np.einsum("tci,tcj->ij", right[:-1], right[1:]) - expected
            sums_moves += seen**2
            moves += 0.3 * seen / np.sqrt(sums_moves)
    return Model(labels, weights, moves)


def learned(docs: DataFrame, usable: Column, per_label: int = 300, text: str = "text", label: str = "lang") -> Model:
    """A model of at most ``per_label`` documents of each label, taken whole among the ``usable`` ones by a hash of the text.

    Repeated texts are drawn once, so that no text and no label can push out another.  This bounded sample is all
    that reaches the driver.
    """
    known = docs.where(usable & F.col(label).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"), F.xxhash64(text).alias("hash"))
    counts = known.groupBy("label").agg(F.approx_count_distinct("hash").alias("n")).collect()
    if not counts:
        return fit([])
    # Somewhat more than needed are drawn, as the numbers of distinct texts are estimates.
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r.label, min(1.0, 1.5 * per_label / r.n))))
    drawn = known.where(F.pmod("hash", F.lit(1 << 30)) < shares[F.col("label")] * (1 << 30)).distinct()
    order = F.row_number().over(Window.partitionBy("label").orderBy("hash", "text"))
    rows = drawn.withColumn("order", order).where(F.col("order") <= per_label).collect()
    return fit(sorted((r.text, r.label) for r in rows))


def predicted(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the mean probability of that language over the words.  A text that is null or has no letter gives
    ``und`` and 0, and so does every text if the model has no labels.  With ``carry``, ``text`` and the struct ``rest`` of the other columns follow.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            bodies = [t.encode("utf-8", "replace") for t in batch.column("text").fill_null("").to_pylist()]
            langs, scores = [], []
            for _, some in in_chunks(bodies, bodies):
                found = shared.value.predict([t.decode() for t in some])
                langs += found[0]
                scores += found[1]
            more = {k: batch.column(k) for k in ("text", "rest") if carry}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": langs, "score": scores} | more)

    rows = texts(docs, doc_id, text, carry)
    schema = with_fields("doc_id long, lang_pred string, score double", rows, *(["text", "rest"] if carry else []))
    return rows.mapInArrow(label, schema)
