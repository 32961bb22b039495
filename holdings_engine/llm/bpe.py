"""Byte-pair encoding with word ends, and its inverse, for whole texts.

The vocabulary file is one of the tokenizers library: it lower-cases, normalises and splits texts, and every
word is merged on its own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdings_engine.llm import tokenizer
from holdings_engine.llm.tables import texts

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
FILE = "word_bpe_49k.json"
# Bytes of words and ids that a Python process remembers, and what each word takes besides.
REMEMBERED, OVERHEAD = 48 << 20, 200
# Symbols whose trees are worked on together.
TOGETHER = 1 << 18
NONE = np.int64(1) << 62
# Bytes from which a word is merged alone.
LONG = 1 << 12


def byte_symbols() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves; the others are numbered on from 256.
    """
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Merger:
    """Merges the symbols of words by rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab = data["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.result = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.first = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.last = np.array([vocab[s + WORD_END] for s in byte_symbols()], np.int64)
        # Whether no merge can make a pair of a lower rank than its own, as in learned vocabularies.
        made = np.full(max(vocab.values()) + 1, -1)
        made[self.result] = np.arange(len(pairs))
        self.rising = bool((np.maximum(made[keys >> 32], made[keys & 0xFFFFFFFF]) < np.arange(len(pairs))).all())
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: s for s, i in (vocab | self.special).items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.order[at], NONE)

    def merged(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word.

        Every word has a segment tree over its adjacent pairs.  A leaf holds the pair's rank and place, so the
        root is the leftmost pair of the lowest rank.  A merge changes three leaves and their paths to the root.
        Words with trees of one size are worked on together, until no root has a pair left.  A long word is
        merged alone.  If ranks only rise, all its pairs with the rank at the root are found in the tree and merged at once.
        """
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(words)
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) >= LONG and self.rising:
                out[i] = self._merge_long(word)
            elif word:
                by_size.setdefault(max(1, (len(word) - 1).bit_length()), []).append(i)
        for levels, members in by_size.items():
            step = max(1, TOGETHER >> levels)
            for k in range(0, len(members), step):
                some = members[k : k + step]
                for i, ids in zip(some, self._merge_equal([words[i] for i in some], levels)):
                    out[i] = ids
        return out

    def _merge_long(self, word: bytes) -> np.ndarray:
        levels = (len(word) - 1).bit_length()
        size = 1 << levels
        symbol = np.full(size + 1, -1, np.int64)
        symbol[: len(word)] = self.first[np.frombuffer(word, np.uint8)]
        symbol[len(word) - 1] = self.last[word[-1]]
        after, ahead = np.minimum(np.arange(1, size + 2), size), np.arange(-1, size)
        tree = np.full(2 * size, NONE)
        tree[size:] = self.ranks(symbol[:-1], symbol[1:])
        for k in range(levels - 1, -1, -1):
            low = 1 << k
            tree[low : 2 * low] = np.minimum(tree[2 * low : 4 * low : 2], tree[2 * low + 1 : 4 * low : 2])
        while (lowest := tree[1]) < NONE:
            node = np.ones(1, np.int64)
            for _ in range(levels):
                node = (2 * node[:, None] + np.arange(2)).ravel()
                node = node[tree[node] == lowest]
            left = node - size
            # In a run of one symbol pairs overlap, and every other one is merged.
            new = np.flatnonzero(np.r_[True, after[left[:-1]] != left[1:]])
            turn = np.arange(len(left)) - np.repeat(new, np.diff(np.r_[new, len(left)]))
            left = left[turn % 2 == 0]
            gone = after[left]
            symbol[left], symbol[gone] = self.result[lowest], -1
            after[left] = after[gone]
            ahead[after[left]] = left
            earlier = ahead[left]
            place = np.unique(np.concatenate([left, gone, earlier[earlier >= 0]]))
            node = place + size
            tree[node] = self.ranks(symbol[place], symbol[after[place]])
            for _ in range(levels):
                node = node >> 1
                node = node[np.r_[True, node[1:] != node[:-1]]]
                tree[node] = np.minimum(tree[2 * node], tree[2 * node + 1])
        return symbol[symbol >= 0].astype(np.int32)

    def _merge_equal(self, words: list[bytes], levels: int) -> list[np.ndarray]:
        size, n = 1 << levels, len(words)
        lengths = np.array([len(w) for w in words])
        symbol = np.full((n, size + 1), -1, np.int64)
        filled = np.arange(size + 1) < lengths[:, None]
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbol[filled] = self.first[raw]
        symbol[np.arange(n), lengths - 1] = self.last[raw[np.cumsum(lengths) - 1]]
        after = np.tile(np.arange(1, size + 2), (n, 1))
        after[:, size] = size
        ahead = np.tile(np.arange(-1, size), (n, 1))
        rank = self.ranks(symbol[:, :-1], symbol[:, 1:])
        tree = np.full((n, 2 * size), NONE)
        tree[:, size:] = np.where(rank < NONE, rank << 32 | np.arange(size), NONE)
        for k in range(levels - 1, -1, -1):
            low = 1 << k
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])

        def put(row: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
            node = leaf + size
            tree[row, node] = value
            for _ in range(levels):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            root = tree[row, 1]
            left = root & 0xFFFFFFFF
            gone = after[row, left]
            right = after[row, gone]
            symbol[row, left] = self.result[root >> 32]
            symbol[row, gone] = -1
            after[row, left] = right
            ahead[row, right] = left
            put(row, gone, np.full(len(row), NONE))
            new = self.ranks(symbol[row, left], symbol[row, right])
            put(row, left, np.where(new < NONE, new << 32 | left, NONE))
            earlier = ahead[row, left]
            has = earlier >= 0
            r, e = row[has], earlier[has]
            new = self.ranks(symbol[r, e], symbol[r, left[has]])
            put(r, e, np.where(new < NONE, new << 32 | e, NONE))
            row = row[tree[row, 1] < NONE]
        kept = symbol >= 0
        return np.split(symbol[kept].astype(np.int32), np.cumsum(kept.sum(1))[:-1])


@lru_cache(maxsize=2)
def merger(path: str) -> Merger:
    return Merger(path)


def split_words(text: str, special: dict[str, int]) -> list[str | int]:
    """The words of a text in order; a control string is given as its id."""
    import regex

    found: list[str | int] = []
    for part in regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if "<|" in text else [text]:
        if part in special:
            found.append(special[part])
        else:
            # A final sigma is lower-cased like any other, as characters are mapped one by one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += regex.findall(WORDS, part)
    return found


def encoded(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """The ids of every whole text: ``doc_id, ids``.  Null counts as the empty text, which has no ids."""
    path = os.path.join(folder or tokenizer.default_folder(), FILE)

    def encode(batches):
        model, known = merger(path), {}
        known.update({i: np.array([i], np.int32).tobytes() for i in model.special.values()})
        fixed, held = dict(known), 0
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                part = batch.slice(k, 200)
                words = [split_words(t or "", model.special) for t in part.column("text").to_pylist()]
                new = list({w for doc in words for w in doc if w not in known})
                known.update(zip(new, (ids.tobytes() for ids in model.merged([w.encode() for w in new]))))
                held += sum(len(w) + len(known[w]) + OVERHEAD for w in new)
                ids = [b"".join([known[w] for w in doc]) for doc in words]
                offsets = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32) // 4)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": lists})
                if held > REMEMBERED:
                    known, held = dict(fixed), 0

    return texts(docs, doc_id, text).mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(ids: DataFrame, folder: str | None = None) -> DataFrame:
    """The text of every id list: ``doc_id, ids, decoded``.

    The vocabulary names no decoder, so its tokens are joined by spaces, word ends and control strings
    included.  Null lists give null.
    """
    path = os.path.join(folder or tokenizer.default_folder(), FILE)

    def decode(batches):
        known = merger(path).tokens
        tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.string())
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                lists = part.column("ids")
                sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
                offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                words = pa.ListArray.from_arrays(offsets, tokens.take(lists.flatten()), mask=lists.is_null())
                text = pa.compute.binary_join(words, " ")
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": lists, "decoded": text})

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
