"""Byte-pair tokens of a public byte-level vocabulary, loaded once per Python process."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

# How the vocabulary's makers split text before merging, and its one control string.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def byte_vocabulary(folder: str):
    """The encoder and the bytes of every id of ``byte_bpe_50k.tiktoken``; the control string has the id after the last."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    pieces = [b""] * (len(ranks) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    pieces[-1] = END_OF_TEXT.encode()
    return encoding, pieces


def encode(text: str, folder: str) -> np.ndarray:
    """The ids of a whole text; a control string in it gets its own id, as in the tokenizers library."""
    return byte_vocabulary(folder)[0].encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def piece_sizes(folder: str) -> np.ndarray:
    return np.array([len(p) for p in byte_vocabulary(folder)[1]], np.int64)


@lru_cache(maxsize=2)
def sentence_ends(folder: str) -> np.ndarray:
    """For every id, whether a sentence or line ends with it."""
    return np.array([p.endswith((b".", b"!", b"?")) or b"\n" in p for p in byte_vocabulary(folder)[1]])
