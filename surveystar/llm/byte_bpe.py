"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings of neighbouring texts can be joined like the elements of a monoid. Long texts are cut
into halves down to short leaves. Two encoded halves are joined by encoding again a window
around the seam. The window grows until both of its ends lie where a word character meets a
space: the split pattern always cuts there, whatever surrounds it, so no token outside the
window can change. Decoding concatenates the bytes of the parts.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split before merging, as published with its rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\w)(?=[ \t\n\r])")
LEAF = 1 << 14
_SEAM = 64
# The same pattern for texts whose runs of one kind are too long for the encoder's own matcher.
_LONG_RUNS = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


@lru_cache(maxsize=4)
def codec(ranks_path: str) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray, np.ndarray]:
    """The encoder of a rank file, and the bytes of all tokens with their starts and lengths."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = max(ranks.values()) + 1
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoder, np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def _last_cut(text: str, lo: int, hi: int) -> int:
    """The last safe cut of ``text[lo:hi]``, looking back over ever longer stretches; else ``lo``."""
    width = _SEAM
    while True:
        start = max(lo, hi - width)
        cuts = [m.start() for m in _CUT.finditer(text, start, hi) if m.start() > start]
        if cuts or start == lo:
            return cuts[-1] if cuts else lo
        width *= 4


def _first_cut(text: str, lo: int, hi: int) -> int:
    """The first safe cut of ``text[lo:hi]``; else ``hi``."""
    found = _CUT.search(text, lo + 1, hi) if lo + 1 < hi else None
    return found.start() if found else hi


def _ids(text: str, encoder: tiktoken.Encoding) -> list[int]:
    """Token ids of a text encoded in one piece."""
    if len(text) <= 4 * LEAF:
        return encoder.encode_ordinary(text)
    return [i for m in _LONG_RUNS.finditer(text) for i in encoder._encode_single_piece(m.group())]


def encode(text: str, encoder: tiktoken.Encoding, leaf: int = LEAF) -> np.ndarray:
    """Token ids of ``text``, equal to encoding it in one piece."""
    def join(lo: int, hi: int) -> np.ndarray:
        if hi - lo <= leaf:
            return np.array(_ids(text[lo:hi], encoder), dtype="<u4")
        seam = (lo + hi) // 2
        left, right = join(lo, seam), join(seam, hi)
        start, end = _last_cut(text, lo, seam), _first_cut(text, seam, hi)
        redone = np.array(_ids(text[start:end], encoder), dtype="<u4")
        kept_left = len(left) - len(_ids(text[start:seam], encoder))
        return np.concatenate([left[:kept_left], redone, right[len(_ids(text[seam:end], encoder)):]])

    return join(0, len(text))


def decode(ids: np.ndarray, table: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    """The bytes of a sequence of token ids."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    if not len(ids):
        return b""
    return table[np.arange(ends[-1]) + np.repeat(starts[ids] - ends + sizes, sizes)].tobytes()


def _on_workers(docs: DataFrame, ranks_path: str) -> str:
    """Ship the rank file to every executor once; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def token_ids(docs: DataFrame, ranks_path: str, text: str = "text") -> Column:
    """The ids of each text's tokens, packed as little-endian unsigned 32-bit integers, the
    form in which training data is stored. Null counts as empty and gives no ids; strings that
    name special tokens are ordinary text.
    """
    name = _on_workers(docs, ranks_path)

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        encoder = codec(SparkFiles.get(name))[0]
        return pd.Series([encode(t or "", encoder).tobytes() for t in texts], dtype=object)

    return of(F.col(text))


def decoded(docs: DataFrame, ranks_path: str, ids: str = "token_ids") -> Column:
    """The bytes that packed token ids stand for; null gives null."""
    name = _on_workers(docs, ranks_path)

    @F.pandas_udf("binary")
    def of(packed: pd.Series) -> pd.Series:
        _, table, starts, lengths = codec(SparkFiles.get(name))
        return pd.Series([None if p is None else decode(np.frombuffer(p, dtype="<u4"), table, starts, lengths) for p in packed], dtype=object)

    return of(F.col(ids))
