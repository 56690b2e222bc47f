"""Aligns the tokens that two tokenizers make of the same texts.

The tokens of both sides lie on one line of bytes, on which every document has a stretch of its
own. For each token start of one side, an as-of merge finds the token of the other side that
covers it. Both directions together give all pairs of overlapping tokens. Where the tokens of a
pair end together, a group ends: the groups are the smallest stretches that both sides cut out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveystar.llm import byte_bpe
from surveystar.session import stored

SPACE = "▁"
# Characters aligned at a time, which bounds the memory of a task: tokens take many times the
# memory of their text. A single longer document is aligned whole.
_AT_ONCE = 1 << 19
_REMEMBERED = 1 << 18
_RIGHT_ID = (1 << 32) - 1


class Vocabulary:
    """A tokenizer for texts that start with a space, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[str], Sequence[int]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)

    def spells(self, ids: Sequence[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text

    @lru_cache(maxsize=2)
    def marked(self, mark: str) -> np.ndarray:
        """Each id as text, at twice its value with a comma and next to it with ``mark``."""
        return np.array([f"{i}{after}" for i in range(len(self.tokens)) for after in (",", mark)], dtype=object)


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for
    themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON file, whose ids are the ranks of its merges.

    Special tokens are left out, so their strings are ordinary text.
    """
    with open(path, encoding="utf-8") as lines:
        described = json.load(lines)
    alphabet, special = _byte_alphabet(), {t["content"] for t in described["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, entry)): i for entry, i in described["model"]["vocab"].items() if entry not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda text: byte_bpe.encode(text, encoder).tolist(), tokens)


class _Words(dict):
    """The pieces of words, each with the spaces before it."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__({" ": [model.piece_to_id(SPACE)]})
        self._model = model

    def __missing__(self, word: str) -> list[int]:
        # The model itself puts the first space before a text.
        found = self._model.encode(word[1:])
        if len(self) < _REMEMBERED:
            self[word] = found
        return found


@lru_cache(maxsize=2)
def pieces(path: str) -> Vocabulary:
    """A sentencepiece BPE tokenizer with byte fallback, from its model file.

    No piece goes on after a word with a space, so words are encoded one by one and remembered.
    A model with other pieces is refused.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
        raise ValueError(f"pieces of {path} reach across words")
    tokens = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    words = _Words(model)
    return Vocabulary(lambda text: list(chain.from_iterable(map(words.__getitem__, re.findall(" +[^ ]*", text)))), tokens)


class _Side:
    """The tokens of several texts, one after another, with the bytes they cover."""

    def __init__(self, ids: list[Sequence[int]], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.counts = np.array([len(own) for own in ids], dtype=np.int64)
        self.ids = np.fromiter(chain.from_iterable(ids), dtype=np.int64, count=int(self.counts.sum()))
        sizes = vocabulary.sizes[self.ids]
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])

    def frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"start": self.starts, name: np.arange(len(self.ids))})


def overlaps(left: _Side, right: _Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, as positions on both sides in text order."""
    covering = pd.merge_asof(left.frame("l"), right.frame("r"), on="start")
    covered = pd.merge_asof(right.frame("r"), left.frame("l"), on="start")
    # Tokens that start together are found from both sides; they count once.
    covered = covered[left.starts[covered["l"]] < right.starts[covered["r"]]]
    l, r = np.concatenate([covering["l"], covered["l"]]), np.concatenate([covering["r"], covered["r"]])
    order = np.argsort(l + r, kind="stable")
    return l[order], r[order]


def _written(left: _Side, right: _Side, cuts: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group."""
    parts, keys = [], []
    for place, (side, last) in enumerate([(left, "|"), (right, ";")]):
        group = np.searchsorted(cuts, side.ends)
        closes = np.append(group[1:] != group[:-1], True)[:len(group)]
        parts.append(side.vocabulary.marked(last)[2 * side.ids + closes])
        keys.append(2 * group + place)
    tokens = np.concatenate(parts)[np.argsort(np.concatenate(keys), kind="stable")].tolist()
    bounds = (left.bounds + right.bounds).tolist()
    return ["".join(tokens[lo:hi])[:-1] for lo, hi in zip(bounds, bounds[1:])]


def align_texts(texts: Sequence[str | None], left: Vocabulary, right: Vocabulary) -> pd.DataFrame:
    """One row per text: ``n_left``, ``n_right``, ``n_overlaps``, ``n_groups``, ``groups``, ``links``.

    ``left`` is a byte-level vocabulary, which spells every text; ``right`` may fail to.
    """
    found: list[tuple[Sequence[int], Sequence[int]]] = []
    for text in texts:
        own = f" {text}" if text else ""
        ids = left.encode(own), right.encode(own)
        found.append(ids if right.spells(ids[1], own.encode()) else ([], []))
    a, b = _Side([ids for ids, _ in found], left), _Side([ids for _, ids in found], right)
    l, r = overlaps(a, b)
    together = a.ends[l] == b.ends[r]
    linked = l[together]
    cuts = a.ends[linked]
    cuts = cuts[np.append(cuts[1:] != cuts[:-1], True)[:len(cuts)]]
    # Positions of texts on the line of bytes: each ends where its last token does.
    stops = np.concatenate([[0], a.ends])[a.bounds]
    packed = a.ids[linked] << 32 | b.ids[r[together]]
    at = np.searchsorted(linked, a.bounds)
    return pd.DataFrame({
        "n_left": a.counts, "n_right": b.counts, "n_overlaps": np.diff(np.searchsorted(l, a.bounds)),
        "n_groups": np.diff(np.searchsorted(cuts, stops, side="right")), "groups": _written(a, b, cuts),
        "links": [packed[lo:hi] for lo, hi in zip(at, at[1:])]})


def _portions(batch: pd.DataFrame, text: str) -> Iterator[pd.DataFrame]:
    if len(batch):
        sizes = batch[text].str.len().fillna(0).cumsum() // _AT_ONCE
        yield from (part for _, part in batch.groupby(sizes.to_numpy()))


def align(docs: DataFrame, left_path: str, right_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of each document's tokens under a byte-level BPE file (left) and a
    sentencepiece model (right): one row per row of ``docs``, with

    - ``doc_id``, ``n_left``, ``n_right``: the document and its tokens on both sides;
    - ``n_overlaps``: pairs of tokens that share bytes;
    - ``n_groups``, ``groups``: the groups, written as ``a1,a2|b1;a3|b2,b3`` by token ids;
    - ``links``: for each pair of tokens that end together, ``left id << 32 | right id``.

    Both sides encode the text after one space. A null or empty text has no tokens, and neither
    has one that the right tokens do not spell exactly. Repeated rows are aligned each.
    """
    context = docs.sparkSession.sparkContext
    for path in (left_path, right_path):
        context.addFile(path)
    names = [path.rstrip("/").rpartition("/")[2] for path in (left_path, right_path)]

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = byte_level(SparkFiles.get(names[0])), pieces(SparkFiles.get(names[1]))
        for batch in batches:
            for part in _portions(batch, "text"):
                yield pd.concat([part[["doc_id"]].reset_index(drop=True), align_texts(part["text"].tolist(), left, right)], axis=1)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        aligned, f"doc_id {kind}, n_left long, n_right long, n_overlaps long, n_groups long, groups string, links array<long>")


def link_support(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in the whole corpus.

    Takes the rows of ``align`` (``links``, and any columns but ``groups`` that should stay) and
    replaces ``links`` by ``n_links``, ``n_best`` (links whose pair of ids is the most frequent
    one of its right id, ties included) and ``count_sum`` (the corpus-wide counts of all pairs).

    Of two tokens that end together, one is the end of the other. This bounds the number of
    different pairs by the sizes of the vocabularies times their longest token, whatever the
    corpus, so their counts are broadcast.
    """
    rows = stored(aligned.withColumn("row_id", F.monotonically_increasing_id()), "aligned")
    links = rows.select(F.col("row_id").alias("of"), F.explode("links").alias("link"))
    counts = links.groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    rivals = Window.partitionBy(F.col("link").bitwiseAND(F.lit(_RIGHT_ID)))
    ranked = stored(counts.withColumn("best", (F.col("n") == F.max("n").over(rivals)).cast("long")), "links")
    sums = (links.join(F.broadcast(ranked), "link").groupBy("of")
            .agg(F.count(F.lit(1)).alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum")))
    return (rows.drop("links").join(sums, F.col("row_id") == F.col("of"), "left").drop("row_id", "of")
            .fillna(0, ["n_links", "n_best", "count_sum"]))
