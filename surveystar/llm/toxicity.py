"""Toxicity from compression distances.

Two zstandard dictionaries are trained, one on ordinary text and one that also holds what
recurs in toxic documents only. A window of text that the second compresses better than the
first resembles toxic text. How much better counts as how much evidence is calibrated on
labelled documents, as is the step from a document's windows to its probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.simhash import fingerprint

LEVEL = 3
_COPIES = 3
_LONG = 24
_STEMS = (6,)


def windows(text: str | None) -> list[str]:
    """The windows of a text: its words, lower-cased."""
    return (text or "").lower().split()


def different(texts: Sequence[str], bits: int = 3) -> list[str]:
    """``texts`` without those that nearly equal an earlier one, so that copies of one document
    do not count as many."""
    prints = np.array([fingerprint(t) for t in texts], dtype=np.int64)
    return [t for i, t in enumerate(texts) if not (np.bitwise_count((prints[:i] ^ prints[i]).view(np.uint64)) <= bits).any()]


def _spread(texts: Sequence[str]) -> Counter[str]:
    """In how many texts each window, and each beginning of longer ones, occurs.

    Beginnings gather what a word's inflected forms have in common.
    """
    return Counter(part for text in texts for part in {part for w in set(windows(text)) for part in (w, *(w[:n] for n in _STEMS))})


@dataclass(frozen=True)
class Model:
    """Both dictionaries, the evidence for each pair of compressed lengths, and the weights
    that turn a document's windows into a log-odds."""

    ordinary: bytes
    toxic: bytes
    evidence: dict[tuple[int, int, int], float]
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)


def lengths(ordinary: bytes, toxic: bytes):
    """A function from a window to its length and its compressed lengths under both dictionaries.

    Each window is written three times: the format stores inputs of a few bytes as they are,
    and the repeats cost the same under either dictionary.
    """
    plain, marked = _compressor(ordinary), _compressor(toxic)

    def of(word: str) -> tuple[int, int, int]:
        window = f" {word} ".encode()
        return min(len(window), _LONG), len(marked.compress(window * _COPIES)), len(plain.compress(window * _COPIES))

    return of


def summary(evidence: Sequence[float]) -> list[float]:
    """What a document's probability depends on: its strongest windows and its length."""
    top = sorted(evidence, reverse=True)[:3]
    return [top[0] if top else 0.0, sum(top), math.log(len(evidence) + 20), 1.0]


def _logistic(rows: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -50, 50)))
        slope = rows.T @ (p - y) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
    return weights


def _train(kinds: dict[bool, list[str]], min_documents: int, min_lift: float) -> Model:
    """Dictionaries and evidence from toxic and other texts; no weights yet."""
    bad, good = _spread(kinds[True]), _spread(kinds[False])
    share = (len(kinds[False]) + 1) / (len(kinds[True]) + 1)
    # The most frequent stand last, where matches are cheapest to name.
    marks = sorted((w for w, n in bad.items() if n >= min_documents and n * share > min_lift * (good[w] + 0.5)), key=lambda w: (bad[w], w))
    common = sorted((w for w, n in good.items() if n >= min_documents), key=lambda w: (good[w], w))
    ordinary = f" {' '.join(common)} ".encode()
    toxic = ordinary + f" {' '.join(marks)} ".encode()

    of = lru_cache(maxsize=1 << 18)(lengths(ordinary, toxic))
    seen = {label: Counter(cell for t in texts for cell in {of(w) for w in windows(t)}) for label, texts in kinds.items()}
    evidence = {cell: math.log((seen[True][cell] + 0.5) / (len(kinds[True]) + 1)) - math.log((seen[False][cell] + 0.5) / (len(kinds[False]) + 1))
                for cell in {*seen[True], *seen[False]}}
    return Model(ordinary, toxic, evidence, np.zeros(4))


def fit(texts: Sequence[str], toxic: Sequence[bool], *, folds: int = 3, min_documents: int = 5, min_lift: float = 8.0) -> Model:
    """Train on labelled texts.

    The toxic dictionary takes windows from at least ``min_documents`` toxic documents that are at
    least ``min_lift`` times as frequent there as in others; the ordinary one takes windows from as
    many other documents. Near-duplicates count as one document. The calibration of documents sees
    each text under dictionaries trained without it.
    """
    kinds = {label: different([t or "" for t, own in zip(texts, toxic) if own == label]) for label in (True, False)}
    rows, labels = [], []
    for fold in range(folds):
        model = _train({label: [t for i, t in enumerate(found) if i % folds != fold] for label, found in kinds.items()}, min_documents, min_lift)
        scorer = Scorer(model)
        for label, found in kinds.items():
            held = found[fold::folds]
            rows += [summary(scorer.evidence(t)) for t in held]
            labels += [float(label)] * len(held)
    return replace(_train(kinds, min_documents, min_lift), weights=_logistic(np.array(rows).reshape(-1, 4), np.array(labels)))


class Scorer:
    """Scores texts under a model; remembers the evidence of frequent windows."""

    def __init__(self, model: Model, remembered: int = 1 << 19):
        self._of, self._model, self._known, self._most = lengths(model.ordinary, model.toxic), model, {}, remembered

    def _weigh(self, word: str) -> float:
        if len(self._known) >= self._most:
            self._known.clear()
        found = self._known[word] = self._model.evidence.get(self._of(word), 0.0)
        return found

    def evidence(self, text: str | None) -> list[float]:
        known = self._known
        return [known[w] if w in known else self._weigh(w) for w in windows(text)]

    def __call__(self, text: str | None) -> float:
        odds = float(np.dot(summary(self.evidence(text)), self._model.weights))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def score_documents(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The probability from 0 to 1 that each text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype="float64")

    return of(F.col(text))
