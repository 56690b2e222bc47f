"""Text quality learned from preferences, after Bradley and Terry.

A text's score is a weighted sum of simple features. The weights make the better text of a pair
score higher: they minimise the logistic loss on the feature differences of preference pairs.
A quantile of the scores is the threshold between good and bad.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.common import SPACES
from surveystar.session import stored

_MARKS = re.compile(r"[^\w\s.,;:'’\"()-]")
_UPPER = re.compile(r"[A-ZÀ-Þ]")
_DIGIT = re.compile(r"[0-9]")
_STOPS = re.compile(r"[.,;:]")
# Texts compared with each other at once.
_BLOCK = 1000


def features(text: str | None) -> list[float]:
    """What a text looks like, independent of language, source and subject."""
    t = text or ""
    words = t.split()
    n, chars = max(len(words), 1), max(len(t), 1)
    lines = [line for line in t.split("\n") if line.strip(SPACES)]
    marks, upper = len(_MARKS.findall(t)) / n, len(_UPPER.findall(t)) / chars
    distinct = len(set(words)) / n
    heaps = math.log(max(len(set(words)), 1)) / math.log(n + 1)
    return [min(marks, 1.0), math.sqrt(min(marks, 1.0)), upper, math.sqrt(upper), distinct, heaps, len(_DIGIT.findall(t)) / chars,
            len(_STOPS.findall(t)) / n, sum(map(len, words)) / n / 10, math.log(n), float(n < 20),
            len(set(lines)) / max(len(lines), 1), math.log(n / max(len(lines), 1) + 1), float(not words)]


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: score ``weights . (features - centre) / scale``, and how it becomes a
    number from 0 to 1 that is 0.3 at the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) / self.scale @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        above = np.clip(self.raw(rows) - self.threshold, -500, 500)
        return 1 / (1 + np.exp(-above) * 0.7 / 0.3)


def _preferences(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the loss summed over all pairs of a good and a bad text, and the
    number of pairs, in one flat array."""
    k = len(weights)
    total = np.zeros(k + k * k + 1)
    for better in (good[i:i + _BLOCK] for i in range(0, len(good), _BLOCK)):
        for worse in (bad[i:i + _BLOCK] for i in range(0, len(bad), _BLOCK)):
            wrong = 1 / (1 + np.exp(np.clip((better @ weights)[:, None] - worse @ weights, -500, 500)))
            unsure = wrong * (1 - wrong)
            slope = wrong.sum(axis=0) @ worse - wrong.sum(axis=1) @ better
            crossed = better.T @ unsure @ worse
            curve = (better.T * unsure.sum(axis=1)) @ better + (worse.T * unsure.sum(axis=0)) @ worse - crossed - crossed.T
            total += np.concatenate([slope, curve.ravel(), [wrong.size]])
    return total


def _minimum(k: int, preferences: Callable[[np.ndarray], np.ndarray], ridge: float) -> np.ndarray:
    """The ``k`` weights of least mean loss, by Newton's method; the loss is convex."""
    weights = np.zeros(k)
    for _ in range(100):
        total = preferences(weights)
        pairs = max(total[-1], 1)
        slope, curve = total[:k] / pairs + ridge * weights, total[k:-1].reshape(k, k) / pairs + ridge * np.eye(k)
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _without_preferences(centre: np.ndarray, scale: np.ndarray, n_good: int, n_bad: int) -> Ranking | None:
    """The ranking if there is only one kind of text or none; else None."""
    if n_good and n_bad:
        return None
    return Ranking(centre, scale, np.zeros(len(centre)), 1e-6 if n_bad else 0.0)


def fit(rows: np.ndarray, good: np.ndarray, *, ridge: float = 1e-3) -> Ranking:
    """Fit on feature ``rows`` of which ``good`` tells the preferred ones.

    Every good text is preferred to every bad one. The threshold is the quantile of all scores
    that equals the share of bad texts. With only one kind of text there is no preference, and all
    score alike, at or just below the threshold. Without any texts, all score at the threshold.
    """
    if not len(good):
        blank = np.zeros(len(features("")))
        return _without_preferences(blank, blank + 1, 0, 0)
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    if alike := _without_preferences(centre, scale, int(good.sum()), int((~good).sum())):
        return alike
    unit = (rows - centre) / scale
    found = Ranking(centre, scale, _minimum(rows.shape[1], lambda w: _preferences(unit[good], unit[~good], w), ridge), 0.0)
    return Ranking(centre, scale, found.weights, float(np.quantile(found.raw(rows), 1 - good.mean())))


def fit_table(texts: DataFrame, *, ridge: float = 1e-3) -> Ranking:
    """As ``fit``, on all rows of a table of any size: ``doc_id``, ``features`` and whether the text is ``good``.

    Texts are dealt into blocks of about a thousand, and every good text of a block is preferred
    to every bad one of it. Tasks add up the slope and curvature of the loss over their blocks.
    """
    k = len(features(""))
    values = [F.col("features")[i] for i in range(k)]
    n_good, n_bad, *moments = texts.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, values), *map(F.stddev_pop, values)).first()
    if not n_good + n_bad:
        return fit(np.array([]), np.array([]) == 1)
    centre, scale = np.array(moments[:k]), np.array(moments[k:]) + 1e-9
    if alike := _without_preferences(centre, scale, n_good, n_bad):
        return alike

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that reruns add up alike.
        block = block.sort_values("doc_id", kind="stable")
        unit = (np.stack(block["features"]) - centre) / scale
        good = block["good"].to_numpy(dtype=bool)
        return pd.DataFrame({"better": [unit[good].tobytes()], "worse": [unit[~good].tobytes()]})

    # Enough of the rarer kind for each block to have some.
    count = max(1, min((n_good + n_bad) // _BLOCK, min(n_good, n_bad) // 20))
    blocks = stored(texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(count))).groupBy("block")
                    .applyInPandas(packed, "better binary, worse binary"), "blocks")

    def preferences(weights: np.ndarray) -> np.ndarray:
        def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"total": [sum(_preferences(np.frombuffer(x).reshape(-1, k), np.frombuffer(y).reshape(-1, k), weights)
                                                  for x, y in zip(batch["better"], batch["worse"]))]})

        return np.sum([r.total for r in blocks.mapInPandas(added, "total array<double>").collect()], axis=0)

    weights = _minimum(k, preferences, ridge)
    raw = reduce(add, [(v - float(c)) / float(s) * float(w) for v, c, s, w in zip(values, centre, scale, weights)])
    # Between the two scores around that rank, as a quantile is.
    n = n_good + n_bad
    below, above = texts.agg(F.percentile_approx(raw, [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 100_000)).first()[0]
    return Ranking(centre, scale, weights, below + (above - below) * n_good / n)


def text_features(text: Column) -> Column:
    """The ``features`` of each text as an array."""
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return of(text)


def score_features(rows: DataFrame, ranking: Ranking, column: str = "features") -> Column:
    """The score from 0 to 1 of texts whose features are known."""
    shared = rows.sparkSession.sparkContext.broadcast(ranking)

    @F.pandas_udf("double")
    def of(found: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(found)) if len(found) else [], dtype="float64")

    return of(F.col(column))


def score_documents(docs: DataFrame, ranking: Ranking, text: str = "text") -> Column:
    """The score from 0 to 1 of each text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array([features(t) for t in texts]).reshape(len(texts), -1)), dtype="float64")

    return of(F.col(text))
