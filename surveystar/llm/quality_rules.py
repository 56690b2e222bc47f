"""Rule-based document filter with line frequencies counted across documents.

Lines are normalised and hashed, and each host's documents are counted per line. Lines above
the limits (navigation, notices, templates) are set aside; a document that is left with too
little text of its own is rejected. A few counts over the document itself come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.llm.common import SPACES, free_name, in_small_batches, with_row_ids
from surveystar.llm.simhash import fingerprint, groups
from surveystar.session import stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_DIGITS = re.compile(rb"[0-9]+")

_PROFILE = ("host string, print long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, lines array<long>, line_words array<int>")
# Documents profiled at a time: their lines take many times the memory of their text.
_AT_ONCE = 200


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs at least twice.

    ``window`` is a power of two: runs are numbered by joining the numbers of their halves,
    which compares them exactly.
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))
    half = 1
    while half < window:
        pairs = codes[:-half] * (int(codes.max()) + 1) + codes[half:]
        half *= 2
        _, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
    starts = np.flatnonzero(counts[codes] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def profile(text: str) -> tuple[int, int, int, int, int, list[int], list[int]]:
    """The counts of one text, and its distinct normalised lines with the words they hold."""
    words = text.encode().split()
    own: dict[int, int] = {}
    distinct: set[str] = set()
    n_lines = 0
    for line in text.split("\n"):
        parts = line.encode().lower().split()
        if parts:
            n_lines += 1
            distinct.add(line)
            key = xxhash.xxh3_64_intdigest(_DIGITS.sub(b"0", b" ".join(parts))) - (1 << 63)
            own[key] = own.get(key, 0) + len(parts)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            n_lines - len(distinct), repeated_words(words), list(own), list(own.values()))


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in (batch.iloc[start:start + _AT_ONCE] for batch in batches for start in range(0, len(batch), _AT_ONCE)):
        counts = pd.DataFrame([profile(t) for t in part["text"]], index=part.index,
                              columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines", "line_words"])
        yield pd.concat([part.drop(columns="text"), counts], axis=1).assign(print=[fingerprint(t) for t in part["text"]])


@in_small_batches
def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", *, min_words: int = 20,
          max_repeated_percent: int = 30, min_documents: int = 10, min_own: float = 0.3) -> DataFrame:
    """The verdict on every document: ``doc_id``, its counts, ``base_failed`` and ``kept``.

    A line is above the limits if it occurs in at least ``min_documents`` documents of its
    host, however many the host has. Near-duplicates count as one document.
    ``n_frequent_words`` counts the words in such lines. A document is kept if it passes the
    base rules and at least the share ``min_own`` of its words stands in other lines.

    A null text counts as empty and fails; a null host is a host of its own. There is one row
    for each input row, and equal documents get equal verdicts.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    profiles = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"),
                                  F.coalesce(F.col(text), F.lit("")).alias("text"))
                      .mapInPandas(_profiles, f"doc_id {kind}, {_PROFILE}")
                      .withColumn("row", F.monotonically_increasing_id()), "profiles")
    lines = profiles.select("row", "host", "print", F.inline(F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words"))))
    known = groups(profiles.select(F.col("row").alias("doc_id"), "print"))
    frequent = (lines.select("host", "line", "print").distinct().join(known, F.col("print") == F.col("of"))
                .groupBy("host", "line").agg(F.count_distinct("component_id").alias("n")).where(F.col("n") >= min_documents)
                .select(F.col("host").alias("at"), F.col("line").alias("above")))
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("above")))
               .groupBy("row").agg(F.sum("words").alias("n_frequent_words")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    own = F.col("n_words") - F.col("n_frequent_words")
    return (profiles.drop("lines", "line_words", "host", "print").join(removed, "row", "left").drop("row")
            .withColumn("n_frequent_words", F.coalesce("n_frequent_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (own >= F.col("n_words") * min_own)))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns and repeated rows as they are."""
    row = free_name(docs, "row_id")
    rows = with_row_ids(docs, row)
    bad = stored(judge(rows, row, text, host, **limits).where(~F.col("kept")).select(F.col("doc_id").alias(row)), "rejected")
    return rows.join(bad, row, "left_anti").select(docs.columns)
