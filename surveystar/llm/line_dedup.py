"""Removes lines that follow templates recurring across documents.

Lines are parsed by a tree of fixed depth, as in log parsing: first by their number of tokens,
then by their leading tokens. Tokens with digits count as variable from the start, except in
lines that hold little else. Lines in one leaf share a template: at each further position the
token that more than half of them have, or a wildcard. Notices, navigation and generated records are found this way even where
names, dates or numbers differ, and go from every document that holds them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.llm.common import free_name, in_small_batches
from surveystar.llm.simhash import fingerprint, groups
from surveystar.session import stored

VARIABLE = "<*>"
# Documents tokenised at a time: tokens take many times the memory of their text.
_AT_ONCE = 200
_HAS_DIGIT = re.compile(r"\d")
# Wordings that are sent to every task, at most: 8 bytes each.
_SENT = 4_000_000


def parse(line: str, depth: int = 3, min_fixed: float = 0.5) -> tuple[int, int, str] | None:
    """The leaf of the parse tree that a line belongs to and a hash of the whole line, both with
    variable tokens as wildcards, and that wording. None for a blank line.

    A line with less than the share ``min_fixed`` of fixed tokens, such as a row of numbers, is
    all data: it keeps its own tokens and a leaf of its own, so only equal lines meet there.
    """
    tokens = line.split()
    if not tokens:
        return None
    leading = depth
    if _HAS_DIGIT.search(line):
        masked = [VARIABLE if _HAS_DIGIT.search(t) else t for t in tokens]
        if len(tokens) - masked.count(VARIABLE) >= min_fixed * len(tokens):
            tokens = masked
        else:
            leading = len(tokens)
    wording = " ".join(tokens)
    leaf = xxhash.xxh3_64_intdigest(f"{len(tokens)} {' '.join(tokens[:leading])}")
    return leaf - (1 << 63), xxhash.xxh3_64_intdigest(wording) - (1 << 63), wording


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _AT_ONCE):
            yield batch.iloc[start:start + _AT_ONCE]


def _parsed(text: Column, depth: int, min_fixed: float) -> Column:
    """The fingerprint of each text, and the place (from 0), leaf and wording of its lines that are not blank."""
    @F.pandas_udf("print long, at array<int>, leaf array<long>, key array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = [(at, *line[:2]) for at, own in enumerate((t or "").split("\n")) if (line := parse(own, depth, min_fixed))]
            rows.append((fingerprint(t), *(map(list, zip(*found)) if found else ([], [], []))))
        return pd.DataFrame(rows, columns=["print", "at", "leaf", "key"])

    return of(text)


def _recurring(texts: DataFrame, lines: DataFrame, depth: int, min_documents: int, min_fixed: float) -> DataFrame:
    """The ``key`` of each wording that follows a recurring template.

    ``texts`` has a unique ``row`` and its ``text``, ``lines`` what ``_parsed`` finds in them. A
    template recurs if its lines stand in at least ``min_documents`` documents, however large the
    corpus. Near-duplicates count as one document. At least the share ``min_fixed`` of its
    positions must be fixed.
    """
    def worded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _portions(batches):
            yield pd.DataFrame([parse(lines[at], depth, min_fixed) for text, places in zip(part["text"], part["places"])
                                if (lines := text.split("\n")) for at in places], columns=["leaf", "key", "line"])

    known = groups(lines.select(F.col("row").alias("doc_id"), "print"))
    seen = stored(lines.select("leaf", "key", "print").distinct().join(known, F.col("print") == F.col("of"))
                  .select("leaf", "key", "component_id").distinct(), "seen")
    keys = stored(seen.groupBy("leaf", "key").agg(F.count(F.lit(1)).alias("n")), "keys")
    documents, recurs = F.count_distinct("component_id").alias("n"), F.col("n") >= min_documents

    # Only leaves that hold different lines can have a template with wildcards.
    mixed = (seen.groupBy("leaf").agg(documents, (F.min("key") < F.max("key")).alias("mixed"))
             .where(recurs & F.col("mixed")).select("leaf"))
    # Each wording is read where it first stands.
    places = (lines.join(mixed, "leaf", "left_semi").groupBy("key").agg(F.min(F.struct("row", "at")).alias("first"))
              .groupBy(F.col("first.row").alias("of")).agg(F.collect_list("first.at").alias("places")))
    words = stored(texts.join(stored(places, "places"), F.col("row") == F.col("of")).select("text", "places")
                   .mapInPandas(worded, "leaf long, key long, line string").join(keys, ["leaf", "key"])
                   .select("leaf", "key", "n", F.split("line", " ").alias("tokens")), "words")
    votes = words.select("leaf", "n", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").agg(F.sum("n").alias("n"))
    fixed = (votes.groupBy("leaf", "at").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("all"))
             .select("leaf", "at", F.when(F.col("top.n") * 2 > F.col("all"), F.col("top.token")).alias("token")))
    general = (fixed.groupBy(F.col("leaf").alias("of"))
               .agg(F.sort_array(F.collect_list(F.struct("at", "token"))).alias("row"), F.count_if(F.col("token") != VARIABLE).alias("fixed"))
               .where(F.col("fixed") >= F.size("row") * min_fixed).select("of", F.col("row.token").alias("template")))
    fits = F.forall(F.arrays_zip("tokens", "template"), lambda x: x["template"].isNull() | (x["template"] == x["tokens"]))
    fitting = stored(words.join(general, (F.col("leaf") == F.col("of")) & fits).select("leaf", "key"), "fitting")
    shared = seen.join(fitting, ["leaf", "key"], "left_semi").groupBy("leaf").agg(documents).where(recurs).select("leaf")

    return stored(keys.where(recurs).select("key").union(fitting.join(shared, "leaf", "left_semi").select("key")).distinct(), "recurring")


def _marked(spark: SparkSession, wordings: np.ndarray | None) -> Callable[[Column, Column], Column]:
    """For each text, whether the lines up to the last of the places ``at`` are among them, and
    their number. With sorted ``wordings``, only places whose ``key`` is one of them count."""
    shared = spark.sparkContext.broadcast(wordings)

    @F.pandas_udf("gone array<boolean>, n long")
    def of(at: pd.Series, key: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for places, keys in zip(at, key):
            if known is not None:
                places = places[known[np.searchsorted(known, keys).clip(max=len(known) - 1)] == keys] if len(known) else []
            n = 0 if places is None else len(places)
            gone = np.zeros(max(places) + 1 if n else 0, dtype=bool)
            if n:
                gone[places] = True
            rows.append((gone, n))
        return pd.DataFrame(rows, columns=["gone", "n"])

    return of


def _without(text: Column, marked: Column) -> Column:
    """Each text without its lines that are ``marked``. Texts do not go to Python for this."""
    kept = F.filter(F.split(text, "\n", -1), lambda line, at: ~F.coalesce(F.get(marked["gone"], at), F.lit(False)))
    return F.when(marked["n"] > 0, F.array_join(kept, "\n")).otherwise(text)


@in_small_batches
def drop_recurring_lines(docs: DataFrame, text: str = "text", *, depth: int = 3, min_documents: int = 10, min_fixed: float = 0.5,
                         most_sent: int = _SENT) -> DataFrame:
    """``docs`` with the lines of recurring templates removed from ``text``, and the number of
    lines removed in a last column ``n_dropped`` (underscores added if the name is taken).

    Other lines stay as they are, blank ones too. A null text stays null; a text of template
    lines only becomes empty. A template recurs if its lines stand in at least ``min_documents``
    documents, near-duplicates counted once.

    The texts stay where they are: up to ``most_sent`` recurring wordings go to them. If there are
    more, texts and the places of such lines are joined.
    """
    row, parsed, of, places, marks, count = (free_name(docs, c) for c in ("row_id", "parsed", "of_row", "places", "marks", "n_dropped"))
    # Written once, so that every later read sees the same row numbers.
    rows = stored(docs.withColumns({row: F.monotonically_increasing_id(), parsed: _parsed(F.col(text), depth, min_fixed)}), "rows")
    lines = rows.select(F.col(row).alias("row"), F.col(f"{parsed}.print").alias("print"),
                        F.inline(F.arrays_zip(*[F.col(f"{parsed}.{c}").alias(c) for c in ("at", "leaf", "key")])))
    recurring = _recurring(rows.select(F.col(row).alias("row"), F.col(text).alias("text")), lines, depth, min_documents, min_fixed)
    if recurring.count() <= most_sent:
        marked = _marked(docs.sparkSession, np.sort(recurring.toArrow()["key"].to_numpy()))
        found = rows.withColumn(marks, marked(F.col(f"{parsed}.at"), F.col(f"{parsed}.key")))
    else:
        dropped = lines.join(recurring, "key", "left_semi").groupBy(F.col("row").alias(of)).agg(F.collect_list("at").alias(places))
        joined = rows.join(stored(dropped, "dropped"), F.col(row) == F.col(of), "left")
        found = joined.withColumn(marks, _marked(docs.sparkSession, None)(F.col(places), F.col(places)))
    return found.select(*[_without(F.col(text), F.col(marks)).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns],
                        F.col(f"{marks}.n").alias(count))
