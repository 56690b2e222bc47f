"""Mixes documents of several sources to target weights.

Each source gets a budget of words. As many complete passes over a source as fit come first.
The rest is drawn without replacement: a document's key is exponentially distributed with its
quality as the rate, and the smallest keys are taken until the budget is filled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveystar.llm.common import WORD_PATTERN, free_name
from surveystar.session import stored

_MARKS = r"[#*$%&|<>!]"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plain_text_quality(text: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of marks in a text."""
    marks = F.regexp_count(text, F.lit(_MARKS)) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 10 * marks), F.lit(0.05))


def share_out(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """The budget of each source: ``share`` of all words by weight, up to ``most`` times its size.

    Sources in code point order, null last, take the ``weights`` in turn. What a source cannot
    take is shared among the others by weight, until none exceeds its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, budget = share * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        over = [s for s in order if s in open_ and left * weight[s] / total > most * sizes[s]]
        if not over:
            return budget | {s: left * weight[s] / total for s in open_}
        for s in over:
            budget[s] = float(most * sizes[s])
            left -= budget[s]
            open_.remove(s)
    return budget


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", *,
        quality: Column | None = None, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
        seed: int = 7, bucket_rows: int = 2_000) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (underscores added to names that are taken).

    ``size`` is the number of words, ``copies`` how often the mix holds the document, and
    ``taken`` the words this makes. Per source, the words taken miss the target by at most
    half a document. The draw depends on ``seed`` and each row's id, source and text only, so
    reruns agree; rows equal in all three are drawn together. A null source is a source of its
    own; documents without words take part and add nothing.

    Only one total per source reaches the driver, which a mix names anyway. Keys are cut into
    buckets of about ``bucket_rows`` documents, and only in the bucket where a source's budget
    ends are documents sorted.
    """
    names = {c: free_name(docs, c) for c in ("size", "source_size", "target", "copies", "taken", "draw_key", "draw_tie", "at_source")}
    of, key, tie, size, at = (names[c] for c in ("at_source", "draw_key", "draw_tie", "size", "source_size"))
    draw = F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.col(source).cast("string"), F.col(text))
    uniform = (F.pmod(draw, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.withColumns({
        of: F.col(source).cast("string"), size: word_count(F.col(text)), tie: draw,
        key: -F.log(uniform) / F.greatest(plain_text_quality(F.col(text)) if quality is None else quality, F.lit(1e-6))})
    keys = stored(sized.select(F.col(of).alias("source"), F.col(size).alias("size"), F.col(key).alias("key"), F.col(tie).alias("tie")), "keys")

    totals = keys.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r.source: r["size"] for r in totals}
    budget = share_out(sizes, weights, share, most)
    plan = []
    for r in totals:
        whole = math.floor(budget[r.source] / r["size"] + 1e-12) if r["size"] else 0
        plan.append((r.source, r["size"], budget[r.source], whole, float(budget[r.source] - whole * r["size"])))
    sources = docs.sparkSession.createDataFrame(plan, "of string, total long, target double, whole int, rest double")

    buckets = max([1, *(r["rows"] // bucket_rows for r in totals)])
    part = F.floor((1 - F.exp(-F.col("key"))) * buckets)
    keys = keys.withColumn("part", part)
    order = Window.partitionBy("source").orderBy("part")
    sums = keys.groupBy("source", "part").agg(F.sum("size").alias("words"))
    last = (sums.withColumn("before", F.sum("words").over(order) - F.col("words"))
            .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select(F.col("source").alias("in_source"), F.col("part").alias("in_part"), "before", "rest"))
    within = Window.partitionBy("source").orderBy("key", "tie")
    cuts = (keys.join(last, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part")))
            .withColumn("start", F.col("before") + F.sum("size").over(within) - F.col("size"))
            .where(F.col("start") + F.col("size") / 2 > F.col("rest"))
            .groupBy("source").agg(F.min(F.struct("key", "tie")).alias("cut"))
            .select(F.col("source").alias("cut_source"), "cut"))
    cuts = last.select("in_source", "in_part").join(cuts, F.col("in_source").eqNullSafe(F.col("cut_source")), "left")
    plan_of = stored(sources.join(cuts, F.col("of").eqNullSafe(F.col("in_source")), "left")
                     .select("of", "total", "target", "whole", "rest", "in_part", "cut"), "plan")

    own = {c: free_name(docs, f"mix_{c}") for c in plan_of.columns}
    before_cut = (F.when(F.col(own["cut"]).isNotNull(), F.struct(F.col(key).alias("key"), F.col(tie).alias("tie")) < F.col(own["cut"]))
                  .otherwise(F.floor((1 - F.exp(-F.col(key))) * buckets) <= F.col(own["in_part"])))
    drawn = F.coalesce((F.col(own["rest"]) > 0) & before_cut, F.lit(False))
    out = sized.join(F.broadcast(plan_of.withColumnsRenamed(own)), F.col(of).eqNullSafe(F.col(own["of"])))
    copies = F.col(own["whole"]) + drawn.cast("int")
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(size), F.col(own["total"]).alias(at), F.col(own["target"]).alias(names["target"]),
                      copies.alias(names["copies"]), (copies * F.col(size)).alias(names["taken"]))
