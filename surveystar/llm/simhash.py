"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, what most of the text's word shingles have. Texts
are linked if their fingerprints differ in few bits. To find such pairs without comparing all,
a fingerprint is embedded as 32 counts of the bits set in its two-bit segments. The Manhattan
distance of two embeddings never exceeds the number of differing bits. So the 32 axes are
dealt into twice as many blocks as bits may differ: a near pair agrees in at least half of the
blocks, and shares the grid cell that some choice of half the blocks spans.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.common import free_name, with_row_ids
from surveystar.llm.components import components
from surveystar.session import stored

SEED = 42
_CHUNK = 1 << 15
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased. A text of fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, parts, repeat(SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _CHUNK):
        block = np.fromiter(hashes, dtype="<u8", count=min(_CHUNK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint once in each grid: ``grid``, ``cell``, ``print``, ``node``."""
    edges = np.linspace(0, 32, 2 * max_bits + 1).astype(int)
    blocks = [sum(3 << 2 * axis for axis in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [_signed(sum(chosen)) for chosen in combinations(blocks, max_bits)]
    low = F.lit(_LOW_BITS).cast("long")
    first, second = F.col("print").bitwiseAND(low), F.shiftrightunsigned("print", 1).bitwiseAND(low)
    # Both bits set make 2, one of them 1; this is their sum without an overflow in the top segment.
    counts = F.shiftleft(first.bitwiseAND(second), 1).bitwiseOR(first.bitwiseXOR(second))
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m).cast("long")).alias("cell"))
                      for i, m in enumerate(masks)])
    return prints.withColumn("counts", counts).select("print", "node", F.inline(grids))


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all ``prints`` differing in up to ``max_bits``, without listing pairs.

    Two such fingerprints have a value between them that is within half the distance of each.
    Around each value, all fingerprints are linked to the smallest of the nearer ones. At most
    a few thousand values, hence members, lie so close to any one.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(far + 1) for bits in combinations(range(64), n)]
    around = prints.select("node", "print", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
    hub = F.min(F.when(F.bit_count("flip") <= near, F.col("node"))).alias("a")
    return (around.groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
            .agg(hub, F.collect_set("node").alias("members")).where(F.col("a").isNotNull())
            .select("a", F.explode("members").alias("b")).where(F.col("a") != F.col("b")).distinct())


def near_links(prints: DataFrame, max_bits: int = 3, max_cell: int = 2000) -> DataFrame:
    """Links ``(a, b)`` between nodes, enough to connect all fingerprints that differ in at
    most ``max_bits`` (at least 1).

    ``prints`` has distinct values ``print`` and their ``node``. Within a grid cell, pairs
    whose total bit counts are close enough are compared exactly. Fingerprints from cells of
    more than ``max_cell`` members are linked around the values between them instead, so the
    work grows with the number of fingerprints, not with the square of a group.
    """
    cells = stored(_cells(prints, max_bits), "cells")
    full = stored(cells.groupBy("grid", "cell").count().where(F.col("count") > max_cell).select("grid", "cell"), "full")
    if full.isEmpty():
        sparse, crowded = cells, None
    else:
        sparse = cells.join(full, ["grid", "cell"], "left_anti")
        crowded = cells.join(full, ["grid", "cell"], "left_semi").select("print", "node").distinct()
    left = sparse.select("grid", "cell", F.col("print").alias("p"), F.col("node").alias("a"))
    right = sparse.select("grid", "cell", F.col("print").alias("q"), F.col("node").alias("b"))
    close = F.abs(F.bit_count("p") - F.bit_count("q")) <= max_bits
    pairs = (left.join(right, (left["grid"] == right["grid"]) & (left["cell"] == right["cell"]) & (F.col("p") < F.col("q"))
                       & close & (_differing("p", "q") <= max_bits)).select("a", "b"))
    return pairs if crowded is None else pairs.union(_crowded_links(crowded, max_bits))


def groups(rows: DataFrame, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of each distinct ``print``: ``of`` (the print) and ``component_id``.

    ``rows`` has ``doc_id`` and ``print``. The component is the smallest id reachable over links.
    """
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull()), "distinct")
    linked = components(near_links(prints, max_bits).where(F.col("a") != F.col("b"))).withColumnRenamed("node", "linked")
    return (prints.join(linked, F.col("node") == F.col("linked"), "left")
            .select(F.col("print").alias("of"), F.coalesce("component", "node").alias("component_id")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    The component is the smallest id reachable over links, the document's own included. Null
    texts count as empty. Texts without words have fingerprint zero and link like any other.
    A row with a null id links nothing and is in no component.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("print")), "prints")
    return (rows.join(groups(rows, max_bits), F.col("print") == F.col("of"), "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, repeated rows included."""
    row = free_name(docs, "row_id")
    rows = with_row_ids(docs, row)
    found = near_duplicates(rows, row, text, **settings)
    extra = stored(found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(row)), "copies")
    return rows.join(extra, row, "left_anti").select(docs.columns)
