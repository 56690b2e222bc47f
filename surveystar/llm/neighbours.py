"""Approximate nearest neighbours by cosine over a neighbour graph.

The graph is built by NN-descent: neighbours of a neighbour are likely neighbours, so in each
round every vector introduces the vectors around it to each other, until few lists improve.
A query then walks the graph greedily towards ever nearer vectors. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveystar.session import discard, stored

BLOCK = 1024
# How many new acquaintances a vector takes from one introduction; later rounds bring the rest.
TAKES = 8
_PAIRS = "node long, other long, near float"


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a direction: not null,
    not zero, and all components finite."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def cosine(a: str, b: str) -> Column:
    """The cosine of two array columns, in double precision."""
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _best(pairs: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` nearest ``other`` of each ``key``, ties to the smaller one."""
    order = Window.partitionBy(key).orderBy(F.desc("near"), "other")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def _introduce(ids: np.ndarray, unit: np.ndarray, floor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest others within one block, if nearer than its ``floor``."""
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    near[ids[:, None] == ids[None, :]] = -2
    most = min(most, len(ids) - 1)
    if most < 1:
        return ids[:0], ids[:0], near[:0, 0]
    top = np.argpartition(-near, most - 1, axis=1)[:, :most]
    values = np.take_along_axis(near, top, axis=1)
    row, col = np.nonzero((values > floor[:, None]) & (values > -2))
    return ids[row], ids[top[row, col]], values[row, col]


def _frame(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    node, other, near = (np.concatenate(c) for c in zip(*found)) if found else (np.array([]),) * 3
    return pd.DataFrame({"node": node.astype("int64"), "other": other.astype("int64"), "near": near.astype("float32")})


def _first_lists(nodes: DataFrame, count: int, most: int, projections: int, seed: int) -> DataFrame:
    """Neighbours within blocks of vectors that lie side by side on random lines."""
    def along(line: int):
        @F.pandas_udf("double")
        def position(units: pd.Series) -> pd.Series:
            rows = np.stack([np.frombuffer(u, dtype="<f4") for u in units])
            return pd.Series(rows @ np.random.default_rng([seed, line]).standard_normal(rows.shape[1]))

        return position("unit")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start:start + BLOCK]
                unit = np.stack([np.frombuffer(u, dtype="<f4") for u in part["unit"]])
                yield _frame([_introduce(part["node"].to_numpy(), unit, np.full(len(part), -2.0), most)])

    parts = max(1, count // BLOCK)
    lines = [nodes.withColumn("at", along(i)).repartitionByRange(parts, "at").sortWithinPartitions("at").select("node", "unit")
             .mapInPandas(blocks, _PAIRS) for i in range(projections)]
    found = lines[0]
    for line in lines[1:]:
        found = found.union(line)
    return _best(found.distinct(), "node", most)


def _round(nodes: DataFrame, graph: DataFrame, most: int, circle: int = 64) -> DataFrame:
    """Pairs nearer than what the lists hold, found among the vectors around each node.

    A node that many lists name has its circle dealt into parts of about ``circle`` vectors,
    so that none of them is left out and no task gets an unbounded group.
    """
    floors = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= most, F.min("near")).otherwise(F.lit(-2.0)).cast("float").alias("floor"))
    both = graph.select(F.col("node").alias("centre"), F.col("other").alias("member")).union(
        graph.select(F.col("other").alias("centre"), F.col("node").alias("member"))).distinct()
    sizes = both.groupBy(F.col("centre").alias("of")).agg(F.ceil(F.count(F.lit(1)) / circle).alias("parts"))
    members = nodes.join(floors, "node", "left").select(F.col("node").alias("member"), "unit", F.coalesce("floor", F.lit(-2.0).cast("float")).alias("floor"))
    dealt = (both.join(sizes, F.col("centre") == F.col("of"))
             .select("member", "centre", F.pmod(F.xxhash64("member"), F.col("parts")).alias("part"))
             .join(members, "member").repartition("centre", "part").sortWithinPartitions("centre", "part"))

    def circles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A circle cut by the end of a batch is met in two parts; the next rounds make up for it.
        for batch in batches:
            ids, floor = batch["member"].to_numpy(), batch["floor"].to_numpy()
            unit = np.stack([np.frombuffer(u, dtype="<f4") for u in batch["unit"]])
            centre, part = batch["centre"].to_numpy(), batch["part"].to_numpy()
            edges = np.flatnonzero((np.diff(centre) != 0) | (np.diff(part) != 0)) + 1
            found = [_introduce(ids[a:b], unit[a:b], floor[a:b], TAKES) for a, b in zip(chain([0], edges), chain(edges, [len(ids)]))]
            yield _frame(found)

    return dealt.mapInPandas(circles, _PAIRS).distinct()


def build_graph(nodes: DataFrame, *, most: int = 30, projections: int = 4, settled: float = 0.02, seed: int = 5) -> DataFrame:
    """``node``, ``other``, ``near``: up to ``most`` near others of each node.

    ``nodes`` has ``node`` and ``unit`` (the unit vector as packed 32-bit floats). Rounds go on
    until one changes less than the share ``settled`` of all entries.
    """
    count = nodes.count()
    graph = stored(_first_lists(nodes, count, most, projections, seed), "graph")
    while True:
        old = graph.select("node", "other", "near", F.lit(0).alias("new"))
        new = _round(nodes, graph, most).select("node", "other", "near", F.lit(1).alias("new"))
        merged = old.union(new).groupBy("node", "other").agg(F.max("near").alias("near"), F.min("new").alias("new"))
        better = stored(_best(merged, "node", most), "graph")
        total, changed = better.agg(F.count(F.lit(1)), F.coalesce(F.sum("new"), F.lit(0))).first()
        discard(graph)
        graph = better
        if changed <= settled * total:
            return graph.drop("new")


def walk(starts: DataFrame, nodes: DataFrame, graph: DataFrame, *, pool: int = 110) -> DataFrame:
    """``query``, ``other``, ``near``: the ``pool`` nearest nodes that each query meets.

    ``starts`` has ``query``, its ``target`` vector and the ``other`` node to begin at. Each
    step visits the neighbours of all pool members not yet visited from, and ends when every
    member of every pool has been.
    """
    targets = stored(starts.select("query", "target"), "targets")
    vectors = nodes.select(F.col("node").alias("other"), "embedding")
    lists = graph.select(F.col("node").alias("via"), F.col("other").alias("next"))

    def measured(pairs: DataFrame) -> DataFrame:
        return (pairs.join(vectors, "other").join(targets, "query")
                .select("query", "other", cosine("target", "embedding").alias("near"), F.lit(False).alias("visited")))

    pools = stored(measured(starts.select("query", "other")), "pools")
    while not pools.where(~F.col("visited")).isEmpty():
        met = (pools.where(~F.col("visited")).join(lists, F.col("other") == F.col("via")).select("query", F.col("next").alias("other")).distinct()
               .join(pools.select("query", "other"), ["query", "other"], "left_anti"))
        seen = pools.withColumn("visited", F.lit(True))
        nearer = stored(_best(seen.union(measured(met)), "query", pool), "pools")
        discard(pools)
        pools = nearer
    return pools.drop("visited")


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
            most: int = 30, pool: int = 110) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``is_query`` selects by its
    ``vec_id``: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine).

    Vectors without a direction take no part (see ``usable``). Ties go to the smaller id. Where
    there are fewer than ``k`` others, all are returned. A row repeated under one id is one.
    """
    rows = stored(usable(vectors, vec_id, embedding).distinct(), "vectors")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    # The first k + 1 of equal vectors suffice for any query, itself included.
    members = stored(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1), "members")
    firsts = members.where(F.col("place") == 1).select(F.col("vec_id").alias("node"), "embedding")

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        return pd.Series([(v / np.linalg.norm(v)).astype("<f4").tobytes() for v in values], dtype=object)

    nodes = stored(firsts.withColumn("unit", packed("embedding")), "nodes")
    graph = build_graph(nodes.select("node", "unit"), most=most)

    keys = nodes.select("node", F.col("embedding").alias("of"))
    asked = stored(rows.where(is_query).join(keys, F.col("embedding") == F.col("of")).select(F.col("vec_id").alias("query_id"), "node"), "asked")
    starts = nodes.join(asked, "node", "left_semi").select(F.col("node").alias("query"), F.col("embedding").alias("target"), F.col("node").alias("other"))
    found = walk(starts, nodes, graph, pool=max(pool, k + 1))

    copies = members.join(keys, F.col("embedding") == F.col("of")).select(F.col("node").alias("other"), "vec_id")
    candidates = found.join(copies, "other").select("query", F.col("vec_id").alias("other"), "near")
    best = _best(candidates, "query", k + 1)
    answers = asked.join(best, F.col("node") == F.col("query")).where(F.col("other") != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("near"), "other")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias("vec_id"), F.col("near").alias("score")))
