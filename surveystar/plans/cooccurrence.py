"""Co-use of labels: pair counts, Jaccard overlap, connected clusters and PageRank.

Pair counts are the off-diagonal entries of the Gram matrix XᵀX, X being the respondent ×
label 0/1 matrix of one bridge. Each task adds up the Gram matrix of its own respondents with
numpy (one dense V × V array, V the dimension size), and Spark sums the per-task matrices.
So no task ever lists the label pairs of a respondent, and the work grows with respondents
times their labels, not with the square of a popular label's users.

The co-use graph has one node per label, so it is as small as the vocabulary. Its clusters
and ranks are computed with plain iterative DataFrame passes (message passing along edges),
with the lineage cut by reliable checkpoints to the session's checkpoint directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.session import BROADCAST_ROW_LIMIT, work_root
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec

_GRAM_SCHEMA = "id_a int, id_b int, together long"


def cooccurrence_counts(pairs: DataFrame, bridge: str = "RespondentLanguage",
                        spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """``(id_a, id_b, together)`` for ``id_a <= id_b``; the diagonal holds each label's users.

    Pairs are distinct, so each respondent's id list (bounded by the dimension size) is built
    by one grouping on the respondent key; every task then contributes its Gram matrix.
    """
    # Defined inside so that it is shipped to Python workers by value.
    def _partition_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((0, 0), dtype=np.int64)
        for batch in batches:
            if batch.empty:
                continue
            lists = batch["ids"]
            lengths = lists.map(len).to_numpy()
            if lengths.sum() == 0:
                continue
            flat = np.concatenate([np.asarray(v, dtype=np.int64) for v in lists if len(v)])
            size = int(flat.max()) + 1
            if size > gram.shape[0]:
                grown = np.zeros((size, size), dtype=np.int64)
                grown[: gram.shape[0], : gram.shape[1]] = gram
                gram = grown
            rows = np.repeat(np.arange(len(lists)), lengths)
            x = np.zeros((len(lists), gram.shape[0]), dtype=np.int64)
            x[rows, flat] = 1
            gram += x.T @ x
        a, b = np.nonzero(np.triu(gram))
        if len(a):
            yield pd.DataFrame({"id_a": a.astype("int32"), "id_b": b.astype("int32"), "together": gram[a, b]})

    sets = (pairs.where(F.col("bridge") == F.lit(bridge))
            .groupBy(spec.key).agg(F.collect_list(F.col("id").cast("int")).alias("ids")))
    partial = sets.select("ids").mapInPandas(_partition_gram, _GRAM_SCHEMA)
    return partial.groupBy("id_a", "id_b").agg(F.sum("together").alias("together"))


def tech_pair_cooccurrence(pairs: DataFrame, bridge: str = "RespondentLanguage",
                           spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """For labels a < b used together at least once: respondents using both, and Jaccard."""
    counts = _cut(cooccurrence_counts(pairs, bridge, spec))
    users = counts.where(F.col("id_a") == F.col("id_b")).select(F.col("id_a").alias("id"), F.col("together").alias("n"))
    off = counts.where(F.col("id_a") < F.col("id_b"))
    na = users.select(F.col("id").alias("id_a"), F.col("n").alias("n_a"))
    nb = users.select(F.col("id").alias("id_b"), F.col("n").alias("n_b"))
    # Per-label user counts come out of the same aggregation; adaptive execution broadcasts
    # them at run time once their measured size is known to be small.
    joined = off.join(na, "id_a").join(nb, "id_b")
    jaccard = F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))
    return joined.select("id_a", "id_b", F.col("together").cast("bigint"), jaccard.alias("jaccard"))


def label_nodes(pairs: DataFrame, bridge: str = "RespondentLanguage") -> DataFrame:
    return pairs.where(F.col("bridge") == F.lit(bridge)).select(F.col("id").cast("int").alias("id")).distinct()


def _both_directions(edges: DataFrame, weight: str | None = None) -> DataFrame:
    cols = [weight] if weight else []
    fwd = edges.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"), *cols)
    back = edges.select(F.col("id_b").alias("src"), F.col("id_a").alias("dst"), *cols)
    return fwd.unionByName(back)


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest node id reachable from each node (itself if isolated).

    Each pass lowers a node's label to the smallest label among its neighbours; the loop
    stops when a pass changes nothing.
    """
    links = _cut(_both_directions(edges))
    labels = _cut(nodes.select("id", F.col("id").alias("component")))
    while True:
        offers = (links.join(labels, links["src"] == labels["id"])
                  .groupBy("dst").agg(F.min("component").alias("offer")))
        updated = (labels.join(offers, labels["id"] == offers["dst"], "left")
                   .select("id", F.least("component", F.coalesce("offer", "component")).alias("component"),
                           (F.col("offer") < F.col("component")).alias("__changed")))
        updated = _cut(updated)
        changed = updated.where(F.col("__changed")).limit(1).count()
        labels = updated.drop("__changed")
        if not changed:
            break
    return labels.select(F.col("id").cast("int"), F.col("component").cast("int"))


def tech_cooccurrence_components(pairs: DataFrame, min_jaccard: float = 0.1, bridge: str = "RespondentLanguage",
                                 spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Clusters of labels linked when their Jaccard overlap is at least ``min_jaccard``."""
    edges = tech_pair_cooccurrence(pairs, bridge, spec).where(F.col("jaccard") >= F.lit(min_jaccard))
    return connected_components(label_nodes(pairs, bridge), edges.select("id_a", "id_b"))


def _matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product of two sparse matrices given as ``(i, j, v)`` entries.

    The product is the sum over k of (column k of a) x (row k of b). Column k and row k are
    gathered by one grouping each and joined on k; every task then adds up the outer products
    of its k values in one dense numpy array and emits it, and Spark sums the partial arrays.
    """
    def outer_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((0, 0))
        for batch in batches:
            for col, row in zip(batch["col"], batch["row"]):
                ci = np.array([e["i"] for e in col], dtype=np.int64)
                cv = np.array([e["v"] for e in col], dtype=np.float64)
                rj = np.array([e["j"] for e in row], dtype=np.int64)
                rv = np.array([e["v"] for e in row], dtype=np.float64)
                size = int(max(ci.max(initial=0), rj.max(initial=0))) + 1
                if size > acc.shape[0]:
                    grown = np.zeros((size, size))
                    grown[: acc.shape[0], : acc.shape[1]] = acc
                    acc = grown
                acc[np.ix_(ci, rj)] += np.outer(cv, rv)
        i, j = np.nonzero(acc)
        if len(i):
            yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "v": acc[i, j]})

    cols = a.groupBy(F.col("j").alias("k")).agg(F.collect_list(F.struct("i", "v")).alias("col"))
    rows = b.groupBy(F.col("i").alias("k")).agg(F.collect_list(F.struct("j", "v")).alias("row"))
    partial = cols.join(rows, "k").select("col", "row").mapInPandas(outer_sums, "i int, j int, v double")
    return partial.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _matvec(m: DataFrame, x: DataFrame, broadcast_x: bool) -> DataFrame:
    """``(id, x)`` = m times x, with m as ``(i, j, v)`` entries and x as ``(id, x)``."""
    vec = x.select(F.col("id").alias("j"), F.col("x").alias("__x"))
    return (m.join(F.broadcast(vec) if broadcast_x else vec, "j")
            .groupBy(F.col("i").alias("id")).agg(F.sum(F.col("v") * F.col("__x")).alias("__mx")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-15) -> DataFrame:
    """PageRank of an undirected weighted graph; dangling nodes spread their rank evenly.

    ``edges`` holds ``(id_a, id_b, weight)`` once per undirected edge. The ranks solve
    r(v) = (1 - d) / n + d * (sum_u r(u) w(u, v) / W(u) + sum over nodes without edges r(u) / n).
    Because the teleport and dangling terms are the same for every node, r is proportional
    to x = sum over j >= 0 of (d M)^j 1, M being the transition matrix of the nodes with edges.
    The series is summed by doubling: with P = (d M)^m and x_m its first m terms,
    x_2m = x_m + P x_m and P becomes P squared, so K rounds give 2^K terms; K is chosen so that
    the omitted tail, below d^(2^K) in relative terms, is under ``tol``. Ranks sum to 1.
    """
    links = _both_directions(edges, "weight")
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("__wsum"))
    step = _cut(links.join(out_weight, "src").select(
        F.col("dst").cast("int").alias("i"), F.col("src").cast("int").alias("j"),
        (F.lit(damping) * F.col("weight") / F.col("__wsum")).alias("v")))
    ids = _cut(nodes.select(F.col("id").cast("int").alias("id")))
    x = _cut(ids.select("id", F.lit(1.0).alias("x")))
    # One node per label: the vector is broadcast to each product when its size allows.
    small = ids.count() <= BROADCAST_ROW_LIMIT
    rounds = max(1, math.ceil(math.log2(math.log(tol) / math.log(damping)))) if 0 < damping < 1 else 1
    for r in range(rounds):
        moved = _matvec(step, x, small)
        x = _cut(x.join(moved, "id", "left").select("id", (F.col("x") + F.coalesce("__mx", F.lit(0.0))).alias("x")))
        if r + 1 < rounds:
            step = _cut(_matmul(step, step))
    total = x.agg(F.sum("x")).scalar()
    return x.select("id", (F.col("x") / total).alias("rank"))


def tech_pagerank(pairs: DataFrame, bridge: str = "RespondentLanguage", spec: SurveySpec = DEVELOPER_SURVEY,
                  damping: float = 0.85) -> DataFrame:
    """Centrality of labels in the co-use graph weighted by respondents using both."""
    edges = tech_pair_cooccurrence(pairs, bridge, spec).select("id_a", "id_b", F.col("together").cast("double").alias("weight"))
    return pagerank(label_nodes(pairs, bridge), edges, damping)


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement of the pair counts by brute force (a self-join), used by tests only.

def _pairs_sql() -> str:
    from surveystar.operators.bridges import bridge_sql_ctes
    from surveystar.operators.clean import LOAD_SQL_CTES
    return bridge_sql_ctes(LOAD_SQL_CTES) + """
, lp AS (SELECT ResponseId, id FROM pairs WHERE bridge = 'RespondentLanguage'),
n AS (SELECT id, count(*) AS n FROM lp GROUP BY id)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS together, count(*) / (na.n + nb.n - count(*)) AS jaccard
FROM lp a JOIN lp b ON a.ResponseId = b.ResponseId AND a.id < b.id
JOIN n na ON na.id = a.id JOIN n nb ON nb.id = b.id
GROUP BY a.id, b.id, na.n, nb.n
"""


TECH_PAIR_COOCCURRENCE_SQL = _pairs_sql()


def _components_sql() -> str:
    pair_sql = _pairs_sql()
    body = pair_sql[pair_sql.index("SELECT a.id AS id_a"):]
    ctes = pair_sql[:pair_sql.index("SELECT a.id AS id_a")].replace("WITH snap AS", "WITH RECURSIVE snap AS", 1)
    return ctes + f""", pj AS ({body}),
e AS (SELECT id_a AS s, id_b AS d FROM pj WHERE jaccard >= 0.1
      UNION SELECT id_b, id_a FROM pj WHERE jaccard >= 0.1),
nodes AS (SELECT DISTINCT id FROM lp),
reach(start, node) AS (SELECT id, id FROM nodes UNION SELECT r.start, e.d FROM reach r JOIN e ON e.s = r.node)
SELECT CAST(start AS INTEGER) AS id, CAST(min(node) AS INTEGER) AS component FROM reach GROUP BY start
"""


TECH_COOCCURRENCE_COMPONENTS_SQL = _components_sql()


def _pagerank_sql(damping: float = 0.85, steps: int = 300) -> str:
    pair_sql = _pairs_sql()
    body = pair_sql[pair_sql.index("SELECT a.id AS id_a"):]
    ctes = pair_sql[:pair_sql.index("SELECT a.id AS id_a")].replace("WITH snap AS", "WITH RECURSIVE snap AS", 1)
    return ctes + f""", pj AS ({body}),
e AS (SELECT id_a AS s, id_b AS d, CAST(together AS DOUBLE) AS w FROM pj
      UNION ALL SELECT id_b, id_a, CAST(together AS DOUBLE) FROM pj),
nodes AS (SELECT DISTINCT id FROM lp),
outw AS (SELECT s, sum(w) AS ws FROM e GROUP BY s),
m AS (SELECT e.d AS i, e.s AS j, {damping} * e.w / outw.ws AS v FROM e JOIN outw ON outw.s = e.s),
x(it, id, val) AS (
    SELECT 0, id, CAST(1.0 AS DOUBLE) FROM nodes
    UNION ALL
    SELECT x.it + 1, x.id, 1.0 + coalesce((SELECT sum(m.v * x2.val) FROM m JOIN x x2 ON x2.id = m.j
                                           WHERE m.i = x.id), 0)
    FROM x WHERE x.it < {steps}
)
SELECT CAST(id AS INTEGER) AS id, val / sum(val) OVER () AS rank FROM x WHERE it = {steps}
"""


# PageRank by the same fixed point, iterated 300 times (the omitted tail is below 0.85^300).
TECH_PAGERANK_SQL = _pagerank_sql()
