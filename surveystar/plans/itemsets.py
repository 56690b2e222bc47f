"""Frequent label sets and association rules with Spark ML's parallel FP-growth.

Transactions are respondents: one per distinct fact respondent, holding the ids of one bridge
(a respondent without pairs is an empty transaction, so it still counts towards N).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.session import stored
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec


def transactions(fact: DataFrame, pairs: DataFrame, bridge: str = "RespondentLanguage",
                 spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """``(ResponseId, items)``: each fact respondent's distinct ids in one bridge."""
    keys = fact.select(spec.key, F.lit(None).cast("int").alias("id"))
    chosen = pairs.where(F.col("bridge") == F.lit(bridge)).select(spec.key, F.col("id").cast("int"))
    return keys.unionByName(chosen).groupBy(spec.key).agg(F.array_sort(F.collect_set("id")).alias("items"))


def minimum_count(min_support: float, n: int) -> int:
    """The least number of transactions that is at least ``min_support * n``, computed exactly."""
    return math.ceil(Fraction(str(min_support)) * n)


def fit_itemsets(baskets: DataFrame, n: int, min_support: float = 0.05, min_confidence: float = 0.3) -> FPGrowthModel:
    """Parallel FP-growth with the exact minimum count.

    FP-growth derives its count threshold as ceil(minSupport * n) in floating point, which can
    land one above the exact threshold (0.05 * 2540 is slightly above 127); passing the
    midpoint below the exact count makes it round to that count.
    """
    count = minimum_count(min_support, n)
    support = (count - 0.5) / n if n else min_support
    return FPGrowth(itemsCol="items", minSupport=max(support, 0.0), minConfidence=min_confidence).fit(baskets)


def frequent_tech_itemsets(fact: DataFrame, pairs: DataFrame, min_support: float = 0.05,
                           bridge: str = "RespondentLanguage", spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Label sets contained in at least ``min_support`` of all transactions."""
    baskets = stored(transactions(fact, pairs, bridge, spec), "baskets")
    n = baskets.count()
    model = fit_itemsets(baskets, n, min_support)
    return model.freqItemsets.select(
        F.array_sort(F.col("items")).cast("array<int>").alias("items"),
        F.col("freq").cast("bigint").alias("freq"), (F.col("freq") / n).alias("support"))


def tech_association_rules(fact: DataFrame, pairs: DataFrame, min_support: float = 0.05,
                           min_confidence: float = 0.3, bridge: str = "RespondentLanguage",
                           spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Rules A -> c from frequent sets S = A + {c}: confidence, lift and support of S."""
    baskets = stored(transactions(fact, pairs, bridge, spec), "baskets")
    model = fit_itemsets(baskets, baskets.count(), min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort(F.col("antecedent")).cast("array<int>").alias("antecedent"),
        F.col("consequent")[0].cast("int").alias("consequent"),
        "confidence", "lift", "support")


# ---------------------------------------------------------------- reference SQL
# Frequent sets by level-wise extension (a recursive statement), for tests: a set is extended
# only by frequent labels above its last one, and kept when enough transactions contain it.

def _itemsets_sql() -> str:
    from surveystar.operators.bridges import bridge_sql_ctes
    from surveystar.operators.clean import LOAD_SQL_CTES
    ctes = bridge_sql_ctes(LOAD_SQL_CTES).replace("WITH snap AS", "WITH RECURSIVE snap AS", 1)
    return ctes + """
, lp AS (SELECT ResponseId, id FROM pairs WHERE bridge = 'RespondentLanguage'),
tx AS (
    SELECT f.ResponseId, list(lp.id) FILTER (WHERE lp.id IS NOT NULL) AS ids
    FROM (SELECT DISTINCT ResponseId FROM clean) f LEFT JOIN lp ON lp.ResponseId = f.ResponseId GROUP BY f.ResponseId
),
n AS (SELECT count(*) AS n, ceil(0.05 * count(*)) AS minimum FROM tx),
single AS (SELECT id, count(*) AS freq FROM lp GROUP BY id HAVING count(*) >= (SELECT minimum FROM n)),
sets(items, last, freq) AS (
    SELECT [id], id, freq FROM single
    UNION ALL
    SELECT list_append(s.items, c.id), c.id,
           (SELECT count(*) FROM tx WHERE list_has_all(tx.ids, list_append(s.items, c.id)))
    FROM sets s JOIN single c ON c.id > s.last
    WHERE (SELECT count(*) FROM tx WHERE list_has_all(tx.ids, list_append(s.items, c.id))) >= (SELECT minimum FROM n)
)
SELECT CAST(items AS INTEGER[]) AS items, CAST(freq AS BIGINT) AS freq, freq / (SELECT n FROM n) AS support FROM sets
"""


FREQUENT_TECH_ITEMSETS_SQL = _itemsets_sql()


def _rules_sql() -> str:
    sets_sql = FREQUENT_TECH_ITEMSETS_SQL
    ctes = sets_sql[:sets_sql.rindex("SELECT CAST(items AS INTEGER[])")]
    return ctes.rstrip() + """
, split AS (SELECT items, freq, unnest(items) AS c FROM sets WHERE len(items) >= 2),
rules AS (
    SELECT list_filter(sp.items, lambda x: x <> sp.c) AS antecedent, sp.c AS consequent,
           sp.freq / a.freq AS confidence, (sp.freq / a.freq) / (sc.freq / (SELECT n FROM n)) AS lift,
           sp.freq / (SELECT n FROM n) AS support
    FROM split sp JOIN sets a ON a.items = list_filter(sp.items, lambda x: x <> sp.c)
    JOIN single sc ON sc.id = sp.c
)
SELECT CAST(antecedent AS INTEGER[]) AS antecedent, CAST(consequent AS INTEGER) AS consequent, confidence, lift, support
FROM rules WHERE confidence >= 0.3
"""


TECH_ASSOCIATION_RULES_SQL = _rules_sql()
