"""Bridges: many-to-many links from respondents to the labels they chose.

All bridges are built in one pass. Every multi-select cell of a row becomes a tagged entry of
one long frame ``(bridge, dimension, ResponseId, pos, item)``; items are trimmed, matched to
their dimension by a single broadcast join on ``(dimension, name)`` and deduplicated by a
single shuffle. A label shared by two dimensions therefore matches in each with that
dimension's own id, and each bridge is a partition of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.lists import item_trim, multiselect_split
from surveystar.session import bounded_broadcast
from surveystar.spec import DEVELOPER_SURVEY, BridgeSpec, SurveySpec


def _bridges(spec: SurveySpec, bridges: Sequence[BridgeSpec] | None) -> Sequence[BridgeSpec]:
    return tuple(bridges) if bridges is not None else spec.bridges


def exploded_items(df: DataFrame, column: str, key: str = "ResponseId",
                   extra: Sequence[str] = ("source_file",), delimiter: str = ";") -> DataFrame:
    """One row per item of one multi-select column: key, extra columns, ``pos`` and ``item``.

    Items are untrimmed; a NULL cell gives no rows and an empty cell one empty item.
    """
    keep = [key, *[c for c in extra if c in df.columns]]
    return df.select(*keep, F.posexplode(multiselect_split(F.col(column), delimiter)).alias("pos", "item"))


def bridge_items(df: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY,
                 bridges: Sequence[BridgeSpec] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Trimmed, non-empty items of every bridge column as ``(bridge, dimension, key, item)``.

    ``extra`` names further columns carried along (for example ``source_file``).
    """
    bridges = _bridges(spec, bridges)
    carried = [spec.key, *extra]
    cells = F.array(*[
        F.struct(F.lit(b.bridge).alias("bridge"), F.lit(b.dimension).alias("dimension"),
                 F.col(f"`{b.column}`").alias("cell"))
        for b in bridges
    ])
    tagged = df.select(*carried, F.inline(cells))
    items = tagged.select(
        "bridge", "dimension", *carried,
        F.explode(multiselect_split(F.col("cell"), spec.list_delimiter)).alias("raw"),
    )
    return (
        items.select("bridge", "dimension", *carried, item_trim(F.col("raw")).alias("item"))
        .where(F.col("item") != F.lit(""))
    )


def _label_lookup(labels: DataFrame) -> DataFrame:
    return bounded_broadcast(
        labels.select(F.col("dimension").alias("__dim"), F.col("name").alias("__name"), F.col("id")), source=labels
    )


def lookup_items(items: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Join items to their dimension's labels on the exact text (case and Unicode form matter).

    ``left`` keeps unknown items with a NULL id, ``inner`` keeps matches only, and
    ``left_anti`` returns the items no label matches.
    """
    lookup = _label_lookup(labels)
    cond = (items["dimension"] == lookup["__dim"]) & (items["item"] == lookup["__name"])
    joined = items.join(lookup, cond, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop("__dim", "__name")


def distinct_pairs(matched: DataFrame, key: str = "ResponseId") -> DataFrame:
    """Distinct ``(bridge, key, id)``: a label listed twice or a repeated line gives one pair."""
    return matched.select("bridge", key, "id").distinct()


def bridges_all(clean: DataFrame, labels: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY,
                bridges: Sequence[BridgeSpec] | None = None) -> DataFrame:
    """Every bridge's pairs in one long frame ``(bridge, ResponseId, id)``."""
    matched = lookup_items(bridge_items(clean, spec, bridges), labels, "inner")
    return distinct_pairs(matched, spec.key)


def build_bridge(clean: DataFrame, labels: DataFrame, column: str = "LanguageHaveWorkedWith",
                 spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """One bridge table: distinct ``(ResponseId, id)`` for one multi-select column."""
    b = spec.bridge(column)
    return bridges_all(clean, labels, spec, [b]).select(spec.key, "id")


def dimension_lookup(clean: DataFrame, labels: DataFrame, column: str = "LanguageHaveWorkedWith",
                     spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Every non-empty trimmed item of one column with its label id, NULL when unknown."""
    items = bridge_items(clean, spec, [spec.bridge(column)])
    return lookup_items(items, labels, "left").select(spec.key, "item", "id")


def dimension_match(clean: DataFrame, labels: DataFrame, column: str = "LanguageHaveWorkedWith",
                    spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """The items of one column that match a label; unknown items are dropped."""
    items = bridge_items(clean, spec, [spec.bridge(column)])
    return lookup_items(items, labels, "inner").select(spec.key, "item", "id")


def unmatched_items(clean: DataFrame, labels: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY,
                    bridges: Sequence[BridgeSpec] | None = None) -> DataFrame:
    """Items the bridges drop because no label matches, per bridge and exact item text.

    ``occurrences`` counts every item (repeats included); ``respondents`` counts distinct
    keys. Spark plans the distinct count as a two-level aggregation, so a very common item
    (such as ``NA``) is spread over many tasks instead of landing in one.
    """
    unknown = lookup_items(bridge_items(clean, spec, bridges), labels, "left_anti")
    return unknown.groupBy("bridge", "item").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(spec.key).alias("respondents"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the bridge outputs, built on the load's CTEs (``clean``). ``seed``
# numbers labels, ``items`` holds trimmed non-empty items of all 14 columns, ``matched`` the
# items with a label and ``pairs`` the distinct bridge rows.

def _items_sql(bridges) -> str:
    parts = [
        f"SELECT '{b.bridge}' AS bridge, '{b.dimension}' AS dimension, ResponseId, "
        f"trim(unnest(string_split(\"{b.column}\", ';')), ' ') AS item FROM clean"
        for b in bridges
    ]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE item <> ''"


SEED_SQL = ("SELECT dimension, CAST(count(*) OVER (PARTITION BY dimension ORDER BY seed_order) AS INTEGER) AS id, "
            "name FROM vocab_labels")


def bridge_sql_ctes(load_ctes: str, bridges=DEVELOPER_SURVEY.bridges) -> str:
    return load_ctes + f""",
seed AS ({SEED_SQL}),
items AS ({_items_sql(bridges)}),
matched AS (SELECT i.bridge, i.dimension, i.ResponseId, i.item, s.id FROM items i
            JOIN seed s ON s.dimension = i.dimension AND s.name = i.item),
pairs AS (SELECT DISTINCT bridge, ResponseId, id FROM matched)
"""


def _bridge_sql() -> dict[str, str]:
    from surveystar.operators.clean import LOAD_SQL_CTES
    lang = [b for b in DEVELOPER_SURVEY.bridges if b.column == "LanguageHaveWorkedWith"]
    one = bridge_sql_ctes(LOAD_SQL_CTES, lang)
    every = bridge_sql_ctes(LOAD_SQL_CTES)
    return {
        "lookup": one + "SELECT i.ResponseId, i.item, s.id FROM items i LEFT JOIN seed s "
                        "ON s.dimension = i.dimension AND s.name = i.item",
        "match": one + "SELECT ResponseId, item, id FROM matched",
        "pairs": one + "SELECT ResponseId, id FROM pairs",
        "all": every + "SELECT bridge, ResponseId, id FROM pairs",
        "unmatched": every + (
            "SELECT bridge, item, count(*) AS occurrences, count(DISTINCT ResponseId) AS respondents FROM items i "
            "WHERE NOT EXISTS (SELECT 1 FROM seed s WHERE s.dimension = i.dimension AND s.name = i.item) "
            "GROUP BY bridge, item"),
    }


_SQL = _bridge_sql()
DIMENSION_LOOKUP_SQL = _SQL["lookup"]
DIMENSION_MATCH_SQL = _SQL["match"]
DISTINCT_PAIRS_SQL = _SQL["pairs"]
BUILD_BRIDGE_SQL = _SQL["pairs"]
BRIDGES_ALL_SQL = _SQL["all"]
UNMATCHED_ITEMS_SQL = _SQL["unmatched"]
