"""Which labels were meant by answers that match none.

Answers must equal a label to count, so a difference in case, spacing or Unicode form loses
them. Both sides are brought to one form and matched again, within the dimension that the
answer's column is about. What remains are typing errors: for these, labels within a small edit
distance are suggested. All of this works on the report of unmatched answers, which has a row
per distinct text however often it was given.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from surveystar.operators.bridges import UNMATCHED_ITEMS_SQL
from surveystar.session import bounded_broadcast
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec


@F.pandas_udf(StringType())
def plain_form(texts: pd.Series) -> pd.Series:
    """Accents composed with their letters, lower case, single spaces and none at the ends.

    Any white space counts, line breaks and no-break spaces included. NULL stays NULL.
    """
    return texts.map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split()))


def _by_bridge(seed: DataFrame, spec: SurveySpec) -> DataFrame:
    """``(bridge, id, label, form)``: every label under each bridge that can name it."""
    bridges = seed.sparkSession.createDataFrame([(b.bridge, b.dimension) for b in spec.bridges], "bridge string, dimension string")
    return bridges.join(seed, "dimension").select("bridge", "id", F.col("name").alias("label"), plain_form("name").alias("form"))


def repaired_items(unmatched: DataFrame, seed: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """``unmatched`` (of ``unmatched_items``) with the ``id`` and ``label`` of the one label whose
    plain form equals the item's; both NULL if there is none or several."""
    only = (_by_bridge(seed, spec).groupBy("bridge", "form").agg(F.count(F.lit(1)).alias("n"), F.first("id").alias("id"), F.first("label").alias("label"))
            .where(F.col("n") == 1).drop("n"))
    return (unmatched.withColumn("form", plain_form("item")).join(bounded_broadcast(only, source=seed), ["bridge", "form"], "left")
            .select("bridge", "item", "id", "label", "occurrences", "respondents"))


def _fragments(form: Column, pieces: Column) -> Column:
    """``form`` cut into ``pieces`` parts of nearly equal length, each with its place."""
    size = F.length(form)
    def bound(i: Column) -> Column:
        return F.floor(i * size / pieces).cast("int")

    return F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.struct(
        i.alias("part"), bound(i).alias("start"), F.substring(form, bound(i) + 1, bound(i + 1) - bound(i)).alias("text")))


def suggested_labels(unmatched: DataFrame, seed: DataFrame, most: int = 2, part: int = 4, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """The nearest labels of each unmatched item: ``(bridge, item, id, label, distance,
    occurrences, respondents)``, with a row for each of equally near ones.

    The distance counts the characters to insert, delete or replace between the plain forms. It
    is at most ``most``, and at most one in ``part`` characters of the item.

    A label with up to ``most`` errors keeps one of ``most + 1`` fragments whole, at most
    ``most`` places away. So items and labels only meet where they share a fragment, and the
    exact distance is computed for these pairs alone.
    """
    pieces = F.lit(most + 1)
    labels = _by_bridge(seed, spec).withColumn("fragment", F.explode(_fragments(F.col("form"), pieces)))
    index = labels.select("bridge", "id", "label", F.col("form").alias("meant"), F.length("form").alias("length"), F.col("fragment.start").alias("start"),
                          F.col("fragment.text").alias("text"))
    items = unmatched.withColumn("form", plain_form("item"))
    # Every stretch of the item that could be a fragment of a label about as long.
    lengths = F.array_distinct(F.transform(F.sequence(F.lit(-most), F.lit(most + pieces)), lambda d: F.greatest(F.lit(0), F.floor((F.length("form") + d) / pieces).cast("int"))))
    starts = (items.select("bridge", "item", "form", "occurrences", "respondents", F.explode(lengths).alias("width"))
              .select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.length("form") - F.col("width")))).alias("at"))
              .select("bridge", "item", "form", "occurrences", "respondents", "at", F.substring("form", F.col("at") + 1, F.col("width")).alias("text")))
    near = (starts.join(bounded_broadcast(index), ["bridge", "text"])
            .where((F.abs(F.col("at") - F.col("start")) <= most) & (F.abs(F.length("form") - F.col("length")) <= most))
            .select("bridge", "item", "form", "id", "label", "meant", "occurrences", "respondents").distinct()
            .withColumn("distance", F.levenshtein("form", "meant")))
    allowed = near.where((F.col("distance") <= most) & (part * F.col("distance") <= F.length("form")))
    best = allowed.groupBy("bridge", "item").agg(F.min("distance").alias("distance"))
    return allowed.join(best, ["bridge", "item", "distance"]).select("bridge", "item", "id", "label", "distance", "occurrences", "respondents")


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement of the repairs, built on that of the unmatched items; used by tests.

def _repaired_sql() -> str:
    bridges = ", ".join(f"('{b.bridge}', '{b.dimension}')" for b in DEVELOPER_SURVEY.bridges)
    space = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]+"
    form = f"trim(regexp_replace(lower(nfc_normalize(%s)), '{space}', ' ', 'g'), ' ')"
    return f"""
WITH unmatched AS ({UNMATCHED_ITEMS_SQL}), bridges AS (SELECT * FROM (VALUES {bridges}) AS t(bridge, dimension)),
labels AS (SELECT bridge, {form % "name"} AS form, count(*) AS n, any_value(id) AS id, any_value(name) AS label
           FROM bridges JOIN (SELECT dimension, name, CAST(row_number() OVER (PARTITION BY dimension ORDER BY seed_order) AS INTEGER) AS id
                              FROM (SELECT DISTINCT * FROM vocab_labels)) USING (dimension) GROUP BY ALL)
SELECT u.bridge, u.item, l.id, l.label, u.occurrences, u.respondents
FROM unmatched u LEFT JOIN labels l ON l.bridge = u.bridge AND l.form = {form % "u.item"} AND l.n = 1
"""


REPAIRED_ITEMS_SQL = _repaired_sql()
