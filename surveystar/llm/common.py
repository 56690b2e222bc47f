"""Helpers that several operators share."""

from __future__ import annotations

from functools import reduce, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.session import stored

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return. These
# are also exactly the bytes at which ``bytes.split()`` cuts.
SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(operator):
    """Make an operator on a table hand its texts to Python a few hundred at a time.

    Batches of texts take memory in the JVM and in each Python worker. This holds for what the
    operator runs itself, and the session's setting is as before afterwards.
    """
    @wraps(operator)
    def run(table: DataFrame, *args, **settings):
        conf = table.sparkSession.conf
        before = conf.get(_BATCH_ROWS)
        conf.set(_BATCH_ROWS, str(min(500, int(before)) if int(before) > 0 else 500))
        try:
            return operator(table, *args, **settings)
        finally:
            conf.set(_BATCH_ROWS, before)

    return run


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once with a unique number per row in column ``name``.

    The number tells repeated rows apart, which a document id cannot do; it is fixed by
    writing the table, so every later read sees the same numbers.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "rows")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int], doc_id: str = "doc_id",
                    text: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels to fit a classifier on: at most ``per_class[value]`` of each label value.

    The sample depends on the ids only, so reruns fit the same model. Only the chosen texts
    leave the executors. Rows without a label, or with another value, are not used.
    """
    order = F.xxhash64(F.col(doc_id)), F.col(doc_id)
    chosen = [labels.where(F.col(label) == value).orderBy(*order).limit(most).select(F.col(doc_id).alias("chosen"), F.col(label).alias("label"))
              for value, most in per_class.items()]
    ids = stored(reduce(DataFrame.union, chosen), "sample")
    rows = docs.join(F.broadcast(ids), F.col(doc_id) == F.col("chosen")).select("chosen", "label", F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = sorted(rows.collect())
    return [r.text for r in found], [r.label for r in found]
