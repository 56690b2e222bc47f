"""Dimension vocabularies: stable serial ids, constraint checks and the seed load.

A dimension is a closed list of labels. Ids follow the order in which the seed lists the
labels (``seed_order``), never alphabetical order, so appending a label never renumbers the
existing ones. The seed has a few hundred rows and does not grow with the survey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveystar.session import new_output_dir


def dimension_keys(labels: DataFrame) -> DataFrame:
    """Each label with its id: the number of labels of its dimension listed at or before it."""
    w = Window.partitionBy("dimension").orderBy("seed_order")
    return labels.select("dimension", "name", F.count(F.lit(1)).over(w).cast("int").alias("id"))


def dimension_seed(labels: DataFrame) -> DataFrame:
    """The dimension tables as one frame ``(dimension, id, name)``; names are unchanged."""
    return dimension_keys(labels).select("dimension", "id", "name")


def dimension_constraints(labels: DataFrame) -> DataFrame:
    """Violations of the dimension constraints: NULL names and names repeated in a dimension.

    One ``null_name`` row per row without a name, and one ``repeated_name`` row per
    (dimension, name) listed more than once, with its row count. A clean seed gives no rows.
    """
    nulls = labels.where(F.col("name").isNull()).select(
        "dimension", F.lit("null_name").alias("kind"), F.lit(None).cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("count"))
    repeats = (
        labels.where(F.col("name").isNotNull())
        .groupBy("dimension", "name").agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select("dimension", F.lit("repeated_name").alias("kind"), F.col("name").alias("value"), "count")
    )
    return nulls.unionByName(repeats)


def project_dimension(seed: DataFrame, dimension: str) -> DataFrame:
    """One dimension reduced to ``(dim_name, id)``, the label renamed for joining."""
    return seed.where(F.col("dimension") == F.lit(dimension)).select(F.col("name").alias("dim_name"), "id")


class DimensionConstraintError(ValueError):
    pass


def seed_dimensions(labels: DataFrame, sink, mode: str = "errorifexists") -> DataFrame:
    """Bootstrap the warehouse: check the seed, then write one ``(id, name)`` table per dimension.

    Fails before writing anything if a name is NULL or repeated within its dimension. The
    default mode refuses to overwrite, so the bootstrap runs once, before any load.
    """
    violations = dimension_constraints(labels)
    count = violations.count()
    if count:
        path = new_output_dir(labels.sparkSession, "dimension-violations")
        violations.write.parquet(path)
        shown = ", ".join(f"{r['dimension']}:{r['kind']}:{r['value']!r}" for r in violations.take(20))
        raise DimensionConstraintError(f"{count} violations of the dimension constraints, all listed in {path}, such as {shown}")
    seed = dimension_seed(labels)
    names = [r[0] for r in seed.select("dimension").distinct().orderBy("dimension").collect()]
    for name in names:
        sink.write(seed.where(F.col("dimension") == F.lit(name)).select("id", "name"), name, mode)
    return seed


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``vocab_labels``, used by tests.

DIMENSION_KEYS_SQL = ("SELECT dimension, name, CAST(count(*) OVER (PARTITION BY dimension ORDER BY seed_order) "
                      "AS INTEGER) AS id FROM vocab_labels")
DIMENSION_SEED_SQL = f"SELECT dimension, id, name FROM ({DIMENSION_KEYS_SQL})"
PROJECT_DIMENSION_SQL = f"SELECT name AS dim_name, id FROM ({DIMENSION_KEYS_SQL}) WHERE dimension = 'ProgrammingLanguage'"
DIMENSION_CONSTRAINTS_SQL = """
SELECT dimension, 'null_name' AS kind, CAST(NULL AS VARCHAR) AS value, CAST(1 AS BIGINT) AS count
FROM vocab_labels WHERE name IS NULL
UNION ALL
SELECT dimension, 'repeated_name', name, count(*) FROM vocab_labels WHERE name IS NOT NULL
GROUP BY dimension, name HAVING count(*) > 1
"""
