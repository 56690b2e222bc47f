"""Exact grouped medians without gathering a group in one task.

Spark's ``median``/``percentile`` aggregates keep every distinct value of a group in one
buffer, so a hot group (one country holding a third of all rows) ends up in a single task.
This operator finds the middle values by counting instead:

1. values are counted per ``(group, value)`` (a shuffle with map-side combining),
2. approximate quantiles split each group into ``buckets`` value ranges (bounded sketches),
3. bucket totals give each bucket's starting rank, and a running sum inside each bucket (a
   window over one bucket, a fraction of a group) gives every distinct value's exact rank,
4. the values holding the middle rank(s) are kept; the median is their mean.

The counted table is written once as a reliable checkpoint (to the session's checkpoint
directory), so the input is evaluated once and a lost executor does not restart it.

The approximate split points only decide how work is divided; the ranks, and so the result,
are exact. Group keys may be NULL; NULL values are ignored, as ``median`` does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveystar.session import work_root


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    renamed = right
    for k in [*keys, *extra]:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in [*keys, *extra]]
    joined = left.join(renamed, reduce(lambda a, b: a & b, cond), "inner")
    return joined.drop(*[f"__r_{k}" for k in [*keys, *extra]])


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
                   out: str = "median", buckets: int = 32) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` as ``(*keys, out)``.

    ``weight`` optionally names a positive integer column: a row then stands for that many
    copies of its value. An even count gives the mean of the two middle values.
    """
    keys = list(keys)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    values = df.select(*keys, F.col(value).cast("double").alias("__v"), w.alias("__w")).where(F.col("__v").isNotNull())
    # Counted once and checkpointed: every later step reads it, and the input need not be
    # recomputed for each of them.
    work_root(df.sparkSession)
    counted = values.groupBy(*keys, "__v").agg(F.sum("__w").alias("__w")).checkpoint(eager=True)

    fractions = [i / buckets for i in range(1, buckets)]
    splits = counted.groupBy(*keys).agg(
        # Split points only balance the buckets, so a coarse sketch (rank error about 1/4 of a
        # bucket) is enough; ranks below are exact whatever the split points are.
        F.percentile_approx("__v", fractions, 4 * buckets).alias("__splits"),
        F.sum("__w").alias("__n"),
    )
    bucketed = _join_on_keys(counted, splits, keys).withColumn(
        "__b", F.size(F.filter("__splits", lambda s: s < F.col("__v")))
    ).drop("__splits")

    starts = bucketed.groupBy(*keys, "__b").agg(F.sum("__w").alias("__bw")).withColumn(
        "__start",
        F.coalesce(F.sum("__bw").over(
            Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__bw")
    ranked = _join_on_keys(bucketed, starts, keys, ["__b"]).withColumn(
        "__cum",
        F.col("__start") + F.sum("__w").over(
            Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)),
    )
    lo_rank = F.floor((F.col("__n") + 1) / 2)
    hi_rank = F.floor(F.col("__n") / 2) + 1
    first = F.col("__cum") - F.col("__w") + 1

    def holds(rank: Column) -> Column:
        return (first <= rank) & (rank <= F.col("__cum"))

    middle = ranked.where(holds(lo_rank) | holds(hi_rank)).groupBy(*keys).agg(
        F.max(F.when(holds(lo_rank), F.col("__v"))).alias("__lo"),
        F.max(F.when(holds(hi_rank), F.col("__v"))).alias("__hi"),
    )
    return middle.select(*keys, ((F.col("__lo") + F.col("__hi")) / 2).alias(out))


def attach(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on group keys where NULL keys match each other (a NULL country is one group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = _null_safe_on_renamed(left, renamed, keys)
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _null_safe_on_renamed(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"__r_{k}"]) for k in keys])
