"""Streaming monitors over survey exports as they land.

Each monitor turns a streaming DataFrame of response rows (the ``responses`` columns, with
``source_file`` and ``landed_at``) into a streaming result, built from the same operators as
the batch load: screening, the broadcast rate lookup and the label match are stream-static
joins against small, size-checked tables. ``run_available`` drives a monitor over everything
that has landed, with a checkpoint so a restart continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.bridges import bridge_items, lookup_items
from surveystar.operators.clean import clean_responses
from surveystar.operators.screen import screen_responses
from surveystar.operators.star import load_outcome
from surveystar.sources.landing import utc_date
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SCREEN_REASONS = ("attention_check", "professional", "employment", "pay_present")


def screen_counts(stream: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Running counts per UTC landing date: raw lines, screened lines and loaded fact rows.

    Late exports count on the day they landed. The state is one row per landing date.
    """
    outcome = load_outcome(stream, rates, spec)
    screened = ~F.coalesce(F.col("reason").isin(list(_SCREEN_REASONS)), F.lit(False))
    return outcome.groupBy(utc_date(F.col("landed_at")).alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(screened.cast("bigint")).alias("screened"),
        F.sum(F.col("reason").isNull().cast("bigint")).alias("loaded"),
    )


def first_arrivals(stream: DataFrame, key: str = "ResponseId") -> DataFrame:
    """Each respondent once, when first seen, with the first export of that micro-batch (earliest
    ``landed_at``, then ``source_file``).

    The state is one small row per respondent, kept by Spark's own aggregation; it needs no
    watermark, so a late export is never dropped. The state also holds the times of the first and
    last micro-batch with the respondent: only if both are the present one is the respondent new.
    Write the result with ``new_keys``.
    """
    now = F.current_timestamp()
    first = F.min(F.struct("landed_at", "source_file"))
    seen = stream.withColumn("__now", now).groupBy(key).agg(first.alias("first"), F.min("__now").alias("since"), F.max("__now").alias("until"))
    return seen.where((F.col("since") == now) & (F.col("until") == now)).select(key, "first.source_file", "first.landed_at")


def label_counts(stream: DataFrame, rates: DataFrame, labels: DataFrame, column: str = "LanguageHaveWorkedWith",
                 spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Running count of distinct eligible respondents per matched label of one column.

    Rows are screened, converted and capped as in the batch load, items matched as in the
    bridges; the seen (id, respondent) pairs are deduplicated in state before counting.
    """
    clean = clean_responses(screen_responses(stream, spec), rates, spec)
    matched = lookup_items(bridge_items(clean, spec, [spec.bridge(column)]), labels, "inner")
    pairs = matched.select("id", spec.key).dropDuplicates(["id", spec.key])
    return pairs.groupBy("id").agg(F.count(F.lit(1)).alias("respondents"))


def new_keys(result: DataFrame, output: str, checkpoint: str) -> None:
    """Process everything available now and write what each micro-batch of ``result`` emits to
    ``output/batch_id=N``, overwritten if a batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    query = (result.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_available(result: DataFrame, output: str, checkpoint: str, mode: str = "complete", partitions: int | None = None) -> None:
    """Process everything available now, then stop; the checkpoint lets a rerun continue.

    ``complete`` results (small aggregates) replace ``output`` after each micro-batch;
    ``append`` results go to ``output/batch_id=N``, overwritten if a batch is replayed, so a
    restart never duplicates rows.

    ``partitions`` says into how many parts the first run with a checkpoint deals the state; later
    runs keep to it. Each part writes files of its own in every micro-batch, so a small state wants few.
    By default it is the session's number of shuffle partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            batch.write.mode("overwrite").parquet(output)
        else:
            batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    conf = result.sparkSession.conf
    before = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, str(partitions or before))
    try:  # the query keeps the settings that it starts with
        query = (result.writeStream.outputMode(mode).foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(_SHUFFLE_PARTITIONS, before)
    query.awaitTermination()
