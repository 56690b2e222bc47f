"""Exchange-rate snapshots: pick one, validate it, and expose it as a code -> rate lookup.

A snapshot is the set of ``rate_snapshots`` rows sharing one ``fetched_at``. Rates are units of
the code per one base unit, so pay converts by division. The table has one row per currency
per fetch and does not grow with the survey, so every result here is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.functions.pay import is_finite

BASE_CURRENCY = "USD"

# Problems of a snapshot entry, in the order they are checked; the first one applies.
REJECTION_REASONS = ("repeated_code", "bad_base", "null_rate", "non_positive_rate")


def _snapshot_problems(snapshots: DataFrame, base: str) -> DataFrame:
    """Each (fetched_at, code) with its row count and first problem (NULL when clean)."""
    per_code = snapshots.groupBy("fetched_at", "code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("base").alias("base"),
        F.max("base").alias("max_base"),
        F.first("rate", ignorenulls=False).alias("rate"),
    )
    rate = F.col("rate")
    reason = (
        F.when(F.col("rows") > 1, F.lit("repeated_code"))
        .when((F.col("base") != F.lit(base)) | (F.col("max_base") != F.lit(base)), F.lit("bad_base"))
        .when(rate.isNull(), F.lit("null_rate"))
        .when(F.isnan(rate) | (rate <= 0), F.lit("non_positive_rate"))
        .when(~is_finite(rate), F.lit("non_finite_rate"))
    )
    return per_code.select("fetched_at", "code", "rate", "rows", reason.alias("reason"))


def rates_snapshot_validation(snapshots: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Every entry of every snapshot that a load could not use, with the first reason."""
    return (
        _snapshot_problems(snapshots, base)
        .where(F.col("reason").isNotNull())
        .select("fetched_at", "code", "reason", F.col("rows").cast("bigint").alias("rows"))
    )


def select_snapshot(snapshots: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows of the latest snapshot, or of the latest one fetched at or before ``as_of``."""
    candidates = snapshots
    if as_of is not None:
        candidates = candidates.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    latest = candidates.agg(F.max("fetched_at").alias("fetched_at"))
    # A global aggregate has exactly one row, so this broadcast is one timestamp.
    return snapshots.join(F.broadcast(latest), "fetched_at", "inner")


def rates_scan(snapshots: DataFrame, as_of: dt.datetime | str | None = None,
               base: str = BASE_CURRENCY) -> DataFrame:
    """Usable codes of one snapshot as ``(code, rate)``.

    A code is usable when it occurs once in the snapshot, on a row whose base is exactly
    ``base``, with a finite rate above zero. A code listed twice is rejected entirely.
    """
    checked = _snapshot_problems(select_snapshot(snapshots, as_of), base)
    return checked.where(F.col("reason").isNull()).select("code", F.col("rate").cast("double"))


def rates_rejections(snapshots: DataFrame, as_of: dt.datetime | str | None = None,
                     base: str = BASE_CURRENCY) -> DataFrame:
    """Codes of the chosen snapshot that ``rates_scan`` leaves out, with the reason."""
    checked = _snapshot_problems(select_snapshot(snapshots, as_of), base)
    return checked.where(F.col("reason").isNotNull()).select("fetched_at", "code", "reason", "rows")


def read_rates_json(spark: SparkSession, path: str) -> DataFrame:
    """A stored exchange-rate document ``{"base": ..., "rates": {code: rate}}`` as snapshot rows.

    This replaces a live HTTP call: a job converts against a stored snapshot, so reruns give
    the same result. The document's file modification time stands in for ``fetched_at``.
    """
    doc = (
        spark.read.schema("base string, rates map<string,double>")
        .option("multiLine", True)
        .json(path)
        .select("base", F.explode("rates").alias("code", "rate"),
                F.col("_metadata.file_modification_time").alias("fetched_at"))
    )
    return doc.select("fetched_at", "base", "code", "rate")



def rate_drift(snapshots: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """How much each currency's usable rate moves across all snapshots.

    Per code: snapshots where it was usable, first and last fetch, lowest, highest and latest
    rate, and the spread ``highest / lowest - 1``. Pay converted with an older snapshot can
    differ from the latest by up to that spread. Entries a load could not use are left out.
    """
    usable = _snapshot_problems(snapshots, base).where(F.col("reason").isNull())
    return usable.groupBy("code").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.max_by("rate", "fetched_at").alias("latest_rate"),
    ).withColumn("spread", F.col("max_rate") / F.col("min_rate") - 1)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``rate_snapshots``, used by tests.

RATES_SCAN_SQL = """
SELECT code, min(rate) AS rate
FROM rate_snapshots WHERE fetched_at = (SELECT max(fetched_at) FROM rate_snapshots)
GROUP BY code HAVING count(*) = 1 AND min(base) = 'USD' AND min(rate) > 0 AND isfinite(min(rate))
"""

RATES_SNAPSHOT_VALIDATION_SQL = """
SELECT fetched_at, code, reason, rows FROM (
    SELECT fetched_at, code, count(*) AS rows, CASE
        WHEN count(*) > 1 THEN 'repeated_code'
        WHEN min(base) <> 'USD' OR max(base) <> 'USD' THEN 'bad_base'
        WHEN min(rate) IS NULL THEN 'null_rate'
        WHEN isnan(min(rate)) OR min(rate) <= 0 THEN 'non_positive_rate'
        WHEN NOT isfinite(min(rate)) THEN 'non_finite_rate'
        END AS reason
    FROM rate_snapshots GROUP BY fetched_at, code
) WHERE reason IS NOT NULL
"""

RATE_DRIFT_SQL = """
SELECT code, count(*) AS snapshots, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       min(rate) AS min_rate, max(rate) AS max_rate, arg_max(rate, fetched_at) AS latest_rate,
       max(rate) / min(rate) - 1 AS spread
FROM (
    SELECT fetched_at, code, min(rate) AS rate FROM rate_snapshots GROUP BY fetched_at, code
    HAVING count(*) = 1 AND min(base) = 'USD' AND min(rate) > 0 AND isfinite(min(rate))
) GROUP BY code
"""
