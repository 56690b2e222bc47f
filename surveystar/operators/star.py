"""The star schema: fact rows, bridge input, quarantine, and the batch load that writes them.

``load_star_schema`` scans the raw rows once, screens and cleans them, persists the cleaned
frame, and derives every output from it: all bridges in one pass (one join, one shuffle,
written partitioned by bridge), the unmatched-item report beside them, the quarantine of
rejected lines, and finally the fact table, whose success marker commits the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.operators.bridges import bridges_all, unmatched_items
from surveystar.operators.clean import LOAD_SQL_CTES, clean_responses, rate_lookup, under_cap, usd_pay
from surveystar.operators.screen import drop_columns, passes, screening_rules
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec


def project_fact(clean: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """The fact columns in load order."""
    return clean.select(*[F.col(f"`{c}`") for c in spec.fact_columns])


def project_residual(clean: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """The key and every non-fact column: the multi-select sources and the provenance."""
    fact = set(spec.fact_columns) - {spec.key}
    return clean.select(*[F.col(f"`{c}`") for c in clean.columns if c not in fact])


def fact_rows(responses: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Cleaned rows that reach the fact table, with every cleaned column still present."""
    screened = drop_columns(responses.where(_all_rules(spec)), spec.drop_columns)
    return clean_responses(screened, rates, spec)


def _all_rules(spec: SurveySpec) -> Column:
    cond = None
    for _, rule in screening_rules(spec):
        cond = rule if cond is None else cond & rule
    return cond


def load_outcome(responses: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Every raw row with its dollar pay and ``reason``: the first rule it fails, NULL if loaded.

    Reasons, in order: the four screening rules, ``no_usd`` (pay does not convert) and
    ``over_cap`` (above the cap or not finite). One projection, no shuffle beyond the
    broadcast rate lookup, so funnel, audit and quarantine reports share one plan shape.
    """
    with_rate = rate_lookup(responses, rates, spec.currency_column, code_col="__code", rate_col="__rate")
    usd = usd_pay(spec, "__rate")
    reason = None
    for name, rule in screening_rules(spec):
        step = ~passes(rule)
        reason = F.when(step, F.lit(name)) if reason is None else reason.when(step, F.lit(name))
    reason = reason.when(usd.isNull(), F.lit("no_usd")).when(~under_cap(spec, "__usd"), F.lit("over_cap"))
    return (with_rate.withColumn("__usd", usd)
            .withColumn("reason", reason)
            .withColumnRenamed("__usd", spec.usd_column)
            .drop("__code", "__rate"))


def rejected_responses(responses: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Quarantine: every raw line that does not reach the fact table, with its first failed rule."""
    outcome = load_outcome(responses.select(*_needed_for_outcome(responses, spec)), rates, spec)
    return outcome.where(F.col("reason").isNotNull()).select(spec.key, "source_file", "reason")


def _needed_for_outcome(responses: DataFrame, spec: SurveySpec) -> list[str]:
    wanted = [spec.key, "source_file", "landed_at", spec.attention_column, spec.branch_column,
              spec.employment_column, spec.currency_column, spec.amount_column]
    return [c for c in wanted if c in responses.columns]


@dataclass(frozen=True)
class LoadTables:
    """Names of the tables a load writes. With a database sink, an empty ``bridges`` name
    writes each bridge as a table named after the bridge (``RespondentLanguage``, ...)."""

    fact: str = "Respondent"
    bridges: str = "bridges"
    unmatched: str = "unmatched_items"
    quarantine: str = "rejected_responses"


DATABASE_TABLES = LoadTables(bridges="")


def load_star_schema(responses: DataFrame, rates: DataFrame, labels: DataFrame, sink,
                     spec: SurveySpec = DEVELOPER_SURVEY, tables: LoadTables = LoadTables(),
                     mode: str = "append", load_id: str | None = None) -> dict[str, str]:
    """Load one batch: bridges (partitioned by bridge), unmatched report, quarantine, fact.

    ``labels`` is the dimension seed ``(dimension, id, name)``. The cleaned frame is persisted
    once so the source is scanned once for all outputs; it is released at the end even when a
    write fails. The fact is written last, so its ``_SUCCESS`` marker commits the batch.

    With a ``load_id``, every table of a Parquet sink gets a partition of that name, which is
    replaced if it exists. A load that failed midway can then be run again under its id.
    """
    if load_id is not None:
        sink, mode = sink.for_load(load_id), "overwrite"
    clean = fact_rows(responses, rates, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sink.write(bridges_all(clean, labels, spec), tables.bridges, mode, partition_by=("bridge",))
        sink.write(unmatched_items(clean, labels, spec), tables.unmatched, mode, partition_by=("bridge",))
        sink.write(rejected_responses(responses, rates, spec), tables.quarantine, mode)
        sink.write(project_fact(clean, spec), tables.fact, mode)
    finally:
        clean.unpersist()
    return {"fact": tables.fact, "bridges": tables.bridges, "unmatched": tables.unmatched,
            "quarantine": tables.quarantine}


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the load outputs, built on ``LOAD_SQL_CTES``; used by tests.

# Fact columns as the reference SQL selects them from ``clean``.
FACT_SQL_COLUMNS = ", ".join(
    'usd AS "CompTotal(USD)"' if c == DEVELOPER_SURVEY.usd_column else f'"{c}"'
    for c in DEVELOPER_SURVEY.fact_columns)

STAR_SCHEMA_LOAD_SQL = LOAD_SQL_CTES + f"SELECT {FACT_SQL_COLUMNS} FROM clean"

REJECTED_RESPONSES_SQL = LOAD_SQL_CTES + "SELECT ResponseId, source_file, reason FROM outcome WHERE reason IS NOT NULL"

def _clean_responses_sql() -> str:
    from surveystar.operators.screen import _kept_columns_sql
    counts = ", ".join(b.count_column for b in DEVELOPER_SURVEY.counted_bridges)
    return LOAD_SQL_CTES + f'SELECT {_kept_columns_sql()}, {counts}, usd AS "CompTotal(USD)" FROM clean'


CLEAN_RESPONSES_SQL = _clean_responses_sql()

PROJECT_RESIDUAL_SQL = LOAD_SQL_CTES + ("SELECT ResponseId, " + ", ".join(f'"{b.column}"' for b in DEVELOPER_SURVEY.bridges)
                                        + ", source_file, landed_at FROM clean")
