"""Load audits: funnel, per-file audit, currency coverage, duplicates and unlisted answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveystar.functions.pay import amount_parse, currency_code
from surveystar.operators.clean import convert_to_usd
from surveystar.operators.screen import screen_responses
from surveystar.operators.star import load_outcome
from surveystar.session import bounded_broadcast
from surveystar.sources.landing import landing_scan
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec

# Funnel stages after the raw count, in order; a row passes a stage when its first failed
# rule (``load_outcome.reason``) comes later.
FUNNEL = (
    ("attention_check", "attention_check"),
    ("professional", "professional"),
    ("employment", "employment"),
    ("pay_present", "pay_present"),
    ("usd_converted", "no_usd"),
    ("under_cap", "over_cap"),
)


def _fail_step() -> F.Column:
    step = F.lit(len(FUNNEL) + 2)
    for i, (_, reason) in reversed(list(enumerate(FUNNEL))):
        step = F.when(F.col("reason") == F.lit(reason), F.lit(i + 2)).otherwise(step)
    return step


def screening_funnel(responses: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Rows surviving each stage in turn, from raw rows to fact rows, in one pass."""
    outcome = load_outcome(responses, rates, spec).select(_fail_step().alias("__fail"))
    stages = [("raw", None), *FUNNEL]
    counts = outcome.agg(*[F.sum((F.col("__fail") > i + 1).cast("bigint")).alias(f"s{i + 1}")
                           for i in range(len(stages))])
    rows = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"),
                 F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("bigint").alias("rows"))
        for i, (name, _) in enumerate(stages)]))
    return counts.select(rows)


def landing_file_audit(objects: DataFrame, responses: DataFrame, rates: DataFrame,
                       spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Per landed export: raw lines, lines passing screening, and lines loaded as fact rows."""
    outcome = load_outcome(responses, rates, spec)
    screened_out = {r for r, _ in FUNNEL[:4]}
    per_file = outcome.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((~F.coalesce(F.col("reason").isin(list(screened_out)), F.lit(False))).cast("bigint")).alias("screened"),
        F.sum(F.col("reason").isNull().cast("bigint")).alias("loaded"),
    )
    exports = landing_scan(objects).select("object_key", "landed_at")
    joined = exports.join(per_file, exports["object_key"] == per_file["source_file"], "left")
    return joined.select("object_key", "landed_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "screened", "loaded")])


def currency_coverage_report(responses: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Per currency code of screened rows: rows, missing rate, bad amount, converted, over cap."""
    screened = screen_responses(responses, spec)
    cur = F.col(spec.currency_column)
    code = F.when(cur.isNotNull() & (cur != F.lit(spec.missing_token)), currency_code(cur))
    converted = convert_to_usd(screened.withColumn("__group", code), rates, spec, out_col="__usd")
    lookup = rates.select(F.col("code").alias("__group"), F.lit(True).alias("__has_rate"))
    flagged = converted.join(bounded_broadcast(lookup, source=rates), "__group", "left")
    has_rate = F.col("__has_rate").isNotNull()
    amount = F.col(spec.amount_column)
    bad = has_rate & (amount_parse(amount).isNull() | (amount == F.lit(spec.none_token)))
    usd = F.col("__usd")
    return flagged.groupBy(F.col("__group").alias("code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((~has_rate).cast("bigint")).alias("no_rate"),
        F.sum(bad.cast("bigint")).alias("bad_amount"),
        F.sum(usd.isNotNull().cast("bigint")).alias("converted"),
        F.sum((usd > F.lit(spec.pay_cap)).cast("bigint")).alias("over_cap"),
    ).select("code", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("rows", "no_rate", "bad_amount", "converted", "over_cap")])


def duplicate_response_report(responses: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Respondent keys on two or more rows: rows, files, distinct versions, first and last landing.

    Keys are first counted (a narrow shuffle of keys only); full rows are compared only for
    the repeated keys. A version is a distinct row ignoring provenance, NULLs comparing equal.
    """
    repeated = (responses.groupBy(spec.key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(spec.key))
    rows = responses.join(repeated, spec.key, "left_semi")
    answers = [c for c in responses.columns if c not in (spec.key, *spec.provenance_columns)]
    return rows.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in answers])).alias("versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def unlisted_item_top(unmatched: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent unmatched items per bridge (ties broken by item text).

    The rank filter lets Spark keep only the top rows of each bridge before the shuffle
    (a partial window-group limit), so a long tail of one-off answers never meets in one task.
    """
    w = Window.partitionBy("bridge").orderBy(F.col("occurrences").desc(), F.col("item").asc())
    ranked = unmatched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("bridge", F.col("rank").cast("int"), "item",
                         F.col("occurrences").cast("bigint"), F.col("respondents").cast("bigint"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the audits, built on the load's CTEs; used by tests.

def _reports_sql() -> dict[str, str]:
    from surveystar.operators.bridges import UNMATCHED_ITEMS_SQL
    from surveystar.operators.clean import LOAD_SQL_CTES
    from surveystar.sources.csv import EXPORT_COLUMNS
    fail = ("CASE reason WHEN 'attention_check' THEN 2 WHEN 'professional' THEN 3 WHEN 'employment' THEN 4 "
            "WHEN 'pay_present' THEN 5 WHEN 'no_usd' THEN 6 WHEN 'over_cap' THEN 7 ELSE 8 END")
    stages = ["raw", *[s for s, _ in FUNNEL]]
    funnel = " UNION ALL ".join(
        f"SELECT {i + 1} AS step, '{name}' AS stage, CAST(count(*) FILTER (WHERE {fail} > {i + 1}) AS BIGINT) AS rows "
        f"FROM outcome" for i, name in enumerate(stages))
    answers = ", ".join(f'"{c}"' for c in EXPORT_COLUMNS if c != "ResponseId")
    return {
        "funnel": LOAD_SQL_CTES + funnel,
        "audit": LOAD_SQL_CTES + """
, per AS (
    SELECT source_file, count(*) AS lines,
           count(*) FILTER (WHERE reason IS NULL OR reason IN ('no_usd', 'over_cap')) AS screened,
           count(*) FILTER (WHERE reason IS NULL) AS loaded
    FROM outcome GROUP BY source_file
)
SELECT o.object_key, o.landed_at, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(screened, 0) AS BIGINT) AS screened, CAST(coalesce(loaded, 0) AS BIGINT) AS loaded
FROM landing_objects o LEFT JOIN per ON per.source_file = o.object_key
WHERE starts_with(o.object_key, 'raw-data/') AND ends_with(o.object_key, '.csv')
""",
        "coverage": LOAD_SQL_CTES + """
, s AS (
    SELECT *, CASE WHEN Currency IS NULL OR Currency = 'NA' THEN NULL ELSE __code END AS code2
    FROM outcome WHERE reason IS NULL OR reason IN ('no_usd', 'over_cap')
)
SELECT code2 AS code, count(*) AS rows, count(*) FILTER (WHERE r.code IS NULL) AS no_rate,
       count(*) FILTER (WHERE r.code IS NOT NULL AND (__amount IS NULL OR CompTotal = 'None')) AS bad_amount,
       count(*) FILTER (WHERE usd IS NOT NULL) AS converted, count(*) FILTER (WHERE usd > 1000000) AS over_cap
FROM s LEFT JOIN rates r ON r.code = s.code2 GROUP BY code2
""",
        "duplicates": f"""
WITH rep AS (SELECT ResponseId FROM responses GROUP BY ResponseId HAVING count(*) > 1),
versions AS (SELECT ResponseId, count(*) AS versions FROM (
    SELECT DISTINCT ResponseId, {answers} FROM responses WHERE ResponseId IN (SELECT ResponseId FROM rep)
) GROUP BY ResponseId)
SELECT r.ResponseId, count(*) AS rows, count(DISTINCT source_file) AS files, any_value(v.versions) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM responses r JOIN versions v ON v.ResponseId = r.ResponseId GROUP BY r.ResponseId
""",
        "unlisted": f"""
SELECT bridge, CAST(rn AS INTEGER) AS rank, item, occurrences, respondents FROM (
    SELECT *, row_number() OVER (PARTITION BY bridge ORDER BY occurrences DESC, item ASC) AS rn
    FROM ({UNMATCHED_ITEMS_SQL})
) WHERE rn <= 20
""",
    }


_SQL = _reports_sql()
SCREENING_FUNNEL_SQL = _SQL["funnel"]
LANDING_FILE_AUDIT_SQL = _SQL["audit"]
CURRENCY_COVERAGE_REPORT_SQL = _SQL["coverage"]
DUPLICATE_RESPONSE_REPORT_SQL = _SQL["duplicates"]
UNLISTED_ITEM_TOP_SQL = _SQL["unlisted"]
