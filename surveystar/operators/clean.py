"""Cleaning: pay converted to US dollars, years as integers, list answers counted.

Conversion is a table operation: a currency code per row, a broadcast join to a size-checked
rate snapshot, and native arithmetic. Nothing leaves the JVM, and the row filter that depends
on the converted pay is not planned twice, as it would be around a Python function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.lists import multiselect_count, sentinel_to_int
from surveystar.functions.pay import amount_parse, currency_code, pay_null_guard, usd_divide_round
from surveystar.session import bounded_broadcast
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec

_CODE, _RATE = "__rate_code", "__rate_value"


def rate_lookup(df: DataFrame, rates: DataFrame, currency: str = "Currency",
                code_col: str = "code", rate_col: str = "rate") -> DataFrame:
    """Attach each row's currency code and its rate (NULL when the code has none).

    A left join on the exact code against the broadcast snapshot: it never adds or drops
    rows, because ``rates`` holds each code at most once.
    """
    lookup = bounded_broadcast(rates.select(F.col("code").alias(_CODE), F.col("rate").alias(_RATE)), source=rates)
    with_code = df.withColumn(code_col, currency_code(F.col(currency)))
    joined = with_code.join(lookup, with_code[code_col] == lookup[_CODE], "left")
    return joined.drop(_CODE).withColumnRenamed(_RATE, rate_col)


def usd_pay(spec: SurveySpec = DEVELOPER_SURVEY, rate_col: str = _RATE) -> Column:
    """Pay in US dollars from the amount and an attached rate, NULL where guarded."""
    guarded = pay_null_guard(spec.currency_column, spec.amount_column, spec.missing_token, spec.none_token)
    usd = usd_divide_round(amount_parse(spec.amount_column), F.col(rate_col))
    return F.when(~guarded, usd)


def convert_to_usd(df: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY,
                   out_col: str | None = None) -> DataFrame:
    """Add the US-dollar pay column (``CompTotal(USD)`` by default).

    NULL when the currency or amount is missing or a sentinel, when the code has no usable
    rate, or when the amount does not parse. Amounts are truncated before dividing by the rate,
    then rounded to cents.
    """
    out_col = out_col or spec.usd_column
    with_rate = rate_lookup(df, rates, spec.currency_column, code_col="__code", rate_col=_RATE)
    return with_rate.withColumn(out_col, usd_pay(spec, _RATE)).drop("__code", _RATE)


def under_cap(spec: SurveySpec = DEVELOPER_SURVEY, usd_col: str | None = None) -> Column:
    """Pay is known, finite and at most the cap (no lower bound); NULL and +inf fail."""
    usd = F.col(usd_col or spec.usd_column)
    return F.coalesce(usd <= F.lit(spec.pay_cap), F.lit(False))


def filter_pay_outliers(df: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    return df.where(under_cap(spec))


def derived_columns(spec: SurveySpec = DEVELOPER_SURVEY) -> dict[str, Column]:
    """Integer years and the per-row item counts, as one projection."""
    cols: dict[str, Column] = {c: sentinel_to_int(F.col(c)) for c in spec.years_columns}
    for b in spec.counted_bridges:
        cols[b.count_column] = multiselect_count(F.col(b.column), spec.count_ignored_items, spec.list_delimiter)
    return cols


def clean_responses(screened: DataFrame, rates: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Screened rows with integer years, item counts and dollar pay (last), outliers removed."""
    converted = convert_to_usd(screened, rates, spec).withColumns(derived_columns(spec))
    counts = [b.count_column for b in spec.counted_bridges]
    order = [c for c in screened.columns if c not in counts] + counts + [spec.usd_column]
    return filter_pay_outliers(converted.select(*[F.col(f"`{c}`") for c in order]), spec)


# ---------------------------------------------------------------- reference SQL
# The same load stated in DuckDB SQL over the tables ``responses``, ``rate_snapshots`` and
# ``vocab_labels``. Tests run it next to the Spark plans as an independent statement of what
# the load computes. ``LOAD_SQL_CTES`` ends with the CTEs ``outcome`` (every raw row with its
# ``usd`` and first failed rule) and ``clean`` (fact rows with cleaned columns).

def _sql_years(col: str) -> str:
    return (f"CASE WHEN regexp_matches(\"{col}\", '^ *[+-]?[0-9]+([.][0-9]*)? *$') "
            f"THEN TRY_CAST(split_part(trim(\"{col}\", ' '), '.', 1) AS INTEGER) END")


def _sql_count(col: str) -> str:
    return f"CAST(len(list_filter(string_split(\"{col}\", ';'), lambda x: x <> '' AND x <> 'NA')) AS INTEGER)"


_EMPLOYMENT_SQL = ", ".join("'" + v.replace("'", "''") + "'" for v in DEVELOPER_SURVEY.employment_answers)

LOAD_SQL_CTES = r"""
WITH snap AS (
    SELECT * FROM rate_snapshots WHERE fetched_at = (SELECT max(fetched_at) FROM rate_snapshots)
), rates AS (
    SELECT code, min(rate) AS rate FROM snap GROUP BY code
    HAVING count(*) = 1 AND min(base) = 'USD' AND min(rate) > 0 AND isfinite(min(rate))
), coded AS (
    SELECT r.*, nullif(regexp_extract(r.Currency, '[^ \t\n\r\x0B\f]+', 0), '') AS __code,
        CASE WHEN regexp_matches(r.CompTotal, '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$')
             THEN TRY_CAST(trim(r.CompTotal, ' ') AS DOUBLE) END AS __amount_raw
    FROM responses r
), converted AS (
    SELECT c.*, rates.rate AS __rate, CASE WHEN isfinite(__amount_raw) THEN trunc(__amount_raw) END AS __amount
    FROM coded c LEFT JOIN rates ON rates.code = c.__code
), priced AS (
    SELECT *, CASE
        WHEN Currency IS NULL OR Currency = 'NA' OR CompTotal IS NULL OR CompTotal = 'None' THEN NULL
        WHEN isfinite(__amount / __rate) THEN
            CASE WHEN abs(__amount / __rate) < 1e13 THEN floor(__amount / __rate * 100 + 0.5) / 100
                 ELSE __amount / __rate END
        END AS usd
    FROM converted
), outcome AS (
    SELECT *, CASE
        WHEN NOT coalesce("Check" = 'Apples', false) THEN 'attention_check'
        WHEN NOT coalesce(MainBranch = 'I am a developer by profession', false) THEN 'professional'
        WHEN NOT coalesce(Employment IN (__EMPLOYMENT__), false) THEN 'employment'
        WHEN NOT coalesce(CompTotal <> 'NA', false) THEN 'pay_present'
        WHEN usd IS NULL THEN 'no_usd'
        WHEN NOT coalesce(usd <= 1000000, false) THEN 'over_cap'
        END AS reason
    FROM priced
), clean AS (
    SELECT * REPLACE (__YEARS__), __COUNTS__
    FROM outcome WHERE reason IS NULL
)
""".replace("__EMPLOYMENT__", _EMPLOYMENT_SQL).replace(
    "__YEARS__", ", ".join(f"{_sql_years(c)} AS {c}" for c in DEVELOPER_SURVEY.years_columns)).replace(
    "__COUNTS__", ", ".join(f"{_sql_count(b.column)} AS {b.count_column}" for b in DEVELOPER_SURVEY.counted_bridges))

RATE_LOOKUP_SQL = LOAD_SQL_CTES + "SELECT ResponseId, source_file, __code AS code, __rate AS rate FROM priced"

USD_DIVIDE_ROUND_SQL = LOAD_SQL_CTES + (
    "SELECT ResponseId, source_file, __amount AS amount, __rate AS rate, CASE WHEN isfinite(__amount / __rate) "
    "THEN CASE WHEN abs(__amount / __rate) < 1e13 THEN floor(__amount / __rate * 100 + 0.5) / 100 "
    "ELSE __amount / __rate END END AS usd FROM priced WHERE __amount IS NOT NULL AND __rate IS NOT NULL")

CONVERT_TO_USD_SQL = LOAD_SQL_CTES + (
    "SELECT ResponseId, source_file, Currency, CompTotal, usd AS \"CompTotal(USD)\" FROM outcome "
    "WHERE reason IS NULL OR reason IN ('no_usd', 'over_cap')")
