"""Pay summaries over fact rows: by country, education, experience, and language use.

Inputs are fact frames (one row per loaded response line, ``CompTotal(USD)`` present) and
bridge pairs ``(bridge, ResponseId, id)``. Means, counts and correlations are algebraic
aggregates combined map-side, so a hot country costs no more than any other; medians use the
distributed exact operator in ``surveystar.operators.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.functions.pay import cents
from surveystar.operators.quantiles import attach, grouped_median
from surveystar.session import bounded_broadcast
from surveystar.spec import DEVELOPER_SURVEY, SurveySpec

USD = DEVELOPER_SURVEY.usd_column


def _usd(spec: SurveySpec = DEVELOPER_SURVEY):
    return F.col(f"`{spec.usd_column}`")


def pay_by_country(fact: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Per country as given (``NA`` and NULL are groups): counts, mean, median, min and max."""
    rows = fact.select("Country", spec.key, _usd(spec).alias("usd"))
    stats = rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct(spec.key).alias("respondents"),
        F.avg("usd").alias("mean_usd"),
        F.min("usd").alias("min_usd"),
        F.max("usd").alias("max_usd"),
    )
    medians = grouped_median(rows, ["Country"], "usd", out="median_usd")
    return attach(stats, medians, ["Country"]).select(
        "Country", "fact_rows", "respondents", "mean_usd", "median_usd", "min_usd", "max_usd")


def pay_rollup_country_edlevel(fact: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Counts and mean pay per (country, education), per country, and overall.

    ``level`` tells subtotal rows (1: per country, 2: grand total) from data whose country or
    education is itself NULL (level 0).
    """
    rolled = fact.rollup("Country", "EdLevel").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg(_usd(spec)).alias("mean_usd"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "Country", "EdLevel", "fact_rows", "mean_usd")


def experience_band(years: str = "YearsCode"):
    y = F.col(years)
    return (F.when(y.isNull(), "unknown").when(y < 5, "0-4").when(y < 10, "5-9")
            .when(y < 20, "10-19").when(y < 30, "20-29").otherwise("30+"))


def pay_by_experience_band(fact: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Mean and exact median pay per band of years coding (unknown, 0-4, ..., 30+)."""
    rows = fact.select(experience_band().alias("band"), _usd(spec).alias("usd"))
    stats = rows.groupBy("band").agg(F.count(F.lit(1)).alias("fact_rows"), F.avg("usd").alias("mean_usd"))
    medians = grouped_median(rows, ["band"], "usd", out="median_usd")
    return attach(stats, medians, ["band"]).select("band", "fact_rows", "mean_usd", "median_usd")


def experience_pay_correlation(fact: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Per country: Pearson correlation of years coding and pay, and the least-squares slope.

    Both come from the sample covariance and variances (algebraic, combined map-side); they are
    NULL for fewer than two rows or a zero variance, where they are undefined.
    """
    x, y = F.col("YearsCode").cast("double"), _usd(spec)
    stats = fact.where(F.col("YearsCode").isNotNull()).groupBy("Country").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("__cov"),
        F.var_samp(x).alias("__vx"),
        F.var_samp(y).alias("__vy"),
    )
    defined = (F.col("n") >= 2) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    return stats.select(
        "Country", "n",
        F.when(defined, F.try_divide(F.col("__cov"), F.sqrt(F.col("__vx") * F.col("__vy")))).alias("pearson"),
        F.when(defined, F.try_divide(F.col("__cov"), F.col("__vx"))).alias("slope_usd_per_year"),
    )


def approx_pay_quantiles(fact: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY,
                         accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile per country from bounded-memory sketches.

    ``percentile_approx`` with ``accuracy`` A has a rank error of at most n / A, combined
    map-side like any aggregate; the returned values are actual pay values of the group.
    """
    stats = fact.groupBy("Country").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.percentile_approx(_usd(spec), [0.25, 0.5, 0.75, 0.9], accuracy).alias("__q"),
    )
    return stats.select("Country", "fact_rows", *[F.col("__q")[i].alias(n) for i, n in
                                                   enumerate(["p25", "p50", "p75", "p90"])])


def respondent_pay(fact: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Fact rows rolled up per respondent: row count, summed pay and summed cents.

    Repeated lines of one respondent collapse map-side, so joins to bridge pairs see one row
    per respondent instead of one per line.
    """
    return fact.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_usd(spec)).alias("usd_sum"),
        F.sum(_usd(spec).try_cast("decimal(38,2)")).alias("usd_exact"),
        F.when(F.bool_and(cents(_usd(spec)).isNotNull()), F.try_sum(cents(_usd(spec)))).alias("cents_sum"),
    )


def language_pay_premium(fact: DataFrame, pairs: DataFrame, seed: DataFrame,
                         bridge: str = "RespondentLanguage", dimension: str = "ProgrammingLanguage",
                         spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Mean pay of fact rows whose respondent uses a label versus rows that do not."""
    per_resp = respondent_pay(fact, spec)
    totals = per_resp.agg(F.sum("rows").alias("n"), F.sum("usd_exact").alias("s"))
    users = (
        pairs.where(F.col("bridge") == F.lit(bridge))
        .join(per_resp, spec.key)
        .groupBy("id").agg(F.sum("rows").alias("users"), F.sum("usd_exact").alias("__s"))
    )
    all_rows = totals.select("n").scalar()
    all_usd = totals.select("s").scalar()
    non_users = (all_rows - F.col("users")).cast("bigint")
    mean_users = F.col("__s").cast("double") / F.col("users")
    # Decimals, because the difference of two double sums loses the small pays beside a huge one.
    mean_non = F.when(non_users > 0, (all_usd - F.col("__s")).cast("double") / non_users)
    names = seed.where(F.col("dimension") == F.lit(dimension)).select("id", F.col("name").alias("label"))
    out = users.join(bounded_broadcast(names), "id", "left").select(
        "id", "label", F.col("users").cast("bigint").alias("users"), non_users.alias("non_users"),
        mean_users.alias("mean_users"), mean_non.alias("mean_non_users"))
    premium = F.when(F.col("mean_non_users") != 0, F.col("mean_users") / F.col("mean_non_users") - 1)
    return out.withColumn("premium", premium)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the pay summaries over the load's ``clean`` CTE; used by tests.

def _pay_base_sql() -> str:
    from surveystar.operators.clean import LOAD_SQL_CTES
    return LOAD_SQL_CTES


PAY_SQL_CTES = _pay_base_sql()

PAY_BY_COUNTRY_SQL = PAY_SQL_CTES + """
SELECT Country, count(*) AS fact_rows, count(DISTINCT ResponseId) AS respondents, avg(usd) AS mean_usd,
       median(usd) AS median_usd, min(usd) AS min_usd, max(usd) AS max_usd
FROM clean GROUP BY Country
"""

PAY_ROLLUP_COUNTRY_EDLEVEL_SQL = PAY_SQL_CTES + """
SELECT CAST(CASE grouping(Country, EdLevel) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       Country, EdLevel, count(*) AS fact_rows, avg(usd) AS mean_usd
FROM clean GROUP BY ROLLUP (Country, EdLevel)
"""

PAY_BY_EXPERIENCE_BAND_SQL = PAY_SQL_CTES + """
SELECT band, count(*) AS fact_rows, avg(usd) AS mean_usd, median(usd) AS median_usd FROM (
    SELECT CASE WHEN YearsCode IS NULL THEN 'unknown' WHEN YearsCode < 5 THEN '0-4' WHEN YearsCode < 10 THEN '5-9'
                WHEN YearsCode < 20 THEN '10-19' WHEN YearsCode < 30 THEN '20-29' ELSE '30+' END AS band, usd
    FROM clean
) GROUP BY band
"""

EXPERIENCE_PAY_CORRELATION_SQL = PAY_SQL_CTES + """
SELECT Country, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(YearsCode) > 0 AND var_samp(usd) > 0 THEN corr(YearsCode, usd) END AS pearson,
       CASE WHEN count(*) >= 2 AND var_samp(YearsCode) > 0 AND var_samp(usd) > 0
            THEN covar_samp(YearsCode, usd) / var_samp(YearsCode) END AS slope_usd_per_year
FROM clean WHERE YearsCode IS NOT NULL GROUP BY Country
"""


def _premium_sql() -> str:
    from surveystar.operators.bridges import bridge_sql_ctes
    return bridge_sql_ctes(PAY_SQL_CTES) + """
, tot AS (SELECT count(*) AS n, sum(usd) AS s FROM clean),
u AS (
    SELECT p.id, count(*) AS users, sum(f.usd) AS su FROM pairs p JOIN clean f ON f.ResponseId = p.ResponseId
    WHERE p.bridge = 'RespondentLanguage' GROUP BY p.id
)
SELECT u.id, s.name AS label, u.users, tot.n - u.users AS non_users, u.su / u.users AS mean_users,
       CASE WHEN tot.n - u.users > 0 THEN (tot.s - u.su) / (tot.n - u.users) END AS mean_non_users,
       CASE WHEN tot.n - u.users > 0 AND tot.s - u.su <> 0
            THEN (u.su / u.users) / ((tot.s - u.su) / (tot.n - u.users)) - 1 END AS premium
FROM u, tot, seed s WHERE s.dimension = 'ProgrammingLanguage' AND s.id = u.id
"""


LANGUAGE_PAY_PREMIUM_SQL = _premium_sql()
