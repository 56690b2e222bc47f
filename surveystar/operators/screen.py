"""Eligibility screening: who counts as a respondent, and which columns a load keeps.

Each rule is a Column predicate so the rules can be combined, pushed into the Parquet scan by
Catalyst, or evaluated side by side for funnel and quarantine reports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.spec import DEVELOPER_SURVEY, SurveySpec


def attention_check(spec: SurveySpec = DEVELOPER_SURVEY) -> Column:
    """The attention-check answer is exactly the expected one."""
    return F.col(spec.attention_column) == F.lit(spec.attention_answer)


def professional(spec: SurveySpec = DEVELOPER_SURVEY) -> Column:
    """The respondent describes themselves as a developer by profession."""
    return F.col(spec.branch_column) == F.lit(spec.branch_answer)


def employment(spec: SurveySpec = DEVELOPER_SURVEY) -> Column:
    """The whole employment cell is one accepted answer (a combined answer fails)."""
    return F.col(spec.employment_column).isin(list(spec.employment_answers))


def pay_present(spec: SurveySpec = DEVELOPER_SURVEY) -> Column:
    """Pay was given: the amount is neither NULL nor the missing sentinel."""
    return F.col(spec.amount_column) != F.lit(spec.missing_token)


def screening_rules(spec: SurveySpec = DEVELOPER_SURVEY) -> list[tuple[str, Column]]:
    """The eligibility rules in the order they are applied and reported."""
    return [
        ("attention_check", attention_check(spec)),
        ("professional", professional(spec)),
        ("employment", employment(spec)),
        ("pay_present", pay_present(spec)),
    ]


def is_eligible(spec: SurveySpec = DEVELOPER_SURVEY) -> Column:
    cond = None
    for _, rule in screening_rules(spec):
        cond = rule if cond is None else cond & rule
    return cond


def passes(rule: Column) -> Column:
    """A rule's verdict as a non-NULL boolean (a NULL comparison fails the rule)."""
    return F.coalesce(rule, F.lit(False))


def _normalized(name: str) -> str:
    return name.replace(" ", "").lower()


def drop_columns(df: DataFrame, names: Iterable[str] = DEVELOPER_SURVEY.drop_columns) -> DataFrame:
    """Drop whichever listed columns are present; absent names are ignored.

    Names match without regard to spaces or case, because exports join the words of the
    survey's headers. The kept columns stay in input order.
    """
    unwanted = {_normalized(n) for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if _normalized(c) not in unwanted])


def screen_responses(responses: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """Keep eligible rows (all four rules), then drop the columns the load never uses."""
    return drop_columns(responses.where(is_eligible(spec)), spec.drop_columns)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of screening over ``responses``, used by tests.

def _kept_columns_sql() -> str:
    from surveystar.sources.csv import EXPORT_COLUMNS
    unwanted = {_normalized(n) for n in DEVELOPER_SURVEY.drop_columns}
    kept = [c for c in EXPORT_COLUMNS if _normalized(c) not in unwanted]
    return ", ".join(f'"{c}"' for c in [*kept, *DEVELOPER_SURVEY.provenance_columns])


_ELIGIBLE_SQL = ("\"Check\" = 'Apples' AND MainBranch = 'I am a developer by profession' AND Employment IN ("
                 + ", ".join("'" + v + "'" for v in DEVELOPER_SURVEY.employment_answers) + ") AND CompTotal <> 'NA'")

DROP_COLUMNS_SQL = f"SELECT {_kept_columns_sql()} FROM responses"
SCREEN_RESPONSES_SQL = f"SELECT {_kept_columns_sql()} FROM responses WHERE {_ELIGIBLE_SQL}"
FILTER_ATTENTION_CHECK_SQL = "SELECT * FROM responses WHERE \"Check\" = 'Apples'"
FILTER_PROFESSIONAL_SQL = "SELECT * FROM responses WHERE MainBranch = 'I am a developer by profession'"
FILTER_EMPLOYMENT_SQL = ("SELECT * FROM responses WHERE Employment IN ("
                         + ", ".join("'" + v + "'" for v in DEVELOPER_SURVEY.employment_answers) + ")")
FILTER_PAY_PRESENT_SQL = "SELECT * FROM responses WHERE CompTotal <> 'NA'"
