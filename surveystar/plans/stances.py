"""What respondents do with technologies: use, want, admire, and where they want to go next.

For six groups of technologies the survey asks which ones a respondent has worked with, wants to
work with, and admires. The three answers are matched to the same labels, and one grouping turns
them into a set of stances per respondent and label, kept as bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.operators.bridges import SEED_SQL, bridge_items, lookup_items
from surveystar.operators.clean import LOAD_SQL_CTES
from surveystar.operators.star import load_outcome
from surveystar.session import bounded_broadcast
from surveystar.spec import DEVELOPER_SURVEY, BridgeSpec, SurveySpec

USES, WANTS, ADMIRES = 1, 2, 4


@dataclass(frozen=True)
class TechGroup:
    """One group of technologies: its dimension and how its three columns begin."""

    dimension: str
    column: str

    @property
    def answers(self) -> dict[int, str]:
        return {USES: f"{self.column}HaveWorkedWith", WANTS: f"{self.column}WantToWorkWith", ADMIRES: f"{self.column}Admired"}


TECH_GROUPS = (
    TechGroup("ProgrammingLanguage", "Language"),
    TechGroup("Database", "Database"),
    TechGroup("Cloud", "Platform"),
    TechGroup("WebFramework", "Webframe"),
    TechGroup("DevTool", "ToolsTech"),
    TechGroup("IDE", "NEWCollabTools"),
)


def tech_stances(responses: DataFrame, rates: DataFrame, seed: DataFrame, groups: Sequence[TechGroup] = TECH_GROUPS,
                 spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """``(dimension, ResponseId, id, stance)`` over the lines that reach the fact table.

    ``stance`` adds up ``USES``, ``WANTS`` and ``ADMIRES``, over all lines of the respondent.
    Items match labels exactly, as in the bridges.
    """
    loaded = load_outcome(responses, rates, spec).where(F.col("reason").isNull())
    columns = [BridgeSpec(column, g.dimension, str(bit)) for g in groups for bit, column in g.answers.items()]
    matched = lookup_items(bridge_items(loaded, spec, columns), seed, "inner")
    return matched.groupBy("dimension", spec.key, "id").agg(F.bit_or(F.col("bridge").cast("int")).alias("stance"))


def _holds(*bits: int):
    return F.col("stance").bitwiseAND(F.lit(sum(bits))) == F.lit(sum(bits))


def admired_desired(stances: DataFrame, seed: DataFrame, groups: Sequence[TechGroup] = TECH_GROUPS) -> DataFrame:
    """Per label: respondents who use it, want it, want it without using it yet, and use and
    admire it. Labels that nobody named have zeros; the share of admirers is NULL without users."""
    counts = stances.groupBy("dimension", "id").agg(
        F.count_if(_holds(USES)).alias("users"), F.count_if(_holds(WANTS)).alias("desired"),
        F.count_if(_holds(WANTS) & ~_holds(USES)).alias("newcomers"), F.count_if(_holds(USES, ADMIRES)).alias("admired"))
    labels = seed.where(F.col("dimension").isin([g.dimension for g in groups]))
    found = labels.join(counts, ["dimension", "id"], "left").fillna(0, ["users", "desired", "newcomers", "admired"])
    return found.select("dimension", "id", F.col("name").alias("label"), "users", "desired", "newcomers", "admired",
                        F.try_divide("admired", "users").alias("admired_share"))


def migration_flows(stances: DataFrame, spec: SurveySpec = DEVELOPER_SURVEY) -> DataFrame:
    """From each label in use to each label of its dimension that the same respondents want but
    do not use: their number, and their share of all users of the first.

    A respondent's answers are bounded by the vocabulary, and every task adds up its own flows
    before they are shuffled, so what moves between tasks does not grow with the respondents.
    """
    def ids(condition):
        return F.collect_list(F.when(condition, F.col("id")))

    moves = (stances.groupBy("dimension", spec.key).agg(ids(_holds(USES)).alias("used"), ids(_holds(WANTS) & ~_holds(USES)).alias("new"))
             .where(F.size("new") > 0)
             .select("dimension", F.explode("used").alias("from_id"), "new")
             .select("dimension", "from_id", F.explode("new").alias("to_id")))
    flows = moves.groupBy("dimension", "from_id", "to_id").agg(F.count(F.lit(1)).alias("respondents"))
    users = stances.where(_holds(USES)).groupBy("dimension", F.col("id").alias("from_id")).agg(F.count(F.lit(1)).alias("users"))
    return flows.join(bounded_broadcast(users), ["dimension", "from_id"]).select(
        "dimension", "from_id", "to_id", "respondents", (F.col("respondents") / F.col("users")).alias("share"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of both reports, built on the load's CTEs; used by tests.

def _stance_sql() -> str:
    items = " UNION ALL ".join(
        f"SELECT '{g.dimension}' AS dimension, {bit} AS stance, ResponseId, trim(unnest(string_split(\"{column}\", ';')), ' ') AS item FROM clean"
        for g in TECH_GROUPS for bit, column in g.answers.items())
    return LOAD_SQL_CTES + f""", seed AS ({SEED_SQL}), named AS ({items}),
stances AS (SELECT DISTINCT n.dimension, n.stance, n.ResponseId, s.id FROM named n
            JOIN seed s ON s.dimension = n.dimension AND s.name = n.item),
uses AS (SELECT * FROM stances WHERE stance = {USES}),
fresh AS (SELECT * FROM stances w WHERE stance = {WANTS} AND NOT EXISTS (
          SELECT 1 FROM uses u WHERE (u.dimension, u.ResponseId, u.id) = (w.dimension, w.ResponseId, w.id))),
loved AS (SELECT u.* FROM uses u SEMI JOIN (SELECT * FROM stances WHERE stance = {ADMIRES}) a USING (dimension, ResponseId, id))
"""


ADMIRED_DESIRED_SQL = _stance_sql() + f"""
, counts AS (
    SELECT dimension, id, s.name AS label,
        (SELECT count(*) FROM uses x WHERE (x.dimension, x.id) = (s.dimension, s.id)) AS users,
        (SELECT count(*) FROM stances x WHERE x.stance = {WANTS} AND (x.dimension, x.id) = (s.dimension, s.id)) AS desired,
        (SELECT count(*) FROM fresh x WHERE (x.dimension, x.id) = (s.dimension, s.id)) AS newcomers,
        (SELECT count(*) FROM loved x WHERE (x.dimension, x.id) = (s.dimension, s.id)) AS admired
    FROM seed s WHERE dimension IN ({", ".join(f"'{g.dimension}'" for g in TECH_GROUPS)})
)
SELECT *, admired / nullif(users, 0) AS admired_share FROM counts
"""

MIGRATION_FLOWS_SQL = _stance_sql() + """
, totals AS (SELECT dimension, id, count(*) AS users FROM uses GROUP BY dimension, id)
SELECT u.dimension, u.id AS from_id, f.id AS to_id, count(*) AS respondents, count(*) / any_value(t.users) AS share
FROM uses u JOIN fresh f USING (dimension, ResponseId) JOIN totals t ON (t.dimension, t.id) = (u.dimension, u.id)
GROUP BY u.dimension, u.id, f.id
"""
