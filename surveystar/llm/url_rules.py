"""URL filtering by listed rules and by rules mined from the URLs they decide.

Listed rules decide what they fit. The URLs they decide are labelled examples: frequent
combinations of URL parts that go with one verdict become association rules, and these judge
all other URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LABEL = "verdict "


@dataclass(frozen=True)
class ListedRule:
    """A host, with all its subdomains, and the beginning of its paths."""

    rule: str
    verdict: str

    @property
    def host(self) -> str:
        return self.rule.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.rule.partition("/")[2]


def _rest(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """The longest listed rule that fits, as its text, or null."""
    def fits(r: ListedRule) -> Column:
        return ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)

    ordered = sorted(rules, key=lambda r: (-len(r.rule), r.rule))
    return F.coalesce(*[F.when(fits(r), F.lit(r.rule)) for r in ordered], F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of a URL: the labels of its host, and its path segments with every
    run of digits as ``0``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    segments = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "/"), lambda x: F.concat(F.lit("path "), x))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: F.length(x) > 5))


def mine(examples: DataFrame, *, min_support: float = 0.01, min_confidence: float = 0.8, max_tokens: int = 3) -> DataFrame:
    """Association rules from ``tokens`` to ``verdict``: ``rule_id``, ``antecedent``, ``mined``
    (the verdict), ``confidence`` and ``support``.

    Rules below either limit, or with more than ``max_tokens`` tokens, are pruned. At most
    1 / ``min_support`` tokens per URL part are frequent, so the rules are few however many
    URLs there are.
    """
    items = F.array_append("tokens", F.concat(F.lit(_LABEL), "verdict"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(examples.select(items.alias("items")))
    says = F.col("consequent")[0]
    return stored(model.associationRules.where(says.startswith(_LABEL) & (F.size("antecedent") <= max_tokens))
                  .select(F.xxhash64(F.array_sort("antecedent"), says).alias("rule_id"), "antecedent",
                          F.substring(says, len(_LABEL) + 1, 100).alias("mined"), "confidence", "support"), "rules")


def match(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the best mined rule for each distinct array ``tokens``: ``parts``, ``mined``.

    An inverted index leads from each token to the rules that need it; a rule applies if all
    its tokens are found. The most confident rule wins, then the longest, then the one with
    most support.
    """
    index = rules.select("rule_id", "mined", "confidence", "support", F.size("antecedent").alias("needs"), F.explode("antecedent").alias("token"))
    rank = F.struct("confidence", "needs", "support", "mined")
    return (token_sets.select(F.col("tokens").alias("parts"), F.explode("tokens").alias("part")).join(index, F.col("part") == F.col("token"))
            .groupBy("parts", "rule_id").agg(F.count(F.lit(1)).alias("found"), F.first("needs").alias("needs"), F.first(rank).alias("rank"))
            .where(F.col("found") == F.col("needs")).groupBy("parts").agg(F.max("rank").alias("best")).select("parts", F.col("best.mined").alias("mined")))


def judge_urls(pages: DataFrame, rules: list[ListedRule], page_id: str = "page_id", url: str = "url", **limits) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the listed one that fits, else null) and
    ``verdict`` (``allow`` or ``block``) of each page.

    A URL that no listed and no mined rule fits is allowed. A null URL, or one without
    ``://``, has an empty host and path.
    """
    rule = listed_rule(F.col("host"), F.col("path"), rules)
    says = F.coalesce(*[F.when(F.col("rule") == r.rule, F.lit(r.verdict)) for r in rules], F.lit(None).cast("string"))
    parts = stored(pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
                   .withColumn("rule", rule).withColumn("verdict", says).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    open_ = parts.where(F.col("verdict").isNull())
    mined = match(open_.select("tokens").distinct(), mine(parts.where(F.col("verdict").isNotNull()), **limits))
    judged = open_.join(mined, F.col("tokens") == F.col("parts"), "left").select("page_id", "host", "path", "rule", F.coalesce("mined", F.lit("allow")).alias("verdict"))
    return parts.where(F.col("verdict").isNotNull()).select("page_id", "host", "path", "rule", "verdict").union(judged)
