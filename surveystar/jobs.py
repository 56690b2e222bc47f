"""Ready-made jobs over a folder of survey tables.

Each function takes a session and a folder holding the Parquet tables ``responses``,
``landing_objects``, ``rate_snapshots`` and ``vocab_labels`` (as ``<name>.parquet``), runs one
operator or report of the library on them, and returns the result as a DataFrame. Reads
select only the columns a job needs, so Parquet scans prune the rest.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.functions import lists as L
from surveystar.functions import pay as P
from surveystar.operators import bridges as B
from surveystar.operators import clean as C
from surveystar.operators import dimensions as D
from surveystar.operators import screen as S
from surveystar.operators import star as ST
from surveystar.session import lasting_dir, new_output_dir, read_table, stored, work_root
from surveystar.sources import landing as LA
from surveystar.sources import rates as R
from surveystar.sources.sinks import ParquetSink
from surveystar.spec import DEVELOPER_SURVEY as SPEC

DEFAULT_COLUMN = "LanguageHaveWorkedWith"
LANGUAGES = "RespondentLanguage"
STANCES = tuple(b.bridge for b in SPEC.bridges if b.dimension == "DevWorkflow")


# ---------------------------------------------------------------- inputs

def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "responses")


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_snapshots")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vocab_labels")


def landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_objects")


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.rates_scan(snapshots(spark, folder))


def seed(spark: SparkSession, folder: str) -> DataFrame:
    return D.dimension_seed(labels(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with every cleaned column: screened, converted, counted and capped."""
    return ST.fact_rows(responses(spark, folder), latest_rates(spark, folder), SPEC)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    return ST.project_fact(clean(spark, folder), SPEC)


def pairs(spark: SparkSession, folder: str, *bridges: str) -> DataFrame:
    """The named bridges, by default all, as ``(bridge, ResponseId, id)``; only their columns are
    read."""
    return B.bridges_all(clean(spark, folder), seed(spark, folder), SPEC, [SPEC.bridge(b) for b in bridges] or None)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint for a job that reads it several times.

    Used for bridge pairs, whose recomputation repeats the item explode and the dedup
    shuffle; fact rows are not materialized, since re-reading them is a pruned, filtered scan.
    The checkpoint lives on shared checkpoint storage, so a lost executor does not lose it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _per_row(spark: SparkSession, folder: str, *cols) -> DataFrame:
    return responses(spark, folder).select(SPEC.key, "source_file", *cols)


# ---------------------------------------------------------------- scalar functions

def pay_null_guard(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, P.pay_null_guard(SPEC.currency_column, SPEC.amount_column).alias("guarded"))


def currency_code(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, "Currency", P.currency_code("Currency").alias("code"))


def amount_parse(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, "CompTotal", P.amount_parse("CompTotal").alias("amount"))


def rate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    rows = _per_row(spark, folder, "Currency")
    return C.rate_lookup(rows, latest_rates(spark, folder)).select(SPEC.key, "source_file", "code", "rate")


def usd_divide_round(spark: SparkSession, folder: str) -> DataFrame:
    rows = _per_row(spark, folder, "Currency", P.amount_parse("CompTotal").alias("amount"))
    with_rate = C.rate_lookup(rows, latest_rates(spark, folder))
    return (with_rate.where(F.col("amount").isNotNull() & F.col("rate").isNotNull())
            .select(SPEC.key, "source_file", "amount", "rate",
                    P.usd_divide_round("amount", "rate").alias("usd")))


def sentinel_to_int(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, L.sentinel_to_int("YearsCode").alias("YearsCode"),
                    L.sentinel_to_int("WorkExp").alias("WorkExp"))


def multiselect_split(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    return _per_row(spark, folder, L.multiselect_split(column).alias("items"))


def multiselect_count(spark: SparkSession, folder: str) -> DataFrame:
    counts = [L.multiselect_count(b.column).alias(b.count_column) for b in SPEC.counted_bridges]
    return _per_row(spark, folder, *counts)


def multiselect_explode(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    rows = responses(spark, folder)
    return B.exploded_items(rows, column).select(SPEC.key, "source_file", F.col("pos").cast("int"), "item")


def item_trim(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    return multiselect_explode(spark, folder, column).withColumn("trimmed", L.item_trim("item"))


def filter_empty_items(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    trimmed = item_trim(spark, folder, column)
    return trimmed.where(F.col("trimmed") != F.lit("")).select(SPEC.key, "source_file", "pos", "trimmed")


# ---------------------------------------------------------------- filters and projections

def _rule_filter(spark: SparkSession, folder: str, rule) -> DataFrame:
    return responses(spark, folder).where(rule(SPEC))


def filter_attention_check(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_filter(spark, folder, S.attention_check)


def filter_professional(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_filter(spark, folder, S.professional)


def filter_employment(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_filter(spark, folder, S.employment)


def filter_pay_present(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_filter(spark, folder, S.pay_present)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    return S.drop_columns(responses(spark, folder), SPEC.drop_columns)


def screen_responses(spark: SparkSession, folder: str) -> DataFrame:
    return S.screen_responses(responses(spark, folder), SPEC)


def convert_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    screened = S.screen_responses(responses(spark, folder), SPEC)
    converted = C.convert_to_usd(screened, latest_rates(spark, folder), SPEC)
    return converted.select(SPEC.key, "source_file", "Currency", "CompTotal", F.col(f"`{SPEC.usd_column}`"))


def filter_pay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder)


def clean_responses(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder)


def project_fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact(spark, folder)


def project_residual(spark: SparkSession, folder: str) -> DataFrame:
    return ST.project_residual(clean(spark, folder), SPEC)


# ---------------------------------------------------------------- dimensions

def dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return D.dimension_keys(labels(spark, folder))


def dimension_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Write one table per dimension into a fresh folder, then read the seed back."""
    sink = ParquetSink(new_output_dir(spark, "dimensions"))
    written = D.seed_dimensions(labels(spark, folder), sink)
    dims = [r[0] for r in written.select("dimension").distinct().collect()]
    back = None
    for d in dims:
        part = sink.read(spark, d).select(F.lit(d).alias("dimension"), "id", "name")
        back = part if back is None else back.unionByName(part)
    return back


def dimension_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return D.dimension_constraints(labels(spark, folder))


def project_dimension(spark: SparkSession, folder: str, dimension: str = "ProgrammingLanguage") -> DataFrame:
    return D.project_dimension(seed(spark, folder), dimension)


# ---------------------------------------------------------------- bridges

def dimension_lookup(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    return B.dimension_lookup(clean(spark, folder), seed(spark, folder), column, SPEC)


def dimension_match(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    return B.dimension_match(clean(spark, folder), seed(spark, folder), column, SPEC)


def distinct_pairs(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    return B.build_bridge(clean(spark, folder), seed(spark, folder), column, SPEC)


def build_bridge(spark: SparkSession, folder: str, column: str = DEFAULT_COLUMN) -> DataFrame:
    """Write the named bridge table into a fresh folder and read it back."""
    b = SPEC.bridge(column)
    sink = ParquetSink(new_output_dir(spark, "bridge"))
    sink.write(B.build_bridge(clean(spark, folder), seed(spark, folder), column, SPEC), b.bridge, "errorifexists")
    return sink.read(spark, b.bridge)


def bridges_all(spark: SparkSession, folder: str) -> DataFrame:
    """Write all bridges, partitioned by bridge name, in one pass, and read them back."""
    sink = ParquetSink(new_output_dir(spark, "bridges"))
    found = pairs(spark, folder).select("bridge", SPEC.key, "id")
    sink.write(found, "bridges", "errorifexists", partition_by=("bridge",))
    return sink.read(spark, "bridges", found.schema).select(found.columns)


def unmatched_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unmatched-item report beside the bridges and read it back."""
    sink = ParquetSink(new_output_dir(spark, "unmatched"))
    report = B.unmatched_items(clean(spark, folder), seed(spark, folder), SPEC)
    sink.write(report, "unmatched_items", "errorifexists", partition_by=("bridge",))
    return sink.read(spark, "unmatched_items", report.schema).select("bridge", "item", "occurrences", "respondents")


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole batch load into a fresh folder and return the written fact table."""
    sink = ParquetSink(new_output_dir(spark, "warehouse"))
    written = ST.load_star_schema(responses(spark, folder), latest_rates(spark, folder),
                                  seed(spark, folder), sink, SPEC, mode="errorifexists")
    return sink.read(spark, written["fact"])


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table and read it back."""
    sink = ParquetSink(new_output_dir(spark, "quarantine"))
    sink.write(ST.rejected_responses(responses(spark, folder), latest_rates(spark, folder), SPEC),
               "rejected_responses", "errorifexists")
    return sink.read(spark, "rejected_responses")


# ---------------------------------------------------------------- sources

def rates_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rates of the latest snapshot; the codes left out are written with their reason."""
    sink = ParquetSink(new_output_dir(spark, "rates"))
    sink.write(R.rates_rejections(snapshots(spark, folder)), "rate_rejections", "errorifexists")
    return latest_rates(spark, folder)


def rate_drift(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_drift(snapshots(spark, folder))


def rates_snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    return R.rates_snapshot_validation(snapshots(spark, folder))


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    return LA.landing_scan(landing_objects(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return LA.late_file_report(landing_objects(spark, folder))


# ---------------------------------------------------------------- pay and usage reports

def language_usage_pay(spark: SparkSession, folder: str) -> DataFrame:
    """For each programming language: respondents, joined fact rows, mean pay, total cents."""
    from surveystar.plans import usage as U
    return U.language_usage_pay(fact(spark, folder), pairs(spark, folder, LANGUAGES), seed(spark, folder))


def label_usage_pay(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import usage as U
    return U.label_usage_pay(fact(spark, folder), materialized(pairs(spark, folder)), seed(spark, folder))


def top_languages_per_country(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import usage as U
    return U.top_labels_per_country(fact(spark, folder), pairs(spark, folder, LANGUAGES), seed(spark, folder))


def ai_workflow_stance(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import usage as U
    return U.ai_workflow_stance(pairs(spark, folder, *STANCES), seed(spark, folder))


def approx_distinct_per_label(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import usage as U
    matched = B.lookup_items(B.bridge_items(clean(spark, folder), SPEC), seed(spark, folder), "inner")
    return U.approx_distinct_per_label(matched)


def respondent_stack_arrays(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import usage as U
    return U.respondent_stack_arrays(fact(spark, folder), pairs(spark, folder))


def bridge_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import usage as U
    return U.bridge_integrity_check(fact(spark, folder), materialized(pairs(spark, folder)), seed(spark, folder))


def pay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import pay as PP
    return PP.pay_by_country(fact(spark, folder))


def pay_rollup_country_edlevel(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import pay as PP
    return PP.pay_rollup_country_edlevel(fact(spark, folder))


def pay_by_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import pay as PP
    return PP.pay_by_experience_band(fact(spark, folder))


def experience_pay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import pay as PP
    return PP.experience_pay_correlation(fact(spark, folder))


def approx_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import pay as PP
    return PP.approx_pay_quantiles(fact(spark, folder))


def language_pay_premium(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import pay as PP
    return PP.language_pay_premium(fact(spark, folder), pairs(spark, folder, LANGUAGES), seed(spark, folder))


def _stances(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import stances as SN
    return SN.tech_stances(responses(spark, folder), latest_rates(spark, folder), seed(spark, folder))


def tech_admired_desired(spark: SparkSession, folder: str) -> DataFrame:
    """Per technology: who uses it, wants it, would start with it, and would keep it."""
    from surveystar.plans import stances as SN
    return SN.admired_desired(_stances(spark, folder), seed(spark, folder))


def tech_migration_flows(spark: SparkSession, folder: str) -> DataFrame:
    """From technologies in use to those their users want but do not use yet."""
    from surveystar.plans import stances as SN
    return SN.migration_flows(materialized(_stances(spark, folder)))


# ---------------------------------------------------------------- audits

def screening_funnel(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import reports as RP
    return RP.screening_funnel(responses(spark, folder), latest_rates(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import reports as RP
    return RP.landing_file_audit(landing_objects(spark, folder), responses(spark, folder), latest_rates(spark, folder))


def currency_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import reports as RP
    return RP.currency_coverage_report(responses(spark, folder), latest_rates(spark, folder))


def duplicate_response_report(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import reports as RP
    return RP.duplicate_response_report(responses(spark, folder))


def unlisted_item_top(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import reports as RP
    return RP.unlisted_item_top(B.unmatched_items(clean(spark, folder), seed(spark, folder), SPEC))


def unmatched_item_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The label meant by each unmatched answer that differs in case, spacing or Unicode form."""
    from surveystar.plans import repair as RE
    report = B.unmatched_items(clean(spark, folder), seed(spark, folder), SPEC)
    return RE.repaired_items(report, seed(spark, folder))


# ---------------------------------------------------------------- co-use graph, itemsets, models

def tech_pair_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import cooccurrence as CO
    return CO.tech_pair_cooccurrence(pairs(spark, folder, LANGUAGES))


def tech_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import cooccurrence as CO
    return CO.tech_cooccurrence_components(pairs(spark, folder, LANGUAGES))


def tech_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import cooccurrence as CO
    return CO.tech_pagerank(pairs(spark, folder, LANGUAGES))


def frequent_tech_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import itemsets as IT
    return IT.frequent_tech_itemsets(fact(spark, folder), pairs(spark, folder, LANGUAGES))


def tech_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import itemsets as IT
    return IT.tech_association_rules(fact(spark, folder), pairs(spark, folder, LANGUAGES))


def tech_stack_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from surveystar.plans import models as M
    from surveystar.plans import usage as U
    work_root(spark)
    stacks = U.respondent_stack_arrays(fact(spark, folder), pairs(spark, folder)).checkpoint(eager=True)
    return M.tech_stack_clusters(stacks)


def _fitted_salary_model(spark: SparkSession, folder: str):
    """Train on respondents outside the hold-out and save the model; returns it and all examples."""
    from surveystar.plans import models as M
    from surveystar.plans import usage as U
    facts = fact(spark, folder)
    # Fitting makes several passes (encoders, vocabulary, trees): read the examples once.
    examples = stored(M.salary_examples(facts, U.respondent_stack_arrays(facts, pairs(spark, folder))), "examples")
    path = f"{lasting_dir(spark, 'salary-models', folder)}/{time.time_ns():020d}"
    return M.train_salary_model(examples, path), examples


def salary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on respondents outside the hold-out, save the model, score the hold-out."""
    from surveystar.plans import models as M
    return M.score_salary(*_fitted_salary_model(spark, folder))


def salary_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict pay with the saved model for all eligible rows that it was not trained on."""
    from surveystar.plans import models as M
    model = M.latest_salary_model(spark, lasting_dir(spark, "salary-models", folder)) or _fitted_salary_model(spark, folder)[0]
    rows = M.unseen_rows(responses(spark, folder), latest_rates(spark, folder), seed(spark, folder))
    return M.predict_pay(model, rows).select(SPEC.key, "source_file", "given_usd", "predicted")
