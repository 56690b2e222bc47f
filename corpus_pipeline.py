"""Prepares a corpus of documents for training: filter, clean, deduplicate, mix, tokenize.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` is
what the step before kept, and returns the documents that go on. All but the last return the
columns of ``documents``; the last adds ``token_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.llm import byte_bpe, line_dedup, mixing, quality_rules, simhash
from surveystar.llm.queries import ranks_path
from surveystar.session import read_table, stored


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    cleaned = line_dedup.drop_recurring_lines(docs.drop("n_chars"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    mixed = mixing.mix(docs)
    return mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, checked by decoding them again."""
    coded = docs.withColumn("token_ids", byte_bpe.token_ids(docs, ranks_path()))
    same = byte_bpe.decoded(coded, ranks_path()) == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumn("round_trip", same)


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
