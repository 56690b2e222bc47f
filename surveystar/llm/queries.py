"""The operators applied to whole tables: ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet tables.
Parameters are the production ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.llm import (alignment, byte_bpe, line_dedup, minhash, mixing, neighbours, quality_ranking,
                            quality_rules, simhash, toxicity, url_rules)
from surveystar.llm.common import labelled_sample
from surveystar.session import read_table, stored

# Documents to fit on, at most, by label value.
TOXICITY_SAMPLE = {0: 2000, 1: 1000}
URL_RULES = [url_rules.ListedRule("net/", "block"), url_rules.ListedRule("example.net/en/", "allow"),
             url_rules.ListedRule("example.com/de/", "block"), url_rules.ListedRule("org/fr/", "allow")]
RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"


def ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_recurring_lines(docs)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of each document's tokens, and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", byte_bpe.token_ids(docs, ranks_path()).alias("token_ids"))
    back = coded.withColumn("decoded", byte_bpe.decoded(coded, ranks_path()))
    return back.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-reject verdict of each document."""
    return quality_rules.judge(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def _verdicts(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from all labels of four folds in five."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    texts = stored(docs.select("doc_id", quality_ranking.text_features(F.col("text")).alias("features")), "features")
    known = labels.where((_fold("doc_id", 5) != 0) & F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    ranking = quality_ranking.fit_table(stored(texts.join(known, "doc_id"), "labelled"))
    return _verdicts(texts, _fold("doc_id", 5) == 0, quality_ranking.score_features(texts, ranking))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of three folds in four."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    texts, toxic = labelled_sample(docs, labels.where(_fold("doc_id", 4) != 2), "toxic", TOXICITY_SAMPLE)
    model = toxicity.fit(texts, [label == 1 for label in toxic])
    return _verdicts(docs, _fold("doc_id", 4) == 2, toxicity.score_documents(docs, model))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules, listed and mined, allow or block."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document match, and how common these matches are."""
    docs = read_table(spark, folder, "documents")
    aligned = alignment.align(docs, *[os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED])
    groups = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    counted = alignment.link_support(aligned.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups",
                                                    groups.alias("groups_sha256"), "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document by its word shingles, and whether it stays."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), percent=85)
