"""The text operators applied to a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import (
    decontamination, language_id, language_model, lexical_search, line_quality, mixing, near_duplicates, packing, quality_rules, sharding, toxicity,
)
from lotledger.llm.text import id_remainder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    plan = mixing.mix_plan(_documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, 24 shards with equal row counts and the same mixture."""
    plan = sharding.assign_shards(_documents(spark, folder))
    return plan.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_rules_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept among its language and source."""
    return quality_rules.judge_documents(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_documents(spark, folder), path)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name one."""
    docs = _documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _documents(spark, folder), id_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, _labels(spark, folder).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _documents(spark, folder), id_remainder(F.col("doc_id"), 3) == 1
    model = line_quality.train(docs, _labels(spark, folder).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by an n-gram model of six sevenths of them."""
    docs, held_out = _documents(spark, folder), id_remainder(F.col("doc_id"), 7) == 2
    scored = language_model.score(docs, learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items those are."""
    rows = decontamination.benchmark_passages(_documents(spark, folder).select("doc_id", "text"), _benchmark(spark, folder))
    n_hit, items = decontamination.words_in(F.col("found.spans")), F.col("found.items")
    return rows.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_documents(spark, folder), _benchmark(spark, folder))
