"""Prepare a document table for language-model training, stage by stage.

Toxic documents go first, then documents of low quality, then all but one of
each group of near duplicates. What is left is mixed to the sources' target
weights and packed into training sequences. Each stage is written as Parquet
and read again before the next, so a lost executor never reaches further back
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import line_quality, mixing, near_duplicates, packing, toxicity
from lotledger.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity, by a model fitted on the folder's labels."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score at least one half for quality, by a model fitted on the folder's labels."""
    model = line_quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(line_quality.quality(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; sources below their target repeat, up to three times."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's rows."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
