"""Prepare a training corpus: drop toxic documents, near copies and benchmark passages, mix the sources, cut shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; what a
stage returns is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import decontamination, jaccard, jobs, mixing, sharding, toxicity
from emporia.llm.tables import read
from emporia.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.7."""
    scores = toxicity.score(docs, jobs.learn_toxicity(spark, sf_dir))
    rejected = scores.filter(F.col("score") >= jobs.TOXIC_FROM).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without words are no copies."""
    groups = jaccard.near_duplicates(docs)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = decontamination.contamination(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(found.filter("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    keyed = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed, _, _ = mixing.mix_sources(keyed, F.array("source"), F.col("size"))
    copies = mixed.groupBy("doc_id").agg(F.max("mix.copies").alias("copies")).filter("copies > 0")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard they belong to."""
    return sharding.shard(docs, jobs.SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
