"""From a raw document collection to sharded training data, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrum.llm import decontamination, jaccard, mixing, sharding, toxicity
from metrum.llm.folds import labelled_texts
from metrum.session import FREE_SHUFFLES, scratch_path, setting
from metrum.sources.tables import read_table

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model trained on the labelled ones finds toxic."""
    labelled = labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic", toxicity.MAX_TRAINING_ROWS)
    return toxicity.drop_toxic(docs, toxicity.train(labelled))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return jaccard.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every remaining document a shard and a place in it."""
    return sharding.shard_documents(docs, SHARDS, scratch_path(spark, "slot-map"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``.

    Every stage's result is written to the shared checkpoint folder and read
    again, so a lost executor costs at most the stage that is running.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with setting(spark, FREE_SHUFFLES, "true"):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
