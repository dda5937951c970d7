"""Jobs that rewrite or publish stored tables: what they return and what they leave in the stores."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrum.operators.model import apply_model
from metrum.plans import text
from metrum.plans.lexicon import append_dictionary
from metrum.session import FREE_SHUFFLES, materialize, setting, write_folders
from tests.helpers import DICTIONARY, bronze, dictionary

SILVER = "filename string, text string, stress string, batch_id string"


def modified(store):
    found = (os.path.join(d, f) for d, _, files in os.walk(store) for f in files if f.startswith("part-"))
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_nothing_unknown_leaves_the_dictionary_alone(spark, scratch):
    spark.createDataFrame(DICTIONARY, "dictWord string, stress string").write.parquet(f"{scratch}/words")
    before = modified(f"{scratch}/words")
    assert append_dictionary(spark, bronze(spark, [("a.txt", "The cat.\n123"), ("b.txt", None)]), f"{scratch}/words").count() == 0
    assert modified(f"{scratch}/words") == before
    assert [r["dictWord"] for r in append_dictionary(spark, bronze(spark, [("a.txt", "the zorb zorb")]), f"{scratch}/words").collect()] == ["zorb"]


def test_a_callers_model_skips_words_it_fails_on(spark):
    def model():
        sounds = {"zorb": ["Z", "AO1", "B"], "plonka": ["P", "AA1", "K", "AH0"], "psst": ["S"]}
        return lambda word: sounds[word]

    words = spark.createDataFrame([("zorb",), ("plonka",), ("psst",), ("none",), (None,)], "word string")
    assert sorted(map(tuple, apply_model(words, model).collect())) == [("plonka", "10"), ("psst", ""), ("zorb", "1")]


def test_small_folders_are_written_by_several_tasks(spark, scratch):
    conf, key = spark.conf, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = conf.get(key)
    rows = spark.range(400).selectExpr("id", "concat('b', id % 100) batch_id").repartition(8)
    for mode, options in (("append", {}), ("overwrite", {"partitionOverwriteMode": "dynamic"})):
        write_folders(rows, f"{scratch}/{mode}", mode=mode, **options)
        stored = spark.read.parquet(f"{scratch}/{mode}")
        tasks = {os.path.basename(f).split("-")[1] for f in stored.inputFiles()}
        assert stored.count() == 400 and len(stored.inputFiles()) == 100 and len(tasks) > 1
    assert conf.get(key) == before


def test_a_materialized_result_leaves_no_shuffled_rows_on_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[Path]:
        return {f for folder in disk.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    with setting(spark, FREE_SHUFFLES, "true"):
        stored = materialize(spark.range(100_000).groupBy((F.col("id") % 1000).alias("k")).count())
    waited = time.monotonic() + 30
    while shuffled() - before and time.monotonic() < waited:
        time.sleep(0.1)
    assert not shuffled() - before
    assert stored.agg(F.count("*"), F.sum("count")).first()[:] == (1000, 100_000)
