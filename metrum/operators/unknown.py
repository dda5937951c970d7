"""Words the dictionary cannot resolve.

Unknown tokens are counted per (file, word) first, in the partition of
their file, so only one row per file and word is shuffled when the words
are gathered across the corpus; the word-level aggregate has a map-side
partial step, so a word found in very many files does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrum.operators.tokens import is_unknown


def unknown_per_file(looked_up: DataFrame, min_size: int = 1, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """``*keys, word, n_tokens`` for files with at least ``min_size`` distinct unknown words."""
    per_file = (
        looked_up.where(is_unknown(F.col("word"), F.col("stress")))
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).alias("n_tokens"))
    )
    if min_size <= 1:
        return per_file
    in_file = Window.partitionBy(keys[0])
    return (
        per_file.withColumn("_n", F.count(F.lit(1)).over(in_file))
        .where(F.col("_n") >= min_size)
        .drop("_n")
    )


def unknown_words(per_file: DataFrame) -> DataFrame:
    """``word, n_files, n_tokens`` across the counted files."""
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_tokens").cast("long").alias("n_tokens")
    )


def unknown_word_sets(per_file: DataFrame) -> DataFrame:
    """``path, unknown_words, n``: each file's sorted set of unknown words."""
    return per_file.groupBy("path").agg(
        F.array_sort(F.collect_list("word")).alias("unknown_words"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


def ranked(words: DataFrame, k: int) -> DataFrame:
    """The ``k`` most widespread unknown words with ``rank`` 1..k.

    A global top-k: Spark takes the top k of every partition before merging,
    so only ``k`` rows per partition reach the single final task.
    """
    top = words.orderBy(F.desc("n_files"), F.desc("n_tokens"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("n_files"), F.desc("n_tokens"), F.asc("word"))
    return top.select(F.row_number().over(order).alias("rank"), "word", "n_files", "n_tokens")
