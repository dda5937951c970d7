"""Find passages that repeat across documents by sparse suffixes.

Of all suffixes of a document only those are kept that start at a minimiser:
the smallest word k-gram hash among all k-grams of a passage-long window.  Equal
windows have equal minimisers, so two copies of a passage always keep a suffix
at the same place.  Kept suffixes meet by the hash of their minimiser; each
carries the windows whose minimiser it is, and those that another document has
too, grouped by their hash, tell how far the match extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.llm.words import mix, rolling_hashes, text_chunks, words_of
from metrum.sources.tables import read_table

MIN_WORDS = 50
GRAM = 10


def kept_suffixes(words: np.ndarray, min_words: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser hash, first window and end window of each kept suffix, and the hashes of all windows.

    The windows of a suffix are the runs of ``min_words`` words whose minimiser it is.
    """
    windows = mix(rolling_hashes(words, min_words), 5)
    if not len(windows):
        return windows, np.zeros(0, int), np.zeros(0, int), windows
    grams = mix(rolling_hashes(words, gram), 6)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, min_words - gram + 1).argmin(1) + np.arange(len(windows))
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    return grams[lowest[first]], first, np.append(first[1:], len(windows)), windows


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, gram: int = GRAM) -> DataFrame:
    """Every stretch of a document in which each run of ``min_words`` words also stands in another document.

    Words are split at ASCII white space and compared without the case of A-Z.
    Returns ``doc_id``, ``start_word`` (from 0), ``n_words`` and ``first_doc_id`` (the
    smallest id with a part of the stretch; keep it there, drop it elsewhere).
    Null and shorter texts have no passages, nor have documents without a copy.
    Rows equal in id and text are one document; a passage repeated only within
    a document is not reported.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, anchors, starts, windows = [], [], [], []
            for row, data, offsets in text_chunks(b["text"]):
                words, first, _ = words_of(data, offsets)
                for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
                    if hi - lo < min_words:
                        continue
                    anchor, start, end, hashes = kept_suffixes(words[lo:hi], min_words, gram)
                    rows.append(np.full(len(anchor), row + i))
                    anchors.append(anchor)
                    starts.append(start)
                    windows.append(hashes)
            if not rows:
                continue
            take, start, hashes = pa.array(np.concatenate(rows)), np.concatenate(starts), np.concatenate(windows)
            # Windows lie in one array in reading order, so the suffixes cut it into lists.
            base = np.repeat(np.cumsum([0, *map(len, windows)])[:-1], [len(s) for s in starts])
            cuts = pa.array(np.append(start + base, len(hashes)), pa.int32())
            yield pa.record_batch(
                [b["doc_id"].take(take), b["text_key"].take(take), pa.array(np.concatenate(anchors).view(np.int64)), pa.array(start, pa.int64()),
                 pa.ListArray.from_arrays(cuts, pa.array(hashes.view(np.int64)))],
                ["doc_id", "text_key", "anchor", "start", "windows"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text").mapInArrow(
        suffixes, f"doc_id {kind}, text_key bigint, anchor bigint, start bigint, windows array<bigint>"
    )
    neighbours = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "window")
    matched = (
        kept.withColumns({"low": F.min("text_key").over(neighbours), "high": F.max("text_key").over(neighbours)}).where("low <> high")
        .select("doc_id", "text_key", "anchor", "start", F.posexplode("windows").alias("at", "window"))
        .withColumns({"low": F.min("text_key").over(equal), "high": F.max("text_key").over(equal), "first_doc_id": F.min("doc_id").over(equal)})
        .where("low <> high")
        .groupBy("anchor", "text_key", "doc_id", "start")
        .agg((F.col("start") + F.min("at")).alias("from"), (F.col("start") + F.max("at") + min_words).alias("to"), F.min("first_doc_id").alias("first_doc_id"))
    )
    reading = Window.partitionBy("text_key", "doc_id").orderBy("from", "to")
    before = F.max("to").over(reading.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matched.withColumn("opens", F.coalesce(F.col("from") > before, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("opens").over(reading.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("text_key", "doc_id", "stretch")
        .agg(F.min("from").alias("start_word"), (F.max("to") - F.min("from")).alias("n_words"), F.min("first_doc_id").alias("first_doc_id"))
        .select("doc_id", "start_word", "n_words", "first_doc_id")
    )


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, root, "documents"))
