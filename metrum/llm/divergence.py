"""Audit how far the sources of each language differ in the words they use.

Every shard keeps its texts as one buffer of bytes and a pointer to the start of
each word.  The pointers are sorted by what they point at, eight letters at a time
(a multikey quicksort whose letters are eight bytes wide), so equal words form
runs, and a run tells in how many documents and how often each source uses a word.
Spark adds the shards up.

A word's weight in a source is its add-one share, in billionths, among the words
kept for the language.  All arithmetic is exact, on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.llm.words import text_chunks
from metrum.session import scratch_path, sized_for_broadcast
from metrum.sources.tables import read_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SHARD_BYTES = 4 << 20
SLICE_ROWS = 50_000  # word counts compared by one task at a time
MAX_BROADCAST_SOURCES = 100_000

_LETTER = np.zeros(256, bool)  # A-Z, a-z and every byte of a character outside ASCII
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, its length in bytes, and the text that holds it."""
    inside = _LETTER[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    follows = np.zeros(len(data) + 1, bool)
    follows[1:-1] = inside[1:] & inside[:-1] & ~border[1:-1]
    starts = np.flatnonzero(inside & ~follows[:-1])
    ends = np.flatnonzero(inside & ~follows[1:]) + 1
    return starts, ends - starts, np.searchsorted(offsets, starts, "right") - 1


def equal_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each pointer, one pointer that stands for all equal words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    slices = np.ndarray(len(data), ">u8", padded, strides=(1,))
    run = np.zeros(len(starts), np.int64)
    todo, at = np.arange(len(starts)), 0
    while len(todo):
        left = lengths[todo] - at
        key = slices[starts[todo] + at].astype(np.uint64)
        unused = np.uint64(8) * np.maximum(8 - left, 0).astype(np.uint64)
        key = key >> unused << unused
        ending = run[todo] * 2 + (left <= 8)  # a word that ends here differs from those that go on
        order = np.lexsort((key, ending))
        key, ending = key[order], ending[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (ending[1:] != ending[:-1])])
        sorted_ = todo[order]
        run[sorted_] = sorted_[new][np.cumsum(new) - 1]
        at += 8
        todo = todo[left > 8]
    return run


def strings_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The words behind some pointers as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[place]))


def shard_counts(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each group of texts: ``word``, ``group``, occurrences and documents."""
    data = _FOLD[data]
    starts, lengths, text = word_pointers(data, offsets)
    run = equal_runs(data, starts, lengths)
    in_text, times = np.unique(run * len(groups) + text, return_counts=True)
    run, group = in_text // len(groups), groups[in_text % len(groups)]
    found, where = np.unique(run * (groups.max() + 1) + group, return_inverse=True)
    run, group = np.divmod(found, groups.max() + 1)
    occurrences = np.bincount(where, times, len(found)).astype(np.int64)
    return strings_at(data, starts[run], lengths[run]), group, occurrences, np.bincount(where, minlength=len(found))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n``, ``docs``: occurrences and documents of every word of every source.

    A word is a run of ASCII letters and characters outside ASCII, with A-Z
    lower-cased.  Null values of ``text``, ``lang`` and ``source`` count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lang, source = b["lang"].dictionary_encode(), b["source"].dictionary_encode()
            many = max(len(source.dictionary), 1)
            groups = lang.indices.to_numpy().astype(np.int64) * many + source.indices.to_numpy()
            for first, data, offsets in text_chunks(b["text"], SHARD_BYTES):
                if not _LETTER[data].any():
                    continue
                terms, group, n, docs = shard_counts(data, offsets, groups[first:first + len(offsets) - 1])
                columns = [lang.dictionary.take(pa.array(group // many)), source.dictionary.take(pa.array(group % many)), terms, pa.array(n), pa.array(docs)]
                found = pa.record_batch(columns, ["lang", "source", "term", "n", "docs"])
                for at in range(0, len(found), 1 << 16):
                    yield found.slice(at, 1 << 16)

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


# Exact on integers of any size that fits a long: the product is a decimal.
_SHARE = "cast(1000000000 as decimal(10,0)) * cast({n} + 1 as decimal(20,0)) div cast({words} + terms as decimal(20,0)) + 1"


def kept_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The counts of words that stand in at least ``least_documents`` documents of their language.

    Adds ``in_lang``, the word's occurrences in the language, and ``first``, true in
    one of the word's rows.  The result is stored in the shared checkpoint folder.
    """
    word = Window.partitionBy("lang", "term")
    path = scratch_path(counts.sparkSession, "kept-terms")
    marked = counts.select("*", F.sum("docs").over(word).alias("in_docs"), F.sum("n").over(word).alias("in_lang"),
                           (F.min("source").over(word) == F.col("source")).alias("first"))
    marked.where(F.col("in_docs") >= least_documents).drop("docs", "in_docs").write.parquet(path)
    return counts.sparkSession.read.parquet(path)


def group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``words``, ``lang_words`` and ``terms`` for every (``lang``, ``source``) that has a document, with or without words.

    ``unseen`` is the share of a word that the source does not use, null where the language keeps no word.
    """
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_if("first").alias("terms"))
    full = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    return full.withColumn("unseen", F.when(F.col("terms") > 0, F.expr(_SHARE.format(n="0L", words="words"))))


def source_distances(shares: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value``: how far each source lies from each other source (``item``) of its language.

    The words are dealt into slices of about ``SLICE_ROWS`` of the ``rows`` of
    ``shares``; a slice compares all sources of a language on its own words.
    """

    def compare(found: pa.Table, sources: pa.Table) -> pa.Table:
        names, lang = sources["source"].combine_chunks(), sources["lang"].slice(0, 1)
        sums = np.zeros((len(names), len(names)), np.int64)
        if len(found) and len(names):
            unseen = sources["unseen"].to_numpy().astype(np.int64)
            term = found["term"].combine_chunks().dictionary_encode().indices.to_numpy()
            source = pc.index_in(found["source"], names).to_numpy()
            order = np.argsort(term, kind="stable")
            term, source, p = term[order], source[order], found["p"].to_numpy()[order]
            step = max(1, (1 << 20) // len(names))
            for low in range(0, int(term[-1]) + 1, step):
                part = slice(*np.searchsorted(term, [low, low + step]))
                shares = np.tile(unseen, (min(step, int(term[-1]) + 1 - low), 1))
                shares[term[part] - low, source[part]] = p[part]
                for i in range(len(names)):
                    apart = shares[:, i:i + 1] - shares
                    sums[i] += (apart * apart // shares).sum(0)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        langs = pa.chunked_array([lang.combine_chunks().take(pa.array(np.zeros(len(one), np.int64)))])
        return pa.table([langs, names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])], ["lang", "source", "item", "value"])

    slices = rows // SLICE_ROWS + 1
    words = shares.select("lang", F.expr(f"pmod(xxhash64(term), {slices}L)").alias("slice"), "source", "term", "p")
    everywhere = groups.select("lang", F.expr(f"explode(sequence(0L, {slices - 1}L))").alias("slice"), "source", "unseen")
    compared = words.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice"))
    parts = compared.applyInArrow(compare, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``: what sets the sources of a language apart.

    Part ``pair`` measures the distance to every other source of the language, part
    ``term`` the ``top`` words that a source uses more than its language does.  The
    distance of two shares is ``(p - q)**2 / q``, rounded down; ranks start at 1, the
    largest value first, ties by ``item``.  A source without kept words is compared
    like any other; where a language keeps no word, all distances are 0.  No
    documents give no rows; other columns of ``docs`` are not read.
    """
    kept = kept_terms(term_counts(docs), least_documents)
    path = scratch_path(docs.sparkSession, "source-sizes")
    group_sizes(docs, kept).write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)
    shares = kept.join(sized_for_broadcast(groups, MAX_BROADCAST_SOURCES), ["lang", "source"]).select(
        "lang", "source", "term", F.expr(_SHARE.format(n="n", words="words")).alias("p"), F.expr(_SHARE.format(n="in_lang", words="lang_words")).alias("q"),
    )
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(largest).alias("rank"))
    pairs = ranked("pair", source_distances(shares, groups, kept.count()))
    return pairs.unionByName(ranked("term", typical).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all ``documents``."""
    return audit_sources(read_table(spark, root, "documents"))
