"""Score texts by a probabilistic suffix tree learned from the collection.

A text is its words (split at ASCII white space, A-Z lower-cased), each spelled
out and closed by a space, then one end sign.  The tree predicts each sign from
the longest context it holds.  A context is held if it is frequent enough and
predicts the next sign differently from the same context without its oldest
sign; its distribution is smoothed with that shorter context's.

Beside the tree, an add-one unigram model over whole words gives a base score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.llm.folds import in_fold
from metrum.llm.words import mix, text_chunks, words_of
from metrum.session import materialize
from metrum.sources.tables import read_table

DEPTH = 5
# A context is held only if it precedes at least this share of all signs, so a
# tree has at most 1 / MIN_SHARE contexts of each length, whatever it learns from.
MIN_SHARE = 5e-6
MIN_DIVERGENCE = 20.0  # nats gained over the shorter context on the whole training text
SMOOTHING = 6.0
# At most so many words, the most frequent ones, are looked up in memory.
FREQUENT_WORDS = 500_000
_SPACE, _END, _START = 32, 10, 11
END_TOKEN = int(mix(np.array([1], np.uint64), 99).view(np.int64)[0])
# Codes that a worker counts at once, 16 bytes each.
_HELD = 2_000_000

_SIGN = np.arange(256, dtype=np.uint8)
_SIGN[65:91] += 32
_SIGN[9:14] = _SPACE


def signs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The signs of a run of texts; ``DEPTH`` start signs precede each text and follow the last."""
    closing = np.array([_SPACE, _END] + [_START] * DEPTH, np.uint8)
    signs = np.insert(_SIGN[data], np.repeat(offsets[1:], len(closing)), np.tile(closing, len(offsets) - 1))
    signs = np.concatenate([closing[2:], signs])
    after_word = np.concatenate([[False], (signs[:-1] != _SPACE) & (signs[:-1] != _START)])
    return signs[(signs != _SPACE) | after_word]


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with its counts added up."""
    if not len(codes):
        return codes, counts
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts[order], first)


class _Counter:
    """Counts of 64-bit codes; holds at most about ``_HELD`` codes and those of one run of texts."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return sum(len(codes) for codes, _ in self.parts)

    def add(self, codes: np.ndarray) -> None:
        self.parts.append(np.unique(codes, return_counts=True))
        if len(self) > _HELD:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.parts) > 1:
            self.parts = [_merged(*(np.concatenate(column) for column in zip(*self.parts)))]
        return self.parts[0] if self.parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def gather_counts(texts: DataFrame) -> DataFrame:
    """``kind``, ``code``, ``n``: how often each word ("w") and each run of ``DEPTH + 1`` signs ("g") occurs.

    Every task counts its own texts first, so what is shuffled is distinct
    words and runs, not tokens.
    """

    def rows(counters: dict[str, _Counter]) -> Iterator[pa.RecordBatch]:
        for kind, counter in counters.items():
            codes, n = counter.merge()
            counter.parts = []
            for at in range(0, len(codes), 1 << 18):
                part = slice(at, at + (1 << 18))
                yield pa.record_batch(
                    [pa.array([kind] * len(codes[part])), pa.array(codes[part].view(np.int64)), pa.array(n[part])], ["kind", "code", "n"]
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {"w": _Counter(), "g": _Counter()}
        for b in batches:
            for _, data, offsets in text_chunks(b["text"]):
                counters["w"].add(words_of(data, offsets)[0])
                counters["w"].add(np.full(len(offsets) - 1, END_TOKEN, np.int64).view(np.uint64))
                signs = signs_of(data, offsets).astype(np.uint64)
                codes = np.zeros(len(signs) - DEPTH, np.uint64)
                for i in range(DEPTH + 1):
                    codes = codes << np.uint64(8) | signs[i:len(signs) - DEPTH + i]
                counters["g"].add(codes[signs[DEPTH:] != _START])
                del signs, codes
                # What merging did not bring down is passed on.
                if max(map(len, counters.values())) > _HELD // 2 and max(len(c.merge()[0]) for c in counters.values()) > _HELD // 2:
                    yield from rows(counters)
        yield from rows(counters)

    counted = texts.select("text").mapInArrow(count, "kind string, code bigint, n bigint")
    return counted.groupBy("kind", "code").agg(F.sum("n").alias("n"))


class SuffixTree:
    """Held contexts as states; state 0 is none and state 1 the empty context."""

    def __init__(self, contexts: list[tuple[np.ndarray, np.ndarray]]):
        """``contexts[d]``: the frequent contexts of length d, sorted, and their next-sign counts (256 columns)."""
        seen = np.unique(np.concatenate([np.flatnonzero(contexts[0][1].sum(0)), [_START]]))
        self.column = np.zeros(256, np.int64)  # column 0: any sign that training did not show
        self.column[seen] = np.arange(1, len(seen) + 1)
        width = len(seen) + 1
        spread = lambda counts: np.concatenate([np.zeros((len(counts), 1)), counts[:, seen]], 1)
        smooth = lambda counts, shorter: (counts + SMOOTHING * shorter) / (counts.sum(1, keepdims=True) + SMOOTHING)
        chances = [smooth(spread(contexts[0][1]), np.full((1, width), 1 / 256))]
        parents, held = [np.zeros(1, np.int64)], [np.ones(1, bool)]
        for d in range(1, len(contexts)):
            names, counts = contexts[d]
            parent = np.searchsorted(contexts[d - 1][0], names & np.uint64(256 ** (d - 1) - 1))
            shorter, counts = chances[d - 1][parent], spread(counts)
            chances.append(smooth(counts, shorter))
            parents.append(parent)
            held.append((counts * np.log(chances[d] / shorter)).sum(1) >= MIN_DIVERGENCE)
        for d in range(len(contexts) - 1, 0, -1):  # the suffixes of a held context are held
            held[d - 1][parents[d][held[d]]] = True
        states, total = [], 1
        for keep in held:
            states.append(np.where(keep, np.cumsum(keep) + total - 1, 0))
            total += keep.sum()
        self.longer = np.zeros((total, width), np.int32)
        self.log_chance = np.zeros((total, width), np.float32)
        for d, keep in enumerate(held):
            self.log_chance[states[d][keep]] = np.log10(chances[d][keep])
            if d:
                oldest = self.column[(contexts[d][0][keep] >> np.uint64(8 * (d - 1))).astype(np.int64)]
                self.longer[states[d - 1][parents[d][keep]], oldest] = states[d][keep]

    def score(self, signs: np.ndarray) -> np.ndarray:
        """Log10 probability of each text in ``signs``."""
        columns = self.column[signs]
        at = np.flatnonzero(signs != _START)
        width = self.longer.shape[1]
        state = longest = np.ones(len(at), np.int64)
        for back in range(1, DEPTH + 1):
            state = self.longer.ravel()[state * width + columns[at - back]].astype(np.int64)
            longest = np.where(state > 0, state, longest)
        sums = np.cumsum(self.log_chance.ravel()[longest * width + columns[at]], dtype=np.float64)
        return np.diff(sums[np.flatnonzero(signs[at] == _END)], prepend=0)


def grow_tree(counts: DataFrame) -> SuffixTree:
    """Build the tree from the sign runs of ``gather_counts``; only frequent contexts leave the executors."""
    runs = counts.where("kind = 'g'").select("code", "n")
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    lengths = F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.expr(f"shiftright(code, 8) & {256**d - 1}L").alias("context")) for d in range(DEPTH + 1))))
    found = (
        runs.select(lengths.alias("c"), F.expr("code & 255").alias("next"), "n")
        .groupBy("c.d", "c.context", "next").agg(F.sum("n").alias("n"))
        .withColumn("all", F.sum("n").over(Window.partitionBy("d", "context"))).where(F.col("all") >= MIN_SHARE * total)
        .select("d", "context", "next", "n").toArrow()
    )
    d, context, sign, n = (found[c].to_numpy() for c in ("d", "context", "next", "n"))
    contexts = []
    for length in range(DEPTH + 1):
        pick = d == length
        names, where = np.unique(context[pick].astype(np.uint64), return_inverse=True)
        if not length and not len(names):
            names = np.zeros(1, np.uint64)
        table = np.zeros((len(names), 256), np.float32)
        table[where, sign[pick]] = n[pick]
        contexts.append((names, table))
    return SuffixTree(contexts)


def least_frequency(words: DataFrame, most: int) -> float:
    """A number of occurrences that at most ``most`` of ``words`` reach (within a twelfth of the lowest such number)."""
    level = F.floor(8 * F.log2("seen")).alias("level")
    reached = 0
    levels = sorted(words.groupBy(level).count().collect(), reverse=True)
    for level, n in levels:
        reached += n
        if reached > most:
            return 2 ** ((level + 1) / 8)
    return 0.0


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by models learned from the texts of ``training``.

    Adds to ``docs`` (without ``text``): ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training holds), ``train_tokens``, ``base_score`` (add-one
    unigram model over words, with one place for unseen words) and ``score`` (the
    tree), both log10 probabilities of the whole text.  A null text is empty: its
    only token is the end.  Without training texts every sign is equally likely.
    """
    counts = materialize(gather_counts(training))
    tree = grow_tree(counts)
    words = counts.where("kind = 'w'").select(F.col("code").alias("word"), F.col("n").alias("seen"))
    total, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("seen") >= least_frequency(words, FREQUENT_WORDS)).orderBy("word").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((tree, frequent["word"].to_numpy(), frequent["seen"].to_numpy()))
    log_all = float(np.log10(total + distinct + 1))
    others = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, names, seen = shared.value
        names, seen = np.append(names, np.iinfo(np.int64).max), np.append(seen, 0)
        for b in batches:
            n_tokens, n_known, base, scores, rare = [], [], [], [], []
            for _, data, offsets in text_chunks(b["text"]):
                hashes, first, _ = words_of(data, offsets)
                # Each text's end is one more token after its words.
                tokens = np.insert(hashes.view(np.int64), first[1:], END_TOKEN)
                first = first + np.arange(len(first))
                at = np.searchsorted(names, tokens)
                known = np.where(names[at] == tokens, seen[at], 0)
                sums = np.concatenate([[0], np.cumsum(np.where(known > 0, np.log10(known + 1.0), 0) - log_all)])
                n_tokens.append(np.diff(first))
                n_known.append(np.diff(np.concatenate([[0], np.cumsum(known > 0)])[first]))
                base.append(np.diff(sums[first]))
                scores.append(tree.score(signs_of(data, offsets)))
                rare += [tokens[i:j][known[i:j] == 0] for i, j in zip(first[:-1], first[1:])]
            columns = [pa.array(np.concatenate(x) if x else np.zeros(0, kind)) for x, kind in ((n_tokens, int), (n_known, int), (base, float), (scores, float))]
            yield pa.record_batch([*(b[c] for c in others), *columns, pa.array(rare, pa.list_(pa.int64()))], [*others, *added, "rare"])

    added = ["n_tokens", "n_known", "base_score", "score"]
    schema = "".join(f"`{c}` {t}, " for c, t in docs.select(*others).dtypes)
    scored = docs.mapInArrow(score, schema + "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>")
    scored = materialize(scored).withColumn("row_id", F.monotonically_increasing_id())
    # Words outside the shared table meet their counts by a join.
    rare = (
        scored.select("row_id", F.explode("rare").alias("word")).groupBy("row_id", "word").count().join(words, "word")
        .groupBy("row_id").agg(F.sum("count").alias("known"), F.sum(F.col("count") * F.log10(F.col("seen") + 1)).alias("gain"))
    )
    return scored.join(rare, "row_id", "left").select(
        *others, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score",
    )


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, by models that have not read the held-out seventh."""
    docs = read_table(spark, root, "documents").select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))
