"""Score texts for toxicity with a factorization machine over hashed terms.

Beside a weight for each term the model learns a short vector for each term;
the product of two vectors weighs the pair.  So an insult beside a mention of
a group can count for more than the two words alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.llm.folds import in_fold, labelled_texts
from metrum.llm.words import mix, text_chunks, words_of
from metrum.sources.tables import read_table

BUCKETS = 1 << 18
FACTORS = 4
# A term enters the vocabulary if its chi-square with the label reaches the first number, or with
# another term if that of the pair exceeds what each of the two reaches alone by the second.
CHI_SQUARE = 15.0
PAIR_CHI_SQUARE = 40.0
# Terms are paired if they stand in this share, and this number, of the toxic texts.
PAIRED_SHARE = 0.02
PAIRED_TEXTS = 5
# Labelled texts the model is fitted on at most: those whose ids have the smallest hash.
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7
# Byte classes a word is read without: ASCII punctuation, so that "word," and "word" are one term.
_PUNCTUATION = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def hashed_terms(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The distinct hashed terms of each whole text, its words without punctuation."""
    blank = np.arange(256, dtype=np.uint8)
    blank[list(_PUNCTUATION)] = 32
    for _, data, offsets in text_chunks(texts):
        words, first, _ = words_of(blank[data], offsets)
        terms = (mix(words, 3) % np.uint64(buckets)).astype(np.int64)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(terms[a:b])


def chi_square(toxic: np.ndarray, every: np.ndarray, rows: int, toxic_rows: float) -> np.ndarray:
    """Chi-square, corrected for continuity, between the label and what stands in ``every`` rows, ``toxic`` of them toxic."""
    expected = every * (toxic_rows / rows)
    spread = expected * (1 - every / rows) * (1 - toxic_rows / rows)
    return (np.abs(toxic - expected) - 0.5).clip(0) ** 2 / np.maximum(spread, 1e-9)


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, buckets: int) -> np.ndarray:
    """Which terms tell something about the label, alone or together with one other term.

    For pairs, rows with the same terms count once, so that many copies of a text prove nothing.
    """
    count = lambda pick: np.bincount(np.concatenate([np.zeros(0, np.int64), *(rows[i] for i in pick)]), minlength=buckets)
    n, toxic_rows = len(rows), np.flatnonzero(labels == 1)
    n1 = max(len(toxic_rows), 1)
    toxic, every = count(toxic_rows), count(range(n))
    alone = chi_square(toxic, every, n, n1)
    known = alone >= CHI_SQUARE
    differing = sorted({(row.tobytes(), label): i for i, (row, label) in enumerate(zip(rows, labels))}.values())
    rows, labels = [rows[i] for i in differing], labels[differing]
    n, toxic_rows = len(rows), np.flatnonzero(labels == 1)
    n1 = max(len(toxic_rows), 1)
    toxic, every = count(toxic_rows), count(range(n))
    alone = chi_square(toxic, every, n, n1)
    terms = np.flatnonzero(toxic >= max(PAIRED_TEXTS, PAIRED_SHARE * n1))
    place = np.full(buckets, -1)
    place[terms] = np.arange(len(terms))
    held = np.zeros((n, len(terms)), bool)
    for i, row in enumerate(rows):
        at = place[row]
        held[i, at[at >= 0]] = True
    for a in range(0, len(terms), 256):
        some = slice(a, a + 256)
        together = {1: 0, 0: 0}  # rows that hold both terms, by label
        for label in together:
            of_label = np.flatnonzero((labels == 1) == label)
            for b in range(0, len(of_label), 2048):
                part = held[of_label[b:b + 2048]].astype(np.float32)
                together[label] = together[label] + part[:, some].T @ part
        both = chi_square(together[1], together[0] + together[1], n, n1)
        more = both >= np.maximum(alone[terms[some]][:, None], alone[terms]) + PAIR_CHI_SQUARE
        i, j = np.nonzero(more & (together[1] >= PAIRED_TEXTS))
        known[terms[a + i]] = known[terms[j]] = True
    return known


class FactorizationMachine:
    """Logistic factorization machine over sets of terms, trained by Adagrad on weighted rows."""

    def __init__(self, buckets: int = BUCKETS, factors: int = FACTORS, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(buckets, np.float32)
        self.known = np.zeros(buckets, bool)
        self.vectors = np.random.default_rng(seed).normal(0, 0.02, (buckets, factors)).astype(np.float32)

    def raw(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each row, and what the gradient needs; only terms of the model's vocabulary count."""
        rows = [r[self.known[r]] for r in rows]
        sizes = np.array([len(r) for r in rows], np.int64)
        terms = np.concatenate(rows) if len(rows) else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(rows)), sizes)
        v = self.vectors[terms]
        total = np.stack([np.bincount(owner, v[:, f], len(rows)) for f in range(v.shape[1])], 1)
        squares = np.bincount(owner, (v * v).sum(1), len(rows))
        linear = np.bincount(owner, self.weights[terms], len(rows))
        return self.bias + linear + ((total * total).sum(1) - squares) / 2, terms, owner, total

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 30, rate: float = 0.3, decay: float = 1e-4, batch: int = 64, seed: int = 1) -> None:
        """Learn from ``rows``; the vocabulary is what ``telling_terms`` finds in them."""
        self.known = telling_terms(rows, labels, len(self.weights))
        rng, positive = np.random.default_rng(seed), max(labels.mean(), 1e-6)
        balance = np.where(labels == 1, 0.5 / positive, 0.5 / max(1 - positive, 1e-6))
        seen = np.full(len(self.weights), 1e-2), np.full(self.vectors.shape, 1e-2)
        bias_seen = 1.0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), batch):
                pick = order[at:at + batch]
                score, terms, owner, total = self.raw([rows[i] for i in pick])
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[pick]) * balance[pick] / len(pick)
                used, where = np.unique(terms, return_inverse=True)
                slope = np.bincount(where, error[owner], len(used)) + decay * self.weights[used]
                seen[0][used] += slope**2
                self.weights[used] -= rate * slope / np.sqrt(seen[0][used])
                pull = error[owner][:, None] * (total[owner] - self.vectors[terms])
                slope = np.stack([np.bincount(where, pull[:, f], len(used)) for f in range(pull.shape[1])], 1) + decay * self.vectors[used]
                seen[1][used] += slope**2
                self.vectors[used] -= rate / 10 * slope / np.sqrt(seen[1][used])
                bias_seen += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(bias_seen)

    def predict(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows)[0], -30, 30)))


def train(labelled: DataFrame) -> FactorizationMachine:
    """Fit the model on ``doc_id``, ``text`` and ``label`` (0 or 1), a bounded number of rows.

    Only hashed terms, once for each id, reach the task that fits the model, and only
    the fitted terms leave it.  Without rows the model scores 0.5.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["doc_id"], pa.array(list(hashed_terms(b["text"])), pa.list_(pa.int32())), b["label"]], ["doc_id", "terms", "label"])

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        terms = rows["terms"].combine_chunks()
        ends, flat = terms.offsets.to_numpy(), terms.values.to_numpy()
        model = FactorizationMachine()
        model.fit([flat[a:b] for a, b in zip(ends[:-1], ends[1:])], rows["label"].to_numpy().astype(float))
        known = np.flatnonzero(model.known)
        return pa.table({"bias": [float(model.bias)], "terms": [known], "weights": [model.weights[known]], "vectors": [model.vectors[known].ravel()]})

    kind = labelled.schema["doc_id"].dataType.simpleString()
    reduced = labelled.select("doc_id", "text", "label").mapInArrow(reduce, f"doc_id {kind}, terms array<int>, label int")
    rows = reduced.groupBy("doc_id").agg(F.min(F.struct("terms", "label")).alias("r")).select("doc_id", "r.*")
    fitted = rows.groupBy().applyInArrow(fit, "bias double, terms array<bigint>, weights array<float>, vectors array<float>").toArrow()
    model = FactorizationMachine()
    if len(fitted):
        known, weights, vectors = (fitted[c].combine_chunks().values.to_numpy() for c in ("terms", "weights", "vectors"))
        model.bias = fitted["bias"][0].as_py()
        model.known[known] = True
        model.weights[known] = weights
        model.vectors[known] = vectors.reshape(len(known), model.vectors.shape[1])
    return model


def toxicity(text: str | Column, model: FactorizationMachine) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without terms."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out, rows = [], []
        for terms in hashed_terms(texts):
            rows.append(terms)
            if len(rows) == 256:
                out.append(shared.value.predict(rows))
                rows = []
        return pa.array(np.concatenate([*out, shared.value.predict(rows)]))

    return score(text)


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Null and empty texts score like any text without terms, so they stay unless
    most of the labelled texts are toxic.
    """
    return docs.where(toxicity(docs["text"], model) < threshold)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out third's labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 3, 1))
    model = train(labelled_texts(docs, labels, "toxic", MAX_TRAINING_ROWS))
    scored = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
