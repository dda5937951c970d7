"""Find secrets (keys, tokens, passwords) in texts.

Three patterns find the usual forms.  A linear-chain conditional random field adds
what looks and stands like a secret without fitting a pattern.  It tags each token
as the beginning of a secret, as inside one or as outside, from the token's shape,
the tokens around it and the kind of file, and Viterbi decoding picks the best tags of
a text.  It learns from what the patterns find in a bounded sample of the texts.

Tokens are runs of letters and digits or runs of other characters, without white
space, so a secret with punctuation has several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.llm.words import mix, text_chunks
from metrum.sources.tables import read_table

# Name, pattern, and the group that holds the secret with its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
TAGGED = "tagged"

FIT_TEXTS = 100_000  # texts searched for examples
FIT_WINDOWS = 8_000  # examples with a secret, and as many without
REACH = 10  # tokens on each side of an example's middle
ROUNDS, RATE, SHRINK, SEED = 12, 0.15, 1e-5, 1

_OUT, _BEGIN, _IN = 0, 1, 2
_DIGIT, _LOWER, _UPPER, _BEYOND_HEX, _MARK, _WIDE = 1, 2, 4, 8, 16, 32


def _byte_table() -> np.ndarray:
    table = np.full(256, _MARK, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[48:58] = _DIGIT
    table[65:91], table[97:123] = _UPPER | _BEYOND_HEX, _LOWER | _BEYOND_HEX
    table[65:71], table[97:103] = _UPPER, _LOWER
    table[128:] = _WIDE | _BEYOND_HEX
    return table


_KIND = _byte_table()
_BUCKETS = 1 << 14
# Rows of the weight table: shape, switches between letters and digits, kind of file, then one part for each neighbour.
_SIZES = [8 * 64, 8 * 8, 32] + [_BUCKETS] * 4
_PARTS = np.cumsum([0, *_SIZES])


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each token of a run of texts, and the rows of the weight table that describe it."""
    kind = _KIND[data]
    word = (kind > 0).astype(np.int8) + (kind == _MARK)  # 0: white space, 1: letters and digits, 2: others
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    border[1:-1] |= word[1:] != word[:-1]
    border[[0, -1]] = True
    at = np.flatnonzero(border)
    full = word[at[:-1]] > 0
    starts, ends = at[:-1][full], at[1:][full]
    text = np.searchsorted(offsets, starts, "right") - 1
    if not len(starts):
        return starts, ends, text, np.zeros((0, len(_SIZES)), np.int64)
    # White space adds nothing to the sums, so a sum may run on to the next token.
    length = np.minimum(np.log2(ends - starts) * 1.5, 7).astype(np.int64)
    shape = np.bitwise_or.reduceat(kind, starts).astype(np.int64)
    digit = kind == _DIGIT
    turns = np.zeros(len(data), np.uint8)
    turns[1:] = (digit[1:] != digit[:-1]) & ~border[1:-1]
    turns = np.minimum(np.add.reduceat(turns, starts, dtype=np.int64), 7)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unused = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    name = np.ndarray(len(data), ">u8", padded, strides=(1,))[starts].astype(np.uint64) >> unused
    name = (mix(name | np.uint64(0x2020202020202020)) % np.uint64(_BUCKETS - 1)).astype(np.int64) + 1  # 0: no such neighbour
    size = np.maximum(np.diff(offsets), 1)
    share = lambda flag: np.diff(np.concatenate([[0], np.cumsum(flag)])[offsets]) / size
    file = np.digitize(share(digit), [0.01, 0.05, 0.2]) * 4 + np.digitize(share(kind == _MARK), [0.03, 0.08, 0.2])
    rows = [length * 64 + shape, length * 8 + turns, file[text] * 2 + ((length >= 5) & (shape & _DIGIT > 0))]
    for back in (1, 2, 3, -1):
        near = np.zeros(len(starts), np.int64)
        here, there = (slice(back, None), slice(None, -back)) if back > 0 else (slice(None, back), slice(-back, None))
        near[here] = np.where(text[here] == text[there], name[there], 0)
        rows.append(near)
    return starts, ends, text, np.stack(rows, 1) + _PARTS[:-1]


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``kind``, start and end of each match that is long enough, and where its secret starts; by start, then kind."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), order, kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end, secret) for start, _, kind, end, secret in sorted(found)]


class Tagger:
    """Weights of the tags for each described feature, and of each tag after another; outside weighs 0 in all features."""

    def __init__(self) -> None:
        self.weights = np.zeros((_PARTS[-1], 3), np.float32)
        self.steps = np.zeros((3, 3))

    def fit(self, rows: np.ndarray, tags: np.ndarray) -> Tagger:
        """Raise the likelihood of ``tags`` (examples x tokens) by gradient steps whose size shrinks with each weight's past gradients."""
        rng = np.random.default_rng(SEED)
        past, past_steps = np.full(self.weights.shape, 1e-6), np.full((3, 3), 1e-6)
        for _ in range(ROUNDS):
            for part in np.array_split(rng.permutation(len(rows)), len(rows) // 256 + 1):
                away, away_steps = self._gradient(rows[part], tags[part])
                used, place = np.unique(rows[part].reshape(-1, rows.shape[2]), return_inverse=True)
                slope = np.stack([np.bincount(place.ravel(), np.repeat(away[..., y].ravel(), rows.shape[2]), len(used)) for y in range(3)], 1) / len(part)
                slope[:, _OUT] = 0
                slope -= SHRINK * self.weights[used]
                past[used] += slope**2
                self.weights[used] += RATE * slope / np.sqrt(past[used])
                slope = away_steps / len(part) - 0.01 * self.steps
                past_steps += slope**2
                self.steps += RATE * slope / np.sqrt(past_steps)
        return self

    def _gradient(self, rows: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """True minus expected tags, and steps between tags, of some examples (forward-backward algorithm)."""
        scores = self.weights[rows].sum(2, dtype=np.float64)
        n, length, _ = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        add = np.logaddexp.reduce
        for i in range(1, length):
            ahead[:, i] = scores[:, i] + add(ahead[:, i - 1, :, None] + self.steps, axis=1)
        for i in range(length - 2, -1, -1):
            behind[:, i] = add(self.steps + (scores[:, i + 1] + behind[:, i + 1])[:, None], axis=2)
        total = add(ahead[:, -1], axis=1)[:, None, None]
        true = np.eye(3)[tags]
        steps = np.zeros((3, 3))
        np.add.at(steps, (tags[:, :-1], tags[:, 1:]), 1)
        for i in range(1, length):
            steps -= np.exp(ahead[:, i - 1, :, None] + self.steps + (scores[:, i] + behind[:, i])[:, None] - total).sum(0)
        return true - np.exp(ahead + behind - total), steps

    def tag(self, rows: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The best tags of all tokens of some texts (Viterbi algorithm).

        Where outside leads by more than any neighbours could make up for, it is
        certain; only the stretches between such tokens are searched, all at once.
        """
        scores = sum(self.weights[rows[:, i]] for i in range(rows.shape[1])).astype(np.float64)
        tags = np.zeros(len(rows), np.int8)
        s = self.steps
        gain = max(s[a, y] + s[y, b] - s[a, _OUT] - s[_OUT, b] for a in range(3) for b in range(3) for y in (_BEGIN, _IN))
        open_ = scores[:, 1:].max(1) >= -max(gain, 0)
        at = np.flatnonzero(open_)
        if not len(at):
            return tags
        new = np.concatenate([[True], (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])])
        first = at[new]
        length = np.diff(np.concatenate([np.flatnonzero(new), [len(at)]]))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        best, came = s[_OUT] + scores[first], []
        for i in range(1, length[0]):
            alive = np.searchsorted(-length, -i)
            ways = best[:alive, :, None] + s
            came.append(ways.argmax(1).astype(np.int8))
            best[:alive] = ways.max(1) + scores[first[:alive] + i]
        tag = (best + s[:, _OUT]).argmax(1)
        for i in range(length[0] - 1, -1, -1):
            alive = np.searchsorted(-length, -i)
            tags[first[:alive] + i] = tag[:alive]
            if i:
                tag[:alive] = came[i - 1][np.arange(alive), tag[:alive]]
        return tags


def _characters(data: np.ndarray) -> np.ndarray:
    """The first byte of each character of a text, and the end."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def examples(texts: DataFrame) -> DataFrame:
    """Windows of tokens with their tags: one around each secret that a pattern finds, and one elsewhere in each text.

    Texts shorter than a window are passed over.
    """
    width = 2 * REACH + 1

    def windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[dict]:
        starts, _, text, rows = tokens_of(data, offsets)
        first = np.searchsorted(text, np.arange(len(offsets)))
        for i, (low, high) in enumerate(zip(first[:-1], first[1:])):
            if high - low < width:
                continue
            own = data[offsets[i]:offsets[i + 1]]
            tags, middles = np.zeros(high - low, np.int8), []
            for _, _, end, secret in (spans := pattern_spans(own.tobytes().decode())):
                a, z = np.searchsorted(starts[low:high] - offsets[i], _characters(own)[[secret, end]])
                free = tags[a:z] == _OUT
                tags[a:z][free] = _IN
                if free.any() and free[0]:
                    tags[a] = _BEGIN
                middles.append(a)
            draws = mix(rows[low + REACH:high - REACH, -4:].astype(np.uint64)).sum(1) >> np.uint64(1)
            for m in [*middles, int(draws.argmin()) + REACH]:
                m = min(max(m, REACH), high - low - REACH - 1)
                part = slice(m - REACH, m + REACH + 1)
                yield {"secret": bool(tags[part].any()), "draw": int(draws[m - REACH]), "rows": rows[low:high][part].ravel(), "tags": tags[part]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, data, offsets in text_chunks(b["text"]):
                yield pa.RecordBatch.from_pylist(list(windows(data, offsets)), schema)

    schema = pa.schema([("secret", pa.bool_()), ("draw", pa.int64()), ("rows", pa.list_(pa.int32())), ("tags", pa.list_(pa.int8()))])
    return texts.select("text").mapInArrow(run, "secret boolean, draw bigint, rows array<int>, tags array<tinyint>")


def train(docs: DataFrame) -> Tagger | None:
    """Fit the tagger on what the patterns find in at most about ``FIT_TEXTS`` of ``docs``; None if they find nothing there.

    The texts are drawn by the hash of ``doc_id``, and at most ``FIT_WINDOWS``
    examples with a secret and as many without by the hash of their words.
    """
    share = docs.count() // FIT_TEXTS + 1
    found = examples(docs.where(F.expr(f"pmod(xxhash64(doc_id), {share}) = 0")))
    drawn = [found.where(f).orderBy("draw", "rows", "tags").limit(FIT_WINDOWS).toArrow() for f in ("secret", "not secret")]
    if not len(drawn[0]):
        return None
    known = pa.concat_tables(drawn)
    numbers = lambda c: known[c].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(known), 2 * REACH + 1, -1)
    return Tagger().fit(numbers("rows"), numbers("tags")[..., 0])


def _tagged_spans(tagger: Tagger, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Bytes from and to which the tagger sees a secret, for each text that has one."""
    starts, ends, text, rows = tokens_of(data, offsets)
    tags = tagger.tag(rows, text)
    found: dict[int, list[tuple[int, int]]] = {}
    for i in np.flatnonzero(tags):
        spans = found.setdefault(int(text[i]), [])
        here = (int(starts[i] - offsets[text[i]]), int(ends[i] - offsets[text[i]]))
        if tags[i] == _IN and spans and i and tags[i - 1] and spans[-1][1] == here[0]:
            spans[-1] = (spans[-1][0], here[1])
        else:
            spans.append(here)
    return found


def find_secrets(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``secrets`` to ``docs``, which loses ``text``: ``kind``, ``start`` and ``end`` of each secret, by start, then kind.

    Kinds are the names in ``PATTERNS``, and ``tagged`` for what only the tagger sees:
    such a span overlaps no match of a pattern.  Places count characters, the end
    excluded.  The whole text is searched; null counts as empty and has no secrets.
    Without a tagger only the patterns speak.  A column named ``secrets`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "secrets")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            column = []
            for _, data, offsets in text_chunks(b["text"]):
                tagged = _tagged_spans(tagger, data, offsets) if tagger else {}
                for i in range(len(offsets) - 1):
                    own = data[offsets[i]:offsets[i + 1]]
                    spans = [(start, end, kind) for kind, start, end, _ in pattern_spans(own.tobytes().decode())]
                    if i in tagged:
                        places = np.searchsorted(_characters(own), tagged[i])
                        known = np.zeros(len(own) + 1, bool)
                        for start, end, _ in spans:
                            known[start:end] = True
                        spans = sorted(spans + [(int(a), int(z), TAGGED) for a, z in places if not known[a:z].any()], key=lambda x: x[0])
                    column.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
            yield pa.record_batch([*(b[c] for c in others), pa.array(column, spans_type)], [*others, "secrets"])

    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    schema = "".join(f"`{c}` {t}, " for c, t in docs.select(*others).dtypes)
    return docs.select(*others, "text").mapInArrow(run, schema + "secrets array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """For each document the number of secrets of each pattern, all spans, and a digest of those that patterns found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    matched = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return find_secrets(docs, train(docs)).select("doc_id", *counts, F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
