"""Find passages of benchmark items in documents.

Items and documents are reduced to words (letters, digits and non-ASCII
characters, A-Z lower-cased).  All windows of 13 item words go into an
Aho-Corasick automaton, which reads every document whole.  Many items are dealt
into parts with an automaton each, and what the parts find is united.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.sources.tables import read_table

WINDOW = 13
# An automaton takes about 100 bytes per window character in every worker.
MAX_ITEM_CHARS = 2_000_000
PIECE_WINDOWS = 10_000
_WORD_BYTES = bytes(
    b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def normalised_words(text: str) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class ItemWindows:
    """The word windows of benchmark items; the automaton is built where it is first used."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.items: dict[str, set[str]] = {}
        self.automaton = None
        for item_id, text in items:
            words = normalised_words(text or "")
            for i in range(max(1, len(words) - window + 1) if words else 0):
                key = b" ".join([b"", *words[i:i + window], b""]).decode("latin-1")
                self.items.setdefault(key, set()).update([] if item_id is None else [item_id])

    def find(self, text: str) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them are hit, and the items hit."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for key, ids in self.items.items():
                self.automaton.add_word(key, (key.count(" ") - 1, ids))
            if self.items:
                self.automaton.make_automaton()
        words = normalised_words(text)
        if not words or not self.items:
            return len(words), np.zeros(len(words), bool), set()
        line = b" ".join([b"", *words, b""])
        found = list(self.automaton.iter(line.decode("latin-1")))
        if not found:
            return len(words), np.zeros(len(words), bool), set()
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        last = np.searchsorted(gaps, [end for end, _ in found])
        cover = np.zeros(len(words) + 1, int)
        np.add.at(cover, last - [n for _, (n, _) in found], 1)
        np.add.at(cover, last, -1)
        return len(words), np.cumsum(cover[:-1]) > 0, set().union(*(ids for _, (_, ids) in found))


def hit_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of each run of hit words."""
    raw = text.encode("utf-8", "replace")
    inside = np.frombuffer(b" " + raw.translate(_WORD_BYTES) + b" ", np.uint8) != 32
    at = np.flatnonzero(inside[1:] != inside[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(int), [0]])))
    chars = lambda byte: len(raw[:byte].decode("utf-8"))
    return [{"start": chars(at[2 * a]), "end": chars(at[2 * b - 1])} for a, b in zip(edges[::2], edges[1::2])]


class ItemParts:
    """Benchmark items in parts of about ``part_chars`` characters; a worker holds the automaton of one at a time."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW, part_chars: int = MAX_ITEM_CHARS):
        self.window, self.parts, self.open = window, [[]], None
        size = 0
        for item_id, text in items:
            words = normalised_words(text or "")
            # Pieces of a long item overlap, so that each of its windows lies whole in one of them.
            for i in range(0, max(1, len(words) - window + 1) if words else 0, PIECE_WINDOWS):
                piece = b" ".join(words[i:i + PIECE_WINDOWS + window - 1]).decode("utf-8")
                if self.parts[-1] and size + len(piece) > part_chars:
                    self.parts.append([])
                    size = 0
                self.parts[-1].append((item_id, piece))
                size += len(piece)

    def find(self, texts: list[str]) -> list[tuple[int, np.ndarray, set[str]]]:
        """For each text the number of words, which of them are hit, and the items hit."""
        found = []
        for i, part in enumerate(self.parts):
            if i or self.open is None:
                self.open = None  # frees the last automaton before the next is built
                self.open = ItemWindows(part, self.window)
            now = [self.open.find(text) for text in texts]
            found = [(n, a | b, x | y) for (n, a, x), (_, b, y) in zip(found, now)] if i else now
        self.parts.reverse()  # the next texts begin with the part that is open
        return found


_RESULT = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def item_passages(text: str | Column, items: DataFrame, window: int = WINDOW, part_chars: int = MAX_ITEM_CHARS) -> Column:
    """Column with the benchmark passages of each text.

    ``items`` has ``item_id`` and ``text``.  The column holds ``n_words``,
    ``n_hit`` (words inside an occurrence of an item window), ``items`` (ids of
    the items found, as strings, sorted) and ``spans`` (character offsets of the
    hit runs in the text as it was given).  An item shorter than the window is
    one window; an item without words has none.  A null text has no words.  An
    item without an id counts in ``n_hit`` and ``spans`` only.

    Every worker holds the texts of all items and the automaton of one part of
    them.  With more than ``part_chars`` characters of items, automata are built
    anew for each batch of texts.
    """
    rows = items.select(F.col("item_id").cast("string"), "text").distinct().collect()
    parts = items.sparkSession.sparkContext.broadcast(ItemParts([tuple(r) for r in rows], window, part_chars))

    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        values = [value or "" for value in texts.to_pylist()]
        for value, (n, hit, ids) in zip(values, parts.value.find(values)):
            spans = hit_spans(value, hit) if hit.any() else []
            out.append({"n_words": n, "n_hit": int(hit.sum()), "items": sorted(ids), "spans": spans})
        return pa.array(out, _ARROW)

    return scan(text)


def is_contaminated(passages: Column) -> Column:
    """At least a twentieth of the words, and at least one, lie in benchmark passages."""
    return (passages["n_hit"] > 0) & (20 * passages["n_hit"] >= passages["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Null, empty and repeated texts are judged like any other; without items or
    documents nothing is dropped.
    """
    return docs.where(~is_contaminated(item_passages(docs["text"], items)))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = docs.select("doc_id", item_passages("text", items).alias("p"))
    return found.select(
        "doc_id", "p.n_words", "p.n_hit", F.size("p.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("p.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("p")).alias("contaminated"), "p.spans",
    )
