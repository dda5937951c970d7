"""The audit of sources against a plain count of small texts, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from metrum.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, term long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def audit(rows, top):
    docs = [((lang or ""), (source or ""), TERM.findall(lower(text or ""))) for _, text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        here = [d for d in docs if d[0] == lang]
        seen = Counter(t for _, _, terms in here for t in set(terms))
        kept = [t for t in seen if seen[t] >= 3]
        sources = sorted({d[1] for d in here})
        counts = {s: Counter(t for _, source, terms in here if source == s for t in terms) for s in sources}
        everywhere = sum(counts.values(), Counter())

        def share(count, term):
            return 1 + 10**9 * (count[term] + 1) // (sum(count[t] for t in kept) + len(kept))

        for s in sources:
            p, q = {t: share(counts[s], t) for t in kept}, {t: share(everywhere, t) for t in kept}
            pairs = []
            for other in sources:
                if other != s:
                    pairs.append((other, sum((p[t] - share(counts[other], t)) ** 2 // share(counts[other], t) for t in kept)))
            terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if counts[s][t] and p[t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])]
    return Counter(out)


def result(spark, rows, top=200):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    return Counter(tuple(r) for r in divergence.audit_sources(docs, top=top).collect())


@pytest.mark.parametrize("top, slice_rows", [(200, 50_000), (3, 20)])
def test_equals_a_plain_count(spark, monkeypatch, top, slice_rows):
    monkeypatch.setattr(divergence, "SLICE_ROWS", slice_rows)
    rng = random.Random(5)
    stems = ["abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "a", "b", "é", "ß", "Über", "der", "DER", "Ka", "kâ", "\U0001F600x"]
    rows = []
    for i in range(120):
        words = [rng.choice(stems[: 4 + i % 11]) for _ in range(rng.randint(0, 30))]
        rows.append((i, rng.choice([" ", "1", "-", "\n", "\x00"]).join(words), rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "é", None])))
    rows += [rows[3], rows[3], (None, None, "fr", "s1"), (1, "rare words only", "fr", "s2"), (2, "", "fr", None), (3, "lone", "it", "s1"),
             (4, "der " * 30_000 + "d" * 5_000, "de", "s1"), (5, "der d" + "d" * 4_999, "de", "s2"), (6, "12 34", "de", "only digits")]
    assert result(spark, rows, top) == audit(rows, top)


def test_no_documents_and_texts_that_touch(spark):
    assert not result(spark, [])
    rows = [(i, t, "en", s) for i, (t, s) in enumerate([("end", "a"), ("end", "b"), ("", "a"), ("end", "a"), (None, "b"), ("end", "b")])]
    assert result(spark, rows) == audit(rows, 200)
