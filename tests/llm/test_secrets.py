"""Secret scanning: patterns against plain regular expressions, decoding against all tag sequences, odd texts.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from metrum.llm import secrets
from metrum.llm.words import text_chunks

SCHEMA = "doc_id long, text string, secrets string, n_hex long"
WORDS = ["river", "stone", "the", "évora", "and", "of", "token", "secret", "light,", "1999", "hand."]


def made_up_key(rng, letters, n):
    return "".join(rng.choice(letters) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    out = []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(60)]
        if i % 3 == 0:
            words[rng.randrange(60)] = f'token = "{made_up_key(rng, "0123456789abcdef", 40)}"'
        if i % 7 == 0:
            words[rng.randrange(60)] = f"API_KEY: {made_up_key(rng, 'abcdefXYZ0123456789', 30)}"
        out.append((i, " ".join(words)))
    odd = ["", None, "é" * 2_000, "token = abc", "password=token:abcdefgh", "Token='abc.def=='", "AKIA" + "A" * 15, "éAKIA" + "B7" * 8, "f" * 23, "g" + "f" * 24 + "é",
           "apikey=" + "0a" * 12, "Key toKen:abcdef", "x " * 50_000 + "secret = hidden99"]
    return out + [(1000 + i, t) for i, t in enumerate(odd)] + [(3, out[3][1]), (None, out[0][1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tagger(docs):
    return secrets.train(docs)


def plain_spans(text):
    """All matches of the plain patterns; those too short are dropped afterwards."""
    text, found = text or "", []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, m.end())] * (len(m[2]) >= 6)
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{z}" for a, k, z in sorted(found))


def test_patterns_find_what_plain_expressions_find(docs, rows, tagger):
    got = secrets.find_secrets(docs, tagger)
    assert got.columns == ["doc_id", "n_hex", "secrets"]
    text = lambda spans: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans if s["kind"] != "tagged")
    found = sorted((r["doc_id"] or -1, text(r["secrets"])) for r in got.collect())
    assert found == sorted((i or -1, plain_spans(t)) for i, t in rows)


def test_digests_of_a_table(spark, rows, scratch):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = sorted((i or -1, hashlib.sha256(plain_spans(t).encode()).hexdigest()) for i, t in rows)
    assert sorted((r["doc_id"] or -1, r["base_sha256"]) for r in secrets.document_secrets(spark, scratch).collect()) == want


def test_tagger_adds_forms_that_no_pattern_holds_and_spares_clean_texts(spark, tagger):
    rng = random.Random(9)
    fresh, clean = [], []
    for i in range(40):
        words = [rng.choice(WORDS) for _ in range(50)]
        clean.append((100 + i, " ".join(words)))
        words[25] = f'auth = "{made_up_key(rng, "0123456789ABCDEFabcdef", 40)}"'  # upper case, and not one of the names
        fresh.append((i, " ".join(words)))
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(spark.createDataFrame(fresh + clean, "doc_id long, text string"), tagger).collect()}
    exact = [i for i, t in fresh if [t[s["start"]:s["end"]] for s in found[i] if s["kind"] == "tagged"] == [t.split('"')[1]]]
    assert len(exact) >= 36 and not any(found[i] for i, _ in clean)


def test_decoding_equals_the_best_of_all_sequences():
    rng = np.random.default_rng(4)
    for _ in range(60):
        tagger = secrets.Tagger()
        tagger.weights[:, 1:] = rng.normal(-0.4, 1, (len(tagger.weights), 2))
        tagger.steps = rng.normal(0, 1, (3, 3))
        (_, data, offsets), = text_chunks(pa.array(["a b= c1", "", "x", "k-9 m"]))
        _, _, text, rows = secrets.tokens_of(data, offsets)
        scores = tagger.weights[rows].sum(1)

        def worth(tags, own):
            path = [0, *tags, 0]
            return sum(scores[own][range(len(tags)), list(tags)]) + sum(tagger.steps[a, b] for a, b in zip(path, path[1:]))

        best = [max(itertools.product(range(3), repeat=int((text == i).sum())), key=lambda t: worth(t, text == i)) for i in (0, 2, 3)]
        assert tagger.tag(rows, text).tolist() == [t for tags in best for t in tags]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "clean words only"), (2, None)], "doc_id long, text string")
    assert secrets.train(docs) is None and secrets.train(docs.limit(0)) is None
    assert [r["secrets"] for r in secrets.find_secrets(docs, None).collect()] == [[], []]
    assert secrets.find_secrets(docs.limit(0), None).count() == 0
