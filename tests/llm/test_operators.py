"""Every training-data operator against brute force, round trips or held-out labels, with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metrum.llm import decontamination, embeddings, jaccard, language_model, mixing, passages, quality, sharding, toxicity
from metrum.llm.components import connected_components
from tests.llm import brute

DOCS = "doc_id long, text string, source string, size long, score double"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ter", "su", "ven") for b in ("", "ra", "ti", "no", "dé", "x")]


def texts(seed=1, n=60, length=90):
    """Invented texts: random words, near copies of some, and odd cases."""
    rng = random.Random(seed)
    out = [" ".join(rng.choice(VOCABULARY) for _ in range(rng.randint(5, length))) for _ in range(n)]
    for i in range(0, n, 3):
        for changes in (1, 2, 4):
            w = out[i].split()
            for _ in range(changes):
                w[rng.randrange(len(w))] = rng.choice(VOCABULARY)
            out.append("\n".join(w).upper() if changes == 2 and out[i].isascii() else "  ".join(w))
    return out + [None, "", " \t\n", "ka", "KA", "ka lo mi", out[0], out[0], "é" * 3000, " ".join(out[:40])]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t) for i, t in enumerate(texts())]
    return made + [made[3], made[3], (None, made[5][1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With a null source, repeated rows, and columns named like those that operators add."""
    sources = ["a", "b", None, "c", "é"]
    return spark.createDataFrame([(i, t, sources[(i or 0) % 5], -1, None) for i, t in rows], DOCS).repartition(5).cache()


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5)]
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


@pytest.mark.parametrize("n, percent, block", [(4, 85, 10**6), (5, 80, 10**6), (2, 60, 300)])
def test_similar_documents_equal_brute_force(docs, rows, n, percent, block):
    got = jaccard.similar_documents(docs, n, percent, block).select("doc_id", "n_shingles", "component_id", "n_links")
    assert Counter(tuple(r) for r in got.collect()) == brute.similar_documents(rows, n, percent)


@pytest.mark.parametrize("percent, added", [(85, 0.12), (85, 0.17), (80, 0.12), (80, 0.24)])
def test_a_copy_with_added_text_meets_a_text_that_stands_in_many_documents(percent, added):
    # All n-grams of the text are common, as it has many exact copies; the added ones are rare.
    rng = np.random.default_rng(6)
    for size in (100, 400, 1000, 5000, 20_000):
        text, own = (np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (size, int(added * size)))
        common = np.zeros(jaccard.COUNTERS, bool)
        common[jaccard._slots(text)] = True
        copy = np.union1d(text, own)
        assert len(np.intersect1d(jaccard.signatures(text, percent, common), jaccard.signatures(copy, percent, common))), size


def test_one_document_of_each_group_stays(docs, rows):
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = {c for _, size, c, _ in brute.similar_documents(rows, 5, 80) if size}
    assert sorted(r["doc_id"] for r in kept.where(F.trim(F.regexp_replace("text", r"\s", "")) != "").collect()) == sorted(groups)
    assert kept.where("text is null").count() == docs.where("text is null").count()


@pytest.mark.parametrize("n, gram", [(20, 6), (50, 10)])
def test_repeated_passages_equal_brute_force(docs, rows, n, gram):
    got = passages.repeated_passages(docs, n, gram).select("doc_id", "start_word", "n_words")
    assert Counter(tuple(r) for r in got.collect()) == brute.repeated_passages(rows, n)


def test_vectors_equal_brute_force_over_many_cells_and_blocks(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    made = [(centres[i % 12] + rng.normal(0, 0.12, 8)).astype(np.float32).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate(made)] + [
        (3, made[3], 1), (900, [0.0] * 8, 1), (901, None, 1), (902, [math.nan] * 8, 1), (903, [None] * 8, 1), (904, made[0], None), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1), (None, made[1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = [i for i, (_, v, l) in enumerate(rows) if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i][1], float) / np.linalg.norm(np.array(rows[i][1], float)) for i in good}
    links = [(a, b) for a in good for b in good if b < a and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93]
    root, degree, least = brute.components(len(rows), links), Counter(x for p in links for x in p), {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root[i]] = min(least.get(root[i], r[0]), r[0])
    want = Counter((r[0], degree[i], least.get(root[i]), r[0] == least.get(root[i])) for i, r in enumerate(rows))
    for cell, block in ((20, 15), (10**6, 10**6)):
        got = embeddings.near_duplicate_vectors(table, 0.93, cell, block)
        assert Counter(tuple(r) for r in got.collect()) == want
    assert len(links) > 500


def test_visiting_vectors_meet_only_those_at_home():
    near = np.array([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1.0, 0.05], [1.0, 0.0]])
    vectors = near / np.linalg.norm(near, axis=1, keepdims=True)
    home, every = np.array([True, True, True, False, False]), np.arange(5)
    links, root = embeddings.similar_vectors(vectors, every[home], every, home, np.array([1, 2, 1, 1, 3]), 0.93)
    # Vectors 3 and 4 are alike, but only visit: they link with 0 and 1, not with each other.
    assert links.tolist() == [2 + 1 + 3, 1 + 1 + 3, 0, 1 + 2, 1 + 2]
    assert root.tolist() == [0, 0, 2, 0, 0]


def test_the_mix_meets_its_targets_and_repeats_exactly(spark, docs):
    sizes = [("a", 100), ("b", 1000), ("c", 1000), (None, 0)]
    got = {r["source"]: round(r["target"], 6) for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    # "a" stops at three times its size; the others share the rest 2 : 1 (the null source is empty).
    assert got == {"a": 300.0, "b": 1200.0, "c": 600.0, None: 0.0}
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"))
    counts = mixing.word_counts(many)
    cuts = mixing.source_cuts(counts)
    taken = mixing.mix_sources(many).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("taken")).join(cuts, "source")
    assert all(0 <= r["target"] - r["taken"] < 1 for r in taken.collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()))


def test_the_mix_cuts_inside_a_long_document_and_counts_repeated_rows(spark):
    # "a" is one long text among short ones, "b" one row that stands there 40 times, "c" has no words.
    rows = [(0, " x\ty\n" * 500, "a"), *((i, "one two  three", "a") for i in range(1, 30)), *[(99, "v w x y z", "b")] * 40, (100, None, "c"), (101, " ", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Words that a source must end with: 1287 are shared out, and "b" is full at three times its 200.
    for weights in ((5.0, 2.0), (1.0, 5.0), (1.0, 1.0)):
        cuts = {r["source"]: r for r in mixing.source_cuts(mixing.word_counts(table), weights).collect()}
        assert sum(r["target"] for r in cuts.values()) == pytest.approx(1287)
        taken, seen = Counter(), Counter()
        for doc_id, text, source in mixing.mix_sources(table, weights).collect():
            taken[source] += len((text or "").split())
            seen[doc_id] += len((text or "").split())
            assert any(t == text or (t or "").startswith(text or "-") for i, t, _ in rows if i == doc_id)
        assert 0 <= cuts["a"]["target"] - taken["a"] < 1 and 0 <= cuts["b"]["target"] - taken["b"] < 40
        assert all(seen[i] <= 3 * sum(len((t or "").split()) for j, t, _ in rows if i == j) for i in seen)


def test_shards_are_even_gapless_and_move_little(spark, docs, scratch):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    first = sharding.shard_documents(many, 6, scratch, 1).collect()
    load = Counter()
    for r in first:
        load[r["shard"]] += r["size"]
    assert max(load.values()) < 1.01 * min(load.values())
    for shard in range(6):
        assert sorted(r["slot"] for r in first if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in first)))
    grown = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(many, 7, scratch, 2).collect()}
    moved = [grown[r["doc_id"]] for r in first if grown[r["doc_id"]] != r["shard"]]
    assert len(moved) < 0.2 * len(first) and moved.count(6) > 0.9 * len(moved)
    assert sharding.read_slot_map(spark, scratch, 1) != sharding.read_slot_map(spark, scratch, 2)
    odd = sharding.shard_documents(docs, 4, f"{scratch}/odd")
    assert odd.count() == docs.count() and odd.where("text is null and size = 8 and text_crc32 = 0").count() == docs.where("text is null").count()


def test_benchmark_passages_and_their_places(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(7, item), (8, "über Uns!"), (9, None), (10, "..."), (7, item)], "item_id long, text string")
    found = f"a b c <<{item.upper()}>> d e"
    table = spark.createDataFrame([(1, found), (2, "sie sind über-uns é"), (3, item[:40]), (4, None), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["p"] for r in table.select("doc_id", decontamination.item_passages("text", items).alias("p")).collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) for i in range(1, 6)] == [(19, 14, ["7"]), (5, 2, ["8"]), (8, 0, []), (0, 0, []), (0, 0, [])]
    assert [found[s["start"]:s["end"]] for s in got[1]["spans"]] == [item.upper()]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(table, items).orderBy("doc_id").collect()] == [3, 4, 5]
    assert decontamination.drop_contaminated(table, items.limit(0)).count() == 5


def test_a_benchmark_of_many_parts_is_found_whole(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 7)
    words = [f"w{i}" for i in range(60)]
    rows = [("long", " ".join(words)), ("short", "just this"), (None, "item without id")]
    items = spark.createDataFrame(rows, "item_id string, text string")
    texts = [" ".join(words[i:i + 13]) for i in range(48)] + [" ".join(words[:12]), "a just this b item without id", "item without id"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = table.select("doc_id", decontamination.item_passages("text", items, part_chars=100).alias("p")).orderBy("doc_id").collect()
    assert [(r["p"]["n_hit"], r["p"]["items"]) for r in found] == [(13, ["long"])] * 48 + [(0, []), (5, ["short"]), (3, [])]
    assert len(found[49]["p"]["spans"]) == 2
    large = spark.createDataFrame([("x", "other words " * 90_000), ("y", "just this " * 110_000)], "item_id string, text string")
    assert [r["doc_id"] for r in decontamination.drop_contaminated(table, items.union(large)).collect()] == [48]


def test_toxicity_on_unseen_texts(spark):
    # Made-up texts: "blarg" stands for an insult.
    rng = random.Random(2)
    made = []
    for i in range(600):
        w = [rng.choice(VOCABULARY) for _ in range(40)]
        if i % 5 == 0:
            w[rng.randrange(40)] = "Blarg,"
        made.append((i, " ".join(w), int(i % 5 == 0)))
    table = spark.createDataFrame(made, "doc_id long, text string, label int")
    model = toxicity.train(table.where("doc_id < 400"))
    scored = table.where("doc_id >= 400").withColumn("score", toxicity.toxicity("text", model))
    assert scored.where((F.col("score") >= 0.7) != (F.col("label") == 1)).count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string").select(toxicity.toxicity("text", model))
    assert all(0 <= r[0] < 0.7 for r in odd.collect())
    empty = toxicity.train(table.limit(0))
    assert table.limit(1).select(toxicity.toxicity("text", empty)).first()[0] == 0.5


def test_toxicity_learns_pairs_that_are_harmless_alone():
    # Made-up rows: terms 1 to 4 are as frequent in toxic rows as elsewhere, only their pairs tell.
    rng = np.random.default_rng(5)
    pairs = rng.random((3000, 2)) < 0.5
    rows = [np.unique([1 if a else 2, 3 if b else 4, *rng.integers(10, 100, 12)]) for a, b in pairs]
    labels = (pairs[:, 0] == pairs[:, 1]).astype(float)
    right = {}
    for kind in ("pairs", "additive"):
        model = toxicity.FactorizationMachine(buckets=128)
        if kind == "additive":
            model.vectors[:] = 0  # stay zero, as each one's slope is a sum of others
        model.fit(rows[:2000], labels[:2000])
        right[kind] = ((model.predict(rows[2000:]) >= 0.5) == (labels[2000:] == 1)).mean()
    assert right["pairs"] > 0.98 and right["additive"] < 0.6


def test_quality_on_unseen_texts(spark):
    # Made-up texts: shouting with signs is of low quality.
    made = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t in enumerate(texts(4, 300, 60)[:400])]
    table = spark.createDataFrame([m for m in made if m[1]], "doc_id long, text string, label int")
    ensemble = quality.train(table.where("doc_id < 250"))
    scored = quality.with_quality(table.where("doc_id >= 250"), ensemble)
    assert scored.where((F.col("quality_score") >= 0.7) != (F.col("label") == 1)).count() <= 2
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r["quality_score"] <= 1 for r in quality.with_quality(odd, ensemble).collect())
    assert quality.train(table.limit(0)).rules == ()


def test_base_score_is_the_unigram_model_and_the_tree_is_a_distribution(spark, docs, rows):
    scored = language_model.score_texts(docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0"))
    tokens = lambda text: [*brute.words(text), None]
    seen = Counter(w for i, t in rows if i is not None and i % 2 == 0 for w in tokens(t))
    total = sum(seen.values())
    base = lambda text: sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens(text))
    want = Counter((i, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), total, round(base(t), 6)) for i, t in rows)
    got = scored.collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == want
    assert all(r["score"] < 0 for r in got)
    tree = language_model.grow_tree(language_model.gather_counts(docs))
    unseen = 256 - (len(tree.log_chance[1]) - 1)
    chances = 10.0 ** tree.log_chance[1:]
    assert np.allclose(chances[:, 1:].sum(1) + unseen * chances[:, 0], 1, atol=1e-4)


def test_the_pipeline_stages_on_odd_and_on_no_documents(spark, docs, small_root):
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, docs.limit(0), small_root)
        assert none.count() == 0, name
        after = stage(spark, docs, small_root)
        assert after.count() > 0, name
        if name != "shards":
            assert after.columns == docs.columns, name
