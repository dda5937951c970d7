"""Clusters of vectors against plain integer k-means, with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from metrum.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance double"


def k_means(rows, clusters, rounds=5, seed=2):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in kept]
    drawn = sorted(range(len(kept)), key=lambda j: (hashlib.sha256(f"{seed}:{kept[j][0]}".encode()).hexdigest(), kept[j][1]))
    centroids = [vectors[j][1] for j in drawn[:clusters]]
    for step in range(rounds + 1):
        near = []
        for _, v in vectors:
            near.append(min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)))
        if step < rounds:
            for n in range(len(centroids)):
                own = [v for (_, v), (_, m) in zip(vectors, near) if m == n]
                if own:
                    centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    inertia = Counter()
    for d, n in near:
        inertia[n] += d
    name = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return Counter((i, n, d, inertia[n], inertia.total(), name(n)) for (i, _), (d, n) in zip(vectors, near))


@pytest.mark.parametrize("clusters, block", [(7, 8_192), (40, 10)])
def test_equals_plain_k_means(spark, monkeypatch, clusters, block):
    monkeypatch.setattr(clustering, "BLOCK_VECTORS", block)
    rng = random.Random(8)
    number = lambda: rng.choice([-1.5, -0.25, 0.0, 0.125, 0.5, 1.0]) + rng.randint(0, 3) / 256
    rows = [(i, [number() for _ in range(64)]) for i in range(90)]
    rows += [(100 + i, rows[i % 3][1]) for i in range(30)] + [rows[4], rows[4]]
    rows += [(200, None), (201, []), (202, [1.0] * 63), (203, [1.0] * 63 + [None]), (204, [float("nan")] * 64), (205, [float("inf")] * 64),
             (206, [0.0] * 64), (207, [3e5] * 64), (208, [-3e5] * 64)]
    vectors = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(5)
    got = clustering.cluster_vectors(vectors, clusters)
    assert Counter(tuple(r) for r in got.collect()) == k_means(rows, clusters)


def test_few_vectors_none_and_too_large_ones(spark):
    one = [(1, [0.5] * 64, None, None)]
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r["distance"] for r in clustering.cluster_vectors(spark.createDataFrame(one * 2, SCHEMA)).collect()] == [0, 0]
    with pytest.raises(Exception, match="would not fit"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, None, None)], SCHEMA))
