"""Genres predicted from rhythm and clusters of profiles, on small and degenerate inputs."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from metrum.functions.stress import DENSITY_COLUMNS
from metrum.operators.clusters import profile_clusters
from metrum.operators.genre import predict_genre
from metrum.plans import catalog, profiles
from metrum.sources.tables import read_table

DENSITIES = ", ".join(f"{c} double" for c in DENSITY_COLUMNS)


def predicted(spark, rows):
    """rows: (filename, genre, first density)."""
    files = spark.createDataFrame([(name, genre, x, 0.1, 0.1, 0.2, 0.2) for name, genre, x in rows], f"filename string, genre string, {DENSITIES}")
    return [r["predicted"] for r in predict_genre(files).collect()]


def test_genres_follow_the_profile(spark):
    rng = random.Random(1)
    rows = [(f"f{i}", ("verse", "prose")[i % 2], 0.1 + 0.2 * (i % 2) + rng.random() / 20) for i in range(60)]
    assert predicted(spark, rows) == [g for _, g, _ in rows]
    assert predicted(spark, rows + [("new", None, 0.12), ("new2", None, 0.33)])[-2:] == ["verse", "prose"]


def test_no_file_is_judged_by_its_own_name(spark):
    # Each name has a genre and a profile of its own, so only its own files could tell it.
    rows = [(f"f{i}", f"g{i}", i / 10) for i in range(6)] * 3
    assert all(p is not None and p != genre for p, (_, genre, _) in zip(predicted(spark, rows), rows))


def test_few_names_with_a_genre(spark):
    assert predicted(spark, [("a", None, 0.1), ("b", None, 0.1)]) == [None, None]
    assert predicted(spark, [("a", "verse", 0.1), ("a", "verse", 0.2), ("b", None, 0.1)]) == [None, None, "verse"]
    assert predicted(spark, [("a", "verse", 0.1), ("b", "prose", 0.1), ("c", None, 0.1)])[:2] == ["prose", "verse"]


def test_genre_is_told_better_than_by_the_most_common_one(spark, small_root):
    rows = [r for r in catalog.predict_genre(spark, os.path.join(os.path.dirname(small_root), "sf0.01")).collect() if r["genre"]]
    most = max(sum(r["genre"] == g for r in rows) for g in {r["genre"] for r in rows})
    assert sum(r["genre"] == r["predicted"] for r in rows) > most + len(rows) / 5


def clustered(spark, rows, k):
    return profile_clusters(spark.createDataFrame([(t, *x) for t, x in rows], f"title string, {DENSITIES}"), k).collect()


def cost(points, labels):
    return sum(((points[labels == c] - points[labels == c].mean(0)) ** 2).sum() for c in set(labels))


def test_clusters_reach_the_least_total(spark):
    rng = np.random.default_rng(7)
    for k in (1, 2, 3):
        points = rng.random((9, 5)) / 5
        got = clustered(spark, [(f"t{i}", x.tolist()) for i, x in enumerate(points)], k)
        best = min(cost(points, np.array(labels)) for labels in itertools.product(range(k), repeat=9))
        x, labels = np.array([r[1:6] for r in got]), np.array([r["cluster"] for r in got])
        assert cost(x, labels) <= 1.05 * best and set(labels) == set(range(k))
        means = [x[labels == c][:, DENSITY_COLUMNS.index("dens_01")].mean() for c in range(k)]
        assert means == sorted(means)


def test_clusters_of_few_equal_or_incomplete_rows(spark):
    one, two, nan = [0.1] * 5, [0.2] * 5, [float("nan")] * 5
    got = clustered(spark, [("a", one), ("a", one), ("b", one), ("c", two), ("d", nan), ("e", [None] * 5)], 3)
    assert sorted((r["title"], r["cluster"]) for r in got) == [("a", 0), ("b", 0), ("c", 1)]
    assert clustered(spark, [("d", nan)], 3) == []
    with pytest.raises(ValueError):
        clustered(spark, [("a", one)], 0)


def test_stored_profiles_fall_into_clusters(spark, small_root):
    got = profiles.profile_clusters(spark, small_root).collect()
    x, labels = np.array([r[1:6] for r in got]), np.array([r["cluster"] for r in got])
    means = np.array([x[labels == c].mean(0) for c in range(3)])
    away = ((x[:, None] - means) ** 2).sum(2)
    assert (away.argmin(1) != labels).mean() <= 0.01
    stored = read_table(spark, small_root, "gold_profiles").dropna().distinct().count()
    assert len(got) <= stored and len(set(labels)) == 3
