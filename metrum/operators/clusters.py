"""Families of similar foot profiles: k-means over all stored rows.

Starting points matter more than anything else in k-means.  All rows are first
condensed into a few hundred weighted centres, on which very many starts cost nothing;
the best of them is then refined on the rows themselves, a pass at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrum.functions.stress import DENSITY_COLUMNS
from metrum.operators.mds import landmark_profiles
from metrum.operators.profile import complete_rows
from metrum.session import materialize

STARTS = 100
MAX_PASSES = 100


def best_start(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS, seed: int = 1) -> np.ndarray:
    """The ``k`` centres of lowest weighted squared distance among many starts; all points if there are no more than ``k``."""
    if len(points) <= k:
        return points
    rng, best = np.random.default_rng(seed), (np.inf, points[:k])
    far = lambda centres: ((points[:, None] - centres) ** 2).sum(2)
    for _ in range(starts):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:  # far points are likelier to become centres
            chance = weights * far(centres).min(1)
            if not chance.sum():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
        for _ in range(MAX_PASSES):
            home = far(centres).argmin(1)
            size = np.bincount(home, weights, len(centres))
            sums = np.stack([np.bincount(home, weights * x, len(centres)) for x in points.T], 1)
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        cost = (weights * far(centres).min(1)).sum()
        if size.all() and cost < best[0]:
            best = (cost, centres)
    return best[1]


def nearest_centre(centres: np.ndarray) -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centre, the first of equally near ones."""
    far = [sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(DENSITY_COLUMNS, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*(F.struct(d.alias("distance"), F.lit(i).alias("cluster")) for i, d in enumerate(far))))


def profile_clusters(gold: DataFrame, k: int = 3) -> DataFrame:
    """``title, dens_*, cluster`` of every distinct complete row, in ``k`` clusters of small total squared distance.

    Clusters are numbered by their mean density of iambs.  Equal profiles share a
    cluster; with fewer different profiles than ``k`` each is a cluster of its own.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = materialize(complete_rows(gold).select("title", *DENSITY_COLUMNS).distinct())
    centres = best_start(*landmark_profiles(rows), k)
    if not len(centres):
        return rows.withColumn("cluster", F.lit(0))
    total = np.inf
    for _ in range(MAX_PASSES):
        near = rows.select(*DENSITY_COLUMNS, nearest_centre(centres).alias("near"))
        found = near.groupBy("near.cluster").agg(
            *(F.avg(c).alias(c) for c in DENSITY_COLUMNS), F.sum("near.distance").alias("far"),
            F.max(F.struct("near.distance", *DENSITY_COLUMNS)).alias("farthest"),
        ).collect()
        means = {r["cluster"]: [r[c] for c in DENSITY_COLUMNS] for r in found}
        # A cluster that lost all its rows starts again at the row farthest from its centre.
        farthest = max((r["farthest"] for r in found), key=lambda x: x["distance"])
        last, total = total, sum(r["far"] for r in found)
        if len(means) == len(centres) and total >= last * (1 - 1e-9):
            break
        centres = np.array([means.get(i, list(farthest)[1:]) for i in range(len(centres))])
    order = sorted(means, key=lambda i: (means[i][DENSITY_COLUMNS.index("dens_01")], means[i]))
    number = F.element_at(F.array(*(F.lit(order.index(i)) for i in range(len(centres)))), F.col("near.cluster") + 1)
    return rows.withColumn("near", nearest_centre(centres)).select("title", *DENSITY_COLUMNS, number.alias("cluster"))
