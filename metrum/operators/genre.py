"""Tell the genre of a text from its foot profile alone.

Each genre is a cloud of profiles, described by its mean and covariance.  These come from
sums, so one pass over the files gives the sums of every fold, and a fold's model is
what the sums of all others say: no file is judged by a model that saw its name.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrum.functions.stress import DENSITY_COLUMNS

FOLDS = 5
RIDGE = 1e-5  # added to each variance, so that few or equal profiles still make a model
_UNIT = 10**6  # densities are summed as whole millionths, so sums do not depend on the order of rows
_PAIRS = list(combinations_with_replacement(range(len(DENSITY_COLUMNS)), 2))


def _sums(files: DataFrame, fold: Column) -> dict[int, dict[str, np.ndarray]]:
    """By fold and genre: the number of files, the sums of their densities and of products of two."""
    wide = lambda c: c.cast("decimal(38,0)")
    whole = [F.round(F.col(c) * _UNIT).cast("long") for c in DENSITY_COLUMNS]
    figures = [F.count("*").alias("n"), *(F.sum(wide(x)).alias(f"s{i}") for i, x in enumerate(whole)),
               *(F.sum(wide(whole[i] * whole[j])).alias(f"p{i}{j}") for i, j in _PAIRS)]
    found: dict[int, dict[str, np.ndarray]] = {}
    for r in files.groupBy(fold.alias("fold"), "genre").agg(*figures).collect():  # a row for each fold and genre
        found.setdefault(r["fold"], {})[r["genre"]] = np.array([int(x) for x in r[2:]], dtype=object)
    return found


def _score(sums: np.ndarray, total: int) -> Column:
    """Log-likelihood of a profile in a genre's cloud, with the genre's share of all files."""
    n, width = int(sums[0]), len(DENSITY_COLUMNS)
    mean = np.array([float(x) / n / _UNIT for x in sums[1:width + 1]])
    spread = np.eye(width) * RIDGE
    for (i, j), product in zip(_PAIRS, sums[width + 1:]):
        # Exact until the last step, as products and squares of means nearly cancel.
        spread[i, j] = spread[j, i] = spread[i, j] + float(product * n - sums[1 + i] * sums[1 + j]) / n**2 / _UNIT**2
    inverse = np.linalg.inv(spread)
    away = [F.col(c) - F.lit(float(m)) for c, m in zip(DENSITY_COLUMNS, mean)]
    terms = [away[i] * away[j] * float(inverse[i, j] * (1 if i == j else 2)) for i, j in _PAIRS]
    return F.lit(float(np.log(n / total) - np.linalg.slogdet(spread)[1] / 2)) - sum(terms[1:], terms[0]) / 2


def predict_genre(files: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``predicted`` to ``files`` (``filename``, ``genre``, ``dens_*``, none of these null but ``genre``).

    A file's genre is predicted from files of other names; it is null only if no
    other name has a genre.
    """
    labelled = files.where("genre is not null")
    names = labelled.select("filename", "genre").distinct().limit(2).collect()
    if len({r["filename"] for r in names}) < 2:
        alone = names[0] if names else (None, None)
        return files.withColumn("predicted", F.when(F.col("filename") != F.lit(alone[0]), F.lit(alone[1])))
    seed, sums = 0, {}
    while len(sums) < 2:  # with very few names all may fall into one fold
        fold = F.pmod(F.xxhash64("filename", F.lit(seed)), F.lit(folds)).cast("int")
        seed, sums = seed + 1, _sums(labelled, fold)
    best = F.lit(None).cast("string")
    for left_out in range(folds):
        others: dict[str, np.ndarray] = {}
        for at, by_genre in sums.items():
            for genre, figures in by_genre.items() if at != left_out else ():
                others[genre] = others.get(genre, 0) + figures
        total = sum(int(f[0]) for f in others.values())
        scores = [F.struct(_score(f, total).alias("score"), F.lit(genre).alias("genre")) for genre, f in sorted(others.items())]
        best = F.when(fold == left_out, F.array_max(F.array(*scores))["genre"]).otherwise(best)
    return files.withColumn("predicted", best)
