"""K-means over dictionary-encoded vectors, in exact integer arithmetic.

Each component becomes the integer ``floor(256 * x)``.  A block of vectors is then
cut into narrow groups of dimensions, and each group keeps its distinct subvectors
once, with a code for every vector; nothing is lost.  A round measures each distinct
subvector against each centroid once and adds up the distances by code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.session import scratch_path
from metrum.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
GROUP = 2  # dimensions coded together
BLOCK_VECTORS = 8_192
LARGEST = 1 << 27  # of a scaled component; the squared distance of 64 of them still fits a long


def scaled(column: pa.Array) -> np.ndarray:
    """``floor(256 * x)`` of every component, one row for each vector."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    if len(x) and np.abs(x).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // 256}, so distances would not fit a long")
    return x.astype(np.int64).reshape(len(column), -1)


def encode(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each group of dimensions its distinct subvectors, and the code of each vector's own."""
    groups = []
    for at in range(0, vectors.shape[1], GROUP):
        subvectors, codes = np.unique(vectors[:, at:at + GROUP], axis=0, return_inverse=True)
        groups.append((subvectors, codes.ravel()))
    return groups


def nearest(groups: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and the squared distance."""
    total = 0
    for g, (subvectors, codes) in enumerate(groups):
        apart = subvectors[:, None] - centroids[:, g * GROUP:(g + 1) * GROUP]
        total = total + (apart * apart).sum(2)[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(groups: list[tuple[np.ndarray, np.ndarray]], cluster: np.ndarray, clusters: int) -> np.ndarray:
    """The sum of each cluster's vectors: each subvector times the vectors that hold it."""
    sums = []
    for subvectors, codes in groups:
        times = np.bincount(cluster * len(subvectors) + codes, minlength=clusters * len(subvectors))
        sums.append(times.reshape(clusters, -1) @ subvectors)
    return np.concatenate(sums, 1)


def complete_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``embedding`` (double) of the vectors with exactly ``dimensions`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def encoded(vectors: DataFrame) -> DataFrame:
    """Blocks of dictionary-encoded vectors, stored in the shared checkpoint folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), BLOCK_VECTORS):
                part = b.slice(at, BLOCK_VECTORS)
                groups = [{"subvectors": s.ravel(), "codes": c} for s, c in encode(scaled(part["embedding"]))]
                yield pa.RecordBatch.from_pylist([{"vec_ids": part["vec_id"].to_numpy(zero_copy_only=False).tolist(), "groups": groups}], schema)

    group = pa.struct([("subvectors", pa.list_(pa.int32())), ("codes", pa.list_(pa.int32()))])
    schema = pa.schema([("vec_ids", pa.list_(pa.int64())), ("groups", pa.list_(group))])
    path = scratch_path(vectors.sparkSession, "encoded-vectors")
    vectors.mapInArrow(run, "vec_ids array<bigint>, groups array<struct<subvectors: array<int>, codes: array<int>>>").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    for b in batches:
        for ids, groups in zip(b["vec_ids"], b["groups"]):
            number = lambda column: column.values.to_numpy().astype(np.int64)
            yield ids.values, [(number(g["subvectors"]).reshape(-1, GROUP), number(g["codes"])) for g in groups]


def summed(blocks: DataFrame, centroids: np.ndarray) -> list:
    """For each cluster with vectors: ``cluster``, ``n``, ``distance`` and the ``sums`` of its vectors' components.

    Every task adds up its own vectors; what comes back to Spark's driver is one row for each cluster.
    """
    clusters = len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, groups in _blocks(batches):
            cluster, distance = nearest(groups, centroids)
            sums, n = cluster_sums(groups, cluster, clusters), np.bincount(cluster, minlength=clusters)
            far = np.zeros(clusters, np.int64)
            np.add.at(far, cluster, distance)
            used = np.flatnonzero(n)
            values = np.column_stack([n, far, sums])[used]
            yield pa.record_batch([pa.array(used), pa.array(list(values), pa.list_(pa.int64()))], ["cluster", "figures"])

    figures = blocks.mapInArrow(run, "cluster bigint, figures array<bigint>").select("cluster", F.posexplode("figures"))
    totals = figures.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    by_cluster = totals.groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "total"))), lambda x: x["total"]).alias("f"))
    return [(r["cluster"], int(r["f"][0]), int(r["f"][1]), [int(x) for x in r["f"][2:]]) for r in by_cluster.collect()]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256`` of every complete vector.

    Vectors that are null, of another length, or hold null or non-finite components
    are left out.  The first centroids are the vectors whose ids hash lowest with
    ``seed``; each round moves a centroid to the mean of its vectors, rounded down,
    and a cluster without vectors stays where it is.  With fewer vectors than
    ``clusters`` there are fewer clusters, and none without vectors.  Rows with equal
    vectors share a cluster.  Distances are squared and exact; components beyond half
    a million are an error, as their distances would not fit a long.
    """
    spark = vectors.sparkSession
    vectors = complete_vectors(vectors)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).toArrow()
    if not len(first):
        return spark.createDataFrame([], RESULT)
    blocks, centroids = encoded(vectors), scaled(first["embedding"].combine_chunks())
    for _ in range(rounds):
        centroids = centroids.copy()
        for cluster, n, _, sums in summed(blocks, centroids):
            centroids[cluster] = [x // n for x in sums]
    inertia = {cluster: distance for cluster, _, distance, _ in summed(blocks, centroids)}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, groups in _blocks(batches):
            cluster, distance = nearest(groups, centroids)
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    assigned = blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    return assigned.join(F.broadcast(about), "cluster").select(*(f.split()[0] for f in RESULT.split(", ")))


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of all ``embeddings``."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
