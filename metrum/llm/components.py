"""Connected components of very large graphs given as edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrum.session import materialize

EDGES_PER_FILE = 200_000


def _join_nodes(rows: DataFrame, nodes: DataFrame, edges: int) -> DataFrame:
    """Join ``rows`` with what ``nodes`` says of their node ``a``; ``n`` is a node's number of rows.

    A node may hold a large share of all rows, too many for one task.  Nodes with
    over a thousandth of the ``edges`` number 2,000 at most, as each edge has two
    ends, so they are broadcast and their rows stay where they are.
    """
    busy = F.col("n") * 1000 > edges
    # An outer join, as an anti join would be moved below the stored step and compute it once more.
    marked = rows.join(F.broadcast(nodes.where(busy).withColumnRenamed("m", "hub_m").drop("n")), "a", "left")
    rest = marked.where("hub_m is null").select("a", "b").join(nodes.where(~busy), "a").select("a", "b", "m")
    return marked.where("hub_m is not null").select("a", "b", F.col("hub_m").alias("m")).unionByName(rest)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node it reaches.

    Each pass links all neighbours of a node to the smallest of them, first
    those above the node and then those below, until every edge points
    straight at its component's smallest node.  Neighbours are never gathered
    in one place: a pass takes minima (combined before the shuffle) and joins
    them back.  Every pass is stored in the shared checkpoint folder.

    Returns ``node``, ``component``.  Nodes without an edge to another node do
    not appear; an empty table gives an empty table.
    """
    edges = materialize(
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(now) == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = tuple(now)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).withColumn("m", F.least("a", "m"))
        large = _join_nodes(both.where("b > a"), least, now[0]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        small = _join_nodes(large, least, now[0]).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A pass never adds edges, so a small graph needs few files.
        following = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        edges = materialize(following.coalesce(now[0] // EDGES_PER_FILE + 1))
