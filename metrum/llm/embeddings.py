"""Find near duplicates among embeddings, exactly, inside k-means cells.

Spherical k-means deals the vectors into cells.  Beside its home cell, a vector
visits each cell that may hold a similar vector: two vectors on different sides
of the border between two centres are at least as far apart as each is from the
border.  Inside a cell, blocks of vectors are compared by matrix products; visitors
meet only the vectors at home there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrum.llm.components import connected_components
from metrum.session import materialize, sized_for_broadcast
from metrum.sources.tables import read_table

# Vectors the centres are fitted on at most (those with the smallest hash); every vector is assigned to a cell.
FIT_VECTORS = 10_000
# Vectors of the largest label for each cell: vectors without structure visit half of all cells, so cells are few and large.
CELL_VECTORS = 8_000
MAX_CELLS = 1_000
BLOCK_VECTORS = 16_000


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as double-precision vectors of length 1; all must be equally long."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Unit centres that maximise the cosine with their vectors."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home cell of each vector, and (vector, cell) for the lower-numbered cells that may hold a similar vector."""
    near = vectors @ centres.T
    home = near.argmax(1)
    borders = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    visits = near[np.arange(len(near)), home][:, None] - near <= reach * borders[home] + 1e-12
    visits &= np.arange(len(centres)) < home[:, None]
    return home, *np.nonzero(visits)


def similar_vectors(vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, home: np.ndarray, weight: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Summed weight of the vectors linked with each, and the first vector of its component.

    Compares the vectors numbered in ``rows``, all at home, with those in ``columns``.
    Two vectors at home meet once from each side, so a link counts for the row only; a
    visitor is never a row, so its links count for both.
    """
    links, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    others = vectors[columns].T
    for at in range(0, len(rows), 256):
        i, j = np.nonzero(vectors[rows[at : at + 256]] @ others >= cosine)
        a, b = rows[at + i], columns[j]
        a, b = a[a != b], b[a != b]
        guest = ~home[b]
        np.add.at(links, a, weight[b])
        np.add.at(links, b[guest], weight[a[guest]])
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        for one, linked in zip(a[starts], np.split(b, starts[1:])):
            roots = np.unique(root[np.append(linked, one)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return links, root


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Group vectors of equal ``label`` whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  A vector that is
    null, empty, zero or holds a null, NaN or infinite component, or whose label
    is null, is linked with nothing; vectors of different lengths neither.
    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links reach; null ids are passed over) and
    ``kept`` (the row that stands for its group).
    """
    usable = F.expr(
        "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    rows = vectors.select("vec_id", "embedding", "label", F.when(usable, F.xxhash64("label", "embedding")).alias("key"))
    classes = materialize(
        rows.where("key is not null").groupBy("key").agg(
            F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
    )
    shape = classes.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = shape["n"] if shape else 1
    labels = sized_for_broadcast(materialize(classes.groupBy("label").agg(F.count("*").alias("in_label"))))
    largest = labels.agg(F.max("in_label")).first()[0] or 0
    sample = classes.where(F.size("embedding") == length).orderBy("key").limit(FIT_VECTORS).select("embedding").toArrow()
    fitted = unit_vectors(sample["embedding"]) if len(sample) else np.ones((1, length))
    cells = min(MAX_CELLS, max(1, largest // cell_vectors), len(fitted))
    centres = vectors.sparkSession.sparkContext.broadcast(spherical_kmeans(fitted, cells))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = np.diff(b["embedding"].offsets.to_numpy())
            # Vectors of another length have a cell for each length, and a label that fills no cell is not divided.
            split = (sizes == length) & (b["in_label"].to_numpy() > cell_vectors)
            whole, fits = np.flatnonzero(~split), np.flatnonzero(split)
            units = unit_vectors(b["embedding"].take(pa.array(fits))) if len(fits) else np.zeros((0, length))
            home, guest, cell = cells_to_visit(units, centres.value, cosine)
            out = b.drop_columns("in_label").take(pa.array(np.concatenate([fits, whole, fits[guest]])))
            where = np.concatenate([home, np.where(sizes[whole] == length, 0, -sizes[whole].astype(np.int64)), cell])
            at_home = np.arange(len(where)) < len(b)
            yield pa.record_batch([*out.columns, pa.array(where), pa.array(at_home)], [*out.schema.names, "cell", "home"])

    kind = dict(vectors.dtypes)
    dealt = classes.join(labels, "label").select("key", "label", "embedding", "copies", "in_label").mapInArrow(
        deal, f"key bigint, label {kind['label']}, embedding {kind['embedding']}, copies bigint, cell bigint, home boolean"
    )
    in_blocks = lambda n: F.ceil(n / block_vectors).cast("int")
    blocks = dealt.groupBy("label", "cell").agg(in_blocks(F.count_if("home")).alias("rows"), in_blocks(F.count("*")).alias("columns"))
    # Each block of vectors at home is a row that meets every column, a block of all vectors in the cell.
    block = lambda n: F.pmod(F.xxhash64("key"), n).cast("int")
    pairs = (
        dealt.join(materialize(blocks.where("rows > 0")), ["label", "cell"])
        .withColumns({"own_row": F.when(F.col("home"), block("rows")).otherwise(-1), "own_column": block("columns")})
        .withColumn("place", F.explode(F.expr("""array_union(
            if(home, transform(sequence(0, columns - 1), x -> struct(own_row as row, x as column)), array()),
            transform(sequence(0, rows - 1), x -> struct(x as row, own_column as column)))""")))
    )

    def compare(group: pa.Table) -> pa.Table:
        sides = [np.flatnonzero(group[f"own_{side}"].to_numpy() == group[side][0].as_py()) for side in ("row", "column")]
        links, root = similar_vectors(unit_vectors(group["embedding"]), *sides, group["home"].to_numpy(), group["copies"].to_numpy(), cosine)
        ids, linked = group["key"].to_numpy(), links > 0
        return pa.table({"key": ids[linked], "root": ids[root][linked], "links": links[linked]})

    compared = materialize(
        pairs.select("label", "cell", "place.*", "key", "embedding", "copies", "own_row", "own_column", "home")
        .groupBy("label", "cell", "row", "column").applyInArrow(compare, "key bigint, root bigint, links bigint")
    )
    joined = connected_components(compared.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    known = materialize(
        classes.select("key", "first_id", "copies").join(links, "key", "left").join(joined, "key", "left")
        .select("key", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    )
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = known.join(first, "component").select("key", "n_links", "component_id")
    return (
        rows.select("vec_id", "key").join(found, "key", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).cast("long").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among the stored embeddings, and the one that each group keeps."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
