"""Link documents whose sets of word n-grams are similar, exactly and at scale.

1. A document's n-grams are dealt into numbered parts by hash.  Two sets that
   are similar enough differ in fewer n-grams than there are parts, so some
   part is equal in both: the hashes of the parts are signatures by which every
   similar pair meets.
2. Sets that share signatures, directly or through others, form a family.
   Families, cut into blocks where they are large, are compared by inverted
   index lists.  A list is skipped outside the positions of sets of a fitting
   size, and the overlaps of a set are derived from those already computed for
   a very similar set, by the few n-grams in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.llm.components import connected_components
from metrum.llm.words import mix, shingles_of, text_chunks, words_of
from metrum.session import materialize
from metrum.sources.tables import read_table

BLOCK_SHINGLES = 1_000_000
# Counters for finding common n-grams; their number is fixed, whatever the data.
COUNTERS, COUNTER_BLOCKS = 1 << 22, 1024


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_chunks(texts):
        words, first, _ = words_of(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingles_of(words[a:b], n))


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set; empty sets have 0."""
    return int((mix(shingles, 1).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)) if len(shingles) else 0


def _parts(smallest: int, percent: int) -> tuple[int, int, int]:
    """Of a size class: its end, its number of parts, and how many parts may be passed over.

    Similar sets of sizes s <= l have l <= s / t and differ in at most
    s (1 - t) / t n-grams; each spoils one part at most.  Parts are passed over
    by what they hold, and the equal ones may be just those, so no more are
    passed over than are equal for certain, less one.
    """
    end = smallest * 100 // percent + 1
    differ = (end - 1) * (100 - percent) // percent
    spare = differ * 3 // 20
    return end, differ + 1 + spare, spare


def common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Which of ``COUNTERS`` hash slots hold n-grams that stand in unusually many documents.

    A slot is common if its count lies ten standard deviations above what evenly
    spread n-grams would give.  Tasks count in fixed-size arrays, which are summed
    block by block, so nothing grows with the number of distinct n-grams.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting = np.zeros(COUNTERS, np.uint32), []
        for b in batches:
            for s in shingle_sets(b["text"], n):
                waiting.append(s)
                if len(waiting) == 4096:
                    counts += np.bincount(_slots(np.concatenate(waiting)), minlength=COUNTERS).astype(np.uint32)
                    waiting = []
        if waiting:
            counts += np.bincount(_slots(np.concatenate(waiting)), minlength=COUNTERS).astype(np.uint32)
        if counts.any():
            rows = [block.tobytes() for block in counts.reshape(COUNTER_BLOCKS, -1)]
            yield pa.record_batch([pa.array(np.arange(COUNTER_BLOCKS), pa.int32()), pa.array(rows, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for block, counts in zip(b["block"].to_pylist(), b["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        if sums:
            counts = pa.array([s.tobytes() for s in sums.values()], pa.binary())
            yield pa.record_batch([pa.array(list(sums), pa.int32()), counts, pa.array([float(np.median(s)) for s in sums.values()])], ["block", "counts", "median"])

    # The counters stay with the executors; a number for each block and a bit for each counter come back.
    counted = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
    summed = materialize(counted.mapInArrow(add, "block int, counts binary, median double"))
    medians = [r["median"] for r in summed.select("median").collect()]
    usual = np.median(medians) if medians else 0
    most = usual + 10 * np.sqrt(usual + 1)

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = [np.packbits(np.frombuffer(c.as_buffer(), np.int64) > most).tobytes() for c in b["counts"]]
            yield pa.record_batch([b["block"], pa.array(bits, pa.binary())], ["block", "bits"])

    common = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), bool)
    for row in summed.select("block", "counts").mapInArrow(flag, "block int, bits binary").collect():
        common[row["block"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8))
    return common.ravel()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of the parts of a set, for its own size class and the next smaller one."""
    if not len(shingles):
        return shingles
    classes, smallest = [], 1
    while smallest <= len(shingles):
        end, parts, spare = _parts(smallest, percent)
        classes, smallest = [*classes[-1:], (smallest, parts, spare)], end
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles, 2), out=sums[1:])
    rare = np.concatenate([[0], np.cumsum(~common[_slots(shingles)])])
    out = []
    for smallest, parts, spare in classes:
        edges = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
        edges = np.concatenate([[0], edges, [len(shingles)]])
        # Parts of one n-gram or none, or of common ones only, are often equal in
        # unrelated sets.  They are passed over as far as a similar set is found without them.
        size, some_rare = np.diff(edges), np.diff(rare[edges]) > 0
        choices = ((size > 1) & some_rare, some_rare, size > 0, size >= 0)
        part = np.flatnonzero(next(c for c in choices if parts - c.sum() <= spare))
        out.append(mix(sums[edges[part + 1]] - sums[edges[part]] + part.astype(np.uint64), smallest))
    return np.concatenate(out)


def _gather(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values[starts[0]:ends[0]]``, ``values[starts[1]:ends[1]]``, ... in one array."""
    sizes = ends - starts
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def similar_sets(sets: list[np.ndarray], side: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the sets of a block, or those of two blocks with each other.

    ``side`` is 0 or 1 for sets of two blocks (which are only compared across),
    all 0 for one block.  Returns for each set the summed ``weight`` of the
    sets linked with it, and the index of the first set of its component.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, side, weight = sizes[order], side[order], weight[order]
    tokens = np.concatenate([sets[i] for i in order])
    by_token = np.argsort(tokens, kind="stable")
    index = np.repeat(np.arange(n), sizes)[by_token]  # lists of set positions, ascending in size
    names, first = np.unique(tokens[by_token], return_index=True)
    first = np.append(first, len(tokens))
    two_sided = side.any()
    links, root = np.zeros(n, np.int64), np.arange(n)
    done = np.zeros(n, bool)

    def overlaps(shingles: np.ndarray, low: int, high: int) -> np.ndarray:
        """Common n-grams with each set at positions ``low`` to ``high``; the rest of each list is skipped."""
        at = np.searchsorted(names, shingles)
        found = _gather(first[at], first[at + 1], index)
        return np.bincount(found[(found >= low) & (found < high)] - low, minlength=high - low)

    def settle(i: int, common: np.ndarray, low: int) -> None:
        union = sizes[i] + sizes[low:low + len(common)] - common
        linked = np.flatnonzero(100 * common >= percent * union) + low
        linked = linked[(linked != i) & ((side[linked] != side[i]) | (not two_sided))]
        links[i] = weight[linked].sum()
        if len(linked):
            roots = np.unique(root[np.append(linked, i)])
            root[np.isin(root, roots)] = roots[0]
        done[i] = True

    for i in range(n):
        if done[i]:
            continue
        base = sets[order[i]]
        # Wide enough for the sets derived from this one, whose sizes differ by up to the threshold.
        low = np.searchsorted(sizes, sizes[i] * (percent / 100) ** 2 - 1)
        high = np.searchsorted(sizes, sizes[i] / (percent / 100) ** 2 + 1, "right")
        common = overlaps(base, low, high)
        settle(i, common, low)
        near = np.flatnonzero(5 * common >= 3 * (sizes[i] + sizes[low:high] - common)) + low
        fits = (100 * sizes[near] >= percent * sizes[i]) & (percent * sizes[near] <= 100 * sizes[i])
        for j in near[fits & ~done[near]]:
            other = sets[order[j]]
            gained, lost = np.setdiff1d(other, base, True), np.setdiff1d(base, other, True)
            settle(j, common + overlaps(gained, low, high) - overlaps(lost, low, high), low)
    back = np.argsort(order)
    return links[back], order[root][back]


def measured_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``set`` (one number for equal sets) of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [(len(s), set_id(s)) for s in shingle_sets(b["text"], n)]
            sizes, ids = (pa.array([x[k] for x in sets], pa.int64()) for k in (0, 1))
            yield pa.record_batch([b["doc_id"], b["text_key"], sizes, ids], ["doc_id", "text_key", "n_shingles", "set"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(measure, f"doc_id {doc_type}, text_key bigint, n_shingles bigint, set bigint")


def _meetings(signatures: np.ndarray, sets: np.ndarray) -> list[pa.Array]:
    """``set``, ``signature``, ``peer`` for the signatures of a batch, so that no signature is sent on twice.

    Sets that meet within the batch are linked at once with the smallest of them,
    their ``peer``; only that one goes on to meet the sets of other batches.  So a
    signature that very many sets share has one row per batch.
    """
    order = np.lexsort((sets, signatures))
    signatures, sets = signatures[order], sets[order]
    first = np.append(True, signatures[1:] != signatures[:-1])[:len(sets)]
    heads = sets[first][np.cumsum(first) - 1]
    met = np.unique(np.stack([sets, heads], 1)[sets != heads], axis=0)
    # Links need no meeting place, so theirs are spread evenly.
    spread = mix(met.view(np.uint64)[:, 0] ^ mix(met.view(np.uint64)[:, 1]))
    return [
        pa.array(np.concatenate([sets[first], met[:, 0]])),
        pa.array(np.concatenate([signatures[first], spread]).view(np.int64)),
        pa.array(np.concatenate([sets[first], met[:, 1]]), mask=np.arange(first.sum() + len(met)) < first.sum()),
    ]


def set_families(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``set``, ``family``: sets that share signatures, directly or through others; lone sets are left out."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, n))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            owners, found = [], [np.zeros(0, np.uint64)]
            for s in shingle_sets(b["text"], n):
                found.append(signatures(s, percent, common.value))
                owners.append(np.full(len(found[-1]), set_id(s)))
            yield pa.record_batch(_meetings(np.concatenate(found), np.concatenate([np.zeros(0, int), *owners])), ["set", "signature", "peer"])

    signed = docs.select("text").mapInArrow(sign, "set bigint, signature bigint, peer bigint")
    head = F.coalesce("peer", F.min("set").over(Window.partitionBy("signature")))
    return connected_components(signed.select(F.col("set").alias("a"), head.alias("b"))).toDF("set", "family")


def linked_sets(docs: DataFrame, sets: DataFrame, n: int, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``set``, ``component``, ``n_links`` of the sets that have families.

    ``sets`` names a document of each set (``doc_id``, ``text_key``), the number
    of its ``copies`` and ``n_shingles``.  A family beyond ``block_shingles`` is
    cut into blocks, and each pair of blocks is compared in a task of its own,
    which returns one row per set, never the pairs.
    """
    families = set_families(docs, n, percent)
    members = sets.join(families, "set")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    texts = docs.select(F.col("doc_id").alias("d"), F.xxhash64("text").alias("k"), "text")
    dealt = (
        members.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
        .select("family", "set", "text", "copies", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("family", "low", "high", "set", "text", "copies", "block")
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, first = np.unique(group["set"].to_numpy(), return_index=True)  # a repeated row gives its text twice
        group = group.take(pa.array(first)).combine_chunks()
        sets = list(shingle_sets(group["text"].combine_chunks(), n))
        side = (group["block"].to_numpy() != group["low"].to_numpy()).astype(int)
        links, root = similar_sets(sets, side, group["copies"].to_numpy(), percent)
        return pa.table({"set": ids, "root": ids[root], "links": links})

    compared = materialize(dealt.groupBy("family", "low", "high").applyInArrow(compare, "set bigint, root bigint, links bigint"))
    joined = connected_components(compared.select(F.col("set").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("set").agg(F.sum("links").alias("n_links"))
    return links.join(joined.withColumnRenamed("node", "set"), "set", "left").select(
        "set", F.coalesce("component", "set").alias("component"), "n_links"
    )


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space, with A-Z lower-cased.  A text with
    fewer than ``n`` words is one shingle; one without words, or null, is linked
    with nothing.  Returns for every row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach, its own included),
    ``n_links`` (rows linked with it directly) and ``text_key``.  Repeated rows
    are copies of each other.  Null ids are passed over in ``component_id``.
    """
    measured = materialize(measured_sets(docs, n))
    filled = measured.where("n_shingles > 0")
    sets = materialize(
        filled.groupBy("set").agg(
            F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        ).select("set", "one.*", "first_id", "copies", "n_shingles")
    )
    linked = sets.join(linked_sets(docs, sets, n, percent, block_shingles), "set", "left").select(
        "set", "first_id", F.coalesce("component", "set").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked = materialize(linked)
    component = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = linked.join(component, "component").select("set", "component_id", "n_links")
    empty = measured.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"), "text_key"
    )
    return filled.join(by_set, "set").select("doc_id", "n_shingles", "component_id", "n_links", "text_key").unionByName(empty)


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, with all its columns: the one with the smallest id.

    Documents without words stay.  Of repeated rows, one stays.
    """
    docs = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    groups = similar_documents(docs.where(worded).select("doc_id", "text"), n, percent)
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("k"))
    kept = kept.select(F.col("k.doc_id").alias("d"), F.col("k.text_key").alias("k"))
    one = docs.where(worded).join(kept, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left_semi")
    return one.dropDuplicates(["doc_id", "text_key"]).select("doc.*").unionByName(docs.where(~worded).select("doc.*"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), 4, 85).drop("text_key")
