"""Spread a collection over shards of near equal bytes through fixed virtual slots.

A record's virtual slot depends on its content alone.  Shards own slots; which
shard owns which slot is written in a small, versioned map.  To rebalance, or
to add shards, the map is edited and only the records of moved slots move.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrum.session import scratch_path
from metrum.sources.tables import read_table

SLOTS = 8192
TOLERANCE = 0.002


def edit_slot_map(slot_bytes: Mapping[int, int], shards: int, owners: Mapping[int, int] | None = None,
                  tolerance: float = TOLERANCE) -> dict[int, int]:
    """Assign every slot to a shard, keeping the present owners where the balance allows.

    Slots without an owner (all, at first) go to the lightest shard, largest
    slot first.  Then slots move from the heaviest to the lightest shard while
    that narrows a gap of more than ``tolerance`` of a shard's fair share.
    The work is bounded by the number of slots, not by the data.
    """
    owner = {s: o for s, o in (owners or {}).items() if s in slot_bytes and o < shards}
    load = [0] * shards
    for slot, shard in owner.items():
        load[shard] += slot_bytes[slot]
    lightest = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(slot_bytes.keys() - owner.keys(), key=lambda s: (-slot_bytes[s], s)):
        n, shard = heapq.heappop(lightest)
        owner[slot], load[shard] = shard, n + slot_bytes[slot]
        heapq.heappush(lightest, (load[shard], shard))
    slots_of: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in owner.items():
        slots_of[shard].add(slot)
    for _ in range(len(owner)):
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        fitting = [s for s in slots_of[high] if 0 < slot_bytes[s] < gap]
        if gap <= tolerance * sum(load) / shards or not fitting:
            break
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        slots_of[high].remove(slot)
        slots_of[low].add(slot)
        owner[slot] = low
        load[high], load[low] = load[high] - slot_bytes[slot], load[low] + slot_bytes[slot]
    return owner


def write_slot_map(spark: SparkSession, path: str, version: int, owners: Mapping[int, int]) -> None:
    """Add a version of the slot map to the store at ``path``; an existing version is never replaced."""
    rows = spark.createDataFrame(sorted(owners.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{path.rstrip('/')}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """The owners that ``version`` of the slot map at ``path`` names."""
    return {r["virtual_slot"]: r["shard"] for r in spark.read.parquet(f"{path.rstrip('/')}/version={version}").collect()}


def with_record_columns(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Pack each record into ``doc`` beside its ``size``, ``text_crc32`` and ``virtual_slot``."""
    return docs.select(
        F.struct("*").alias("doc"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def shard_documents(docs: DataFrame, shards: int, map_path: str, version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Give every record a shard and a gapless position in it.

    Measures the bytes of each virtual slot, edits the previous version of the
    map at ``map_path`` (if ``version`` is above 1) and stores the new one.

    Adds ``size`` (UTF-8 bytes and 8 for the id), ``text_crc32``, ``law``,
    ``shard``, ``slot`` (the position), ``grown_shard`` (null: shards of equal
    bytes do not follow from the id alone) and ``virtual_slot``; a column of
    ``docs`` with one of these names is replaced.  A null text has no bytes
    and the checksum of none.  Rows equal in id and text share a virtual slot.
    No rows give no rows.
    """
    spark = docs.sparkSession
    measured = (
        with_record_columns(docs.select("doc_id", "text"), slots)
        .groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    )
    before = read_slot_map(spark, map_path, version - 1) if version > 1 else None
    owners = edit_slot_map({r["virtual_slot"]: r["bytes"] for r in measured}, shards, before)
    write_slot_map(spark, map_path, version, owners)
    rows, filled = {r["virtual_slot"]: r["rows"] for r in measured}, [0] * shards
    places = []
    for slot, shard in sorted(owners.items()):
        places.append((slot, shard, filled[shard]))
        filled[shard] += rows[slot]
    places = F.broadcast(spark.createDataFrame(places, "virtual_slot int, shard int, first long"))
    order = Window.partitionBy("virtual_slot").orderBy("doc.doc_id", "text_crc32", "size")
    placed = (
        with_record_columns(docs, slots).withColumn("n", F.row_number().over(order) - 1).join(places, "virtual_slot")
    )
    added = {
        "size": F.col("size"), "text_crc32": F.col("text_crc32"), "law": F.lit("bytes"), "shard": F.col("shard"),
        "slot": F.col("first") + F.col("n"), "grown_shard": F.lit(None).cast("int"), "virtual_slot": F.col("virtual_slot"),
    }
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.select(*kept, *(c.alias(name) for name, c in added.items()))


def sharded_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and position of every document, without the texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return shard_documents(docs, shards, scratch_path(spark, "slot-map")).drop("text")
