"""Shards of near-equal size through fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards. A small
versioned map says which shard holds each slot. Balancing and growing edit the map
only: records of slots that keep their shard never move.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.tables import Workspace, read_table

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """A version of the slot-to-shard map; ``shard_of[slot]`` is the slot's shard."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    def write(self, spark: SparkSession, folder: str) -> None:
        """Store this version beside the older ones."""
        rows = [(self.shards, slot, shard) for slot, shard in enumerate(self.shard_of)]
        table = spark.createDataFrame(rows, "shards int, virtual_slot int, shard int")
        table.coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @staticmethod
    def read(spark: SparkSession, folder: str) -> SlotMap:
        """The newest stored version."""
        table = spark.read.parquet(folder)
        newest = table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == newest).orderBy("virtual_slot").collect()
        return SlotMap(newest, rows[0]["shards"], tuple(r["shard"] for r in rows))


def balanced_map(slot_bytes: list[int], shards: int) -> SlotMap:
    """A first map: the largest slot left goes to the shard with the fewest bytes."""
    loads, shard_of = [(0, 0, s) for s in range(shards)], [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        size, held, shard = heapq.heappop(loads)
        shard_of[slot] = shard
        heapq.heappush(loads, (size + slot_bytes[slot], held + 1, shard))
    return SlotMap(1, shards, tuple(shard_of))


def rebalanced_map(old: SlotMap, slot_bytes: list[int], shards: int) -> SlotMap:
    """The next version for new sizes or more shards; moves slots only from shards above the mean."""
    if shards < old.shards:
        raise ValueError("a map can't lose shards")
    shard_of, loads = list(old.shard_of), [0] * shards
    for slot, shard in enumerate(shard_of):
        loads[shard] += slot_bytes[slot]
    mean = sum(loads) / shards
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        source, size = shard_of[slot], slot_bytes[slot]
        target = min(range(shards), key=lambda s: (loads[s], s))
        if size and loads[source] - size >= mean > loads[target]:
            shard_of[slot] = target
            loads[source] -= size
            loads[target] += size
    return SlotMap(old.version + 1, shards, tuple(shard_of))


def slotted(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Size, checksum and virtual slot of each document: the slot depends on the record alone."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot; the driver gets one number per slot, whatever the input."""
    sizes = dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())
    return [sizes.get(slot, 0) for slot in range(slots)]


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``shard`` and its place in it, ``slot``: 0, 1, 2, ... without gaps.

    Places follow the virtual slots, then ``doc_id``. They are counted within virtual
    slots and moved by the rows of the slots before, so no task sorts a whole shard.
    """
    spark = records.sparkSession
    rows = [(slot, shard) for slot, shard in enumerate(slot_map.shard_of)]
    shards = spark.createDataFrame(rows, "virtual_slot int, shard int")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    starts = shards.join(counts, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    numbered = records.withColumn("place", F.row_number().over(place))
    return numbered.join(F.broadcast(starts), "virtual_slot").select(  # a row for each slot of the map
        *records.columns, "shard", (F.col("before") + F.col("place") - 1).alias("slot")
    )


def shard_documents(documents: DataFrame, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Place all documents in ``shards`` shards of near-equal bytes.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus one; a null text counts as empty),
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``. Repeated rows share a
    virtual slot and get places of their own. The map is stored as version 1 in the
    shared folder, from where later runs can read and rebalance it.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "sharding")
    records = work.stage(slotted(documents, slots), "records")
    folder = f"{work.folder}/slot-map"
    balanced_map(slot_bytes(records, slots), shards).write(spark, folder)
    return assign_shards(records, SlotMap.read(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
