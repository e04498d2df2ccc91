"""Even shards through a fixed number of virtual slots.

A record's hash decides its slot for good; a small stored map says which shard each slot is on.
Rebalancing edits that map, so only the records of the slots that move have to move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
# Bytes that a record takes besides its text: its id.
ID_BYTES = 8


def slot_records(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every record.

    The slot follows from id and text, so records that share a null or repeated id spread as well.
    A null text has no bytes.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(data) + F.lit(ID_BYTES)).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and records of every slot that has any."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))


def assign_slots(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS,
                 current: dict[int, int] | None = None) -> dict[int, int]:
    """The shard of every slot, with the shards' bytes as equal as moving whole slots makes them.

    Without a current map, the largest slots go first, each to the shard with the fewest bytes. A
    current map is edited: slots of shards that no longer exist are dealt out like that, then the
    fullest shard gives the emptiest the slot that evens them out best, until no move helps.
    """
    current = {slot: shard for slot, shard in (current or {}).items() if shard < shards}
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in current.items():
        held[shard][slot] = slot_bytes.get(slot, 0)
    loads = [(sum(x.values()), len(x), shard) for shard, x in enumerate(held)]
    heapq.heapify(loads)
    for slot in sorted(set(range(slots)) - set(current), key=lambda s: (-slot_bytes.get(s, 0), s)):
        total, n, shard = loads[0]
        held[shard][slot] = slot_bytes.get(slot, 0)
        heapq.heapreplace(loads, (total + held[shard][slot], n + 1, shard))
    totals = [sum(x.values()) for x in held]
    while True:
        low, high = totals.index(min(totals)), totals.index(max(totals))
        gap = totals[high] - totals[low]
        fits = [(abs(gap - 2 * size), slot) for slot, size in held[high].items() if 0 < size < gap]
        if not fits:
            return {slot: shard for shard, x in enumerate(held) for slot in x}
        slot = min(fits)[1]
        size = held[low][slot] = held[high].pop(slot)
        totals[low], totals[high] = totals[low] + size, totals[high] - size


def write_slot_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Store a version of the map; a version that exists is never overwritten."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with their ``shard`` and their place in it, ``slot``, gapless from 0.

    The virtual slots of a shard follow each other, and so do the records of a slot by id, so every
    place is known from the sizes of the slots before and a numbering within one slot.
    """
    # One row for each virtual slot, whatever the number of records.
    sizes = slot_totals(records).join(F.broadcast(slot_map), "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("at", F.row_number().over(within) - 1).join(F.broadcast(bases), "virtual_slot")
            .withColumn("slot", (F.col("base") + F.col("at")).cast("long")).drop("at", "base"))
