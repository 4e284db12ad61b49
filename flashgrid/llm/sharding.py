"""Balanced shards through fixed virtual slots.

Every record hashes into one of a few thousand slots, and a small versioned map says
which shard holds each slot.  Rebalancing edits the map, so only the records of moved
slots change place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot; each edit is a new version."""

    version: int
    shards: int
    owner: tuple[int, ...]

    @staticmethod
    def even(shards: int, slots: int = 8192) -> SlotMap:
        """The first version: slots dealt round."""
        if not 0 < shards <= slots:
            raise ValueError("there must be a slot for each shard")
        return SlotMap(1, shards, tuple(k % shards for k in range(slots)))

    def rebalanced(self, size: list[int], shards: int | None = None, tolerance: float = 0.0) -> SlotMap:
        """The next version, in which shards hold nearly equal sizes.

        Each shard keeps its slots, largest first, while they fit its share; the others
        go, largest first, to the shard that has least.  ``size`` has the bytes of every
        slot.  A map within ``tolerance`` of even shares is kept as it is.
        """
        shards = shards or self.shards
        share = sum(size) / shards
        held = [0] * shards
        for slot, shard in enumerate(self.owner):
            if shard < shards:
                held[shard] += size[slot]
        if shards == self.shards and max(held) - min(held) <= tolerance * share:
            return self
        owner, held, homeless = [-1] * len(self.owner), [0] * shards, []
        # Only small slots are free to move within the last hundredth of a share.
        for slot in sorted(range(len(owner)), key=lambda s: (-size[s], s)):
            shard = self.owner[slot]
            if shard < shards and held[shard] + size[slot] <= 0.99 * share:
                owner[slot] = shard
                held[shard] += size[slot]
            else:
                homeless.append(slot)
        heap = [(h, k) for k, h in enumerate(held)]
        heapq.heapify(heap)
        for slot in homeless:
            least, shard = heap[0]
            owner[slot] = shard
            heapq.heapreplace(heap, (least + size[slot], shard))
        return SlotMap(self.version + 1, shards, tuple(owner))

    def shard_of(self, slot: Column) -> Column:
        """The shard of a slot column."""
        return F.element_at(_constants(self.owner, "int"), slot + 1)

    def save(self, frame: DataFrame, path: str) -> None:
        """Add this version to the map table at ``path``: ``version, shards, slot, shard``."""
        slots = frame.sparkSession.range(len(self.owner)).select(
            F.lit(self.version).alias("version"), F.lit(self.shards).alias("shards"),
            F.col("id").cast("int").alias("slot"), self.shard_of(F.col("id").cast("int")).alias("shard"))
        slots.coalesce(1).write.mode("append").parquet(path)


def _constants(values: Iterable[int], kind: str) -> Column:
    """An array of constants; one literal, which Spark splits while it plans."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def load_map(spark, path: str, version: int | None = None) -> SlotMap:
    """A saved version of the map, the latest unless one is named."""
    table = spark.read.parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def slot_of(key: Column, slots: int) -> Column:
    """The virtual slot of a key; null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def sharded(rows: DataFrame, key: str, size: str, path: str, shards: int, slots: int = 8192) -> DataFrame:
    """``rows`` with ``virtual_slot``, ``shard`` and ``place``, in shards of nearly equal size.

    Sizes are summed per slot, the first map is rebalanced by them, and both versions are
    stored at ``path``.  ``place`` counts the rows of a shard from 0 without gaps, by slot,
    then key; it is counted within slots, so no task sees a whole shard.  Null sizes count
    as 0.  Rows with equal keys share a slot, in any order.
    """
    placed = rows.withColumn("virtual_slot", slot_of(F.col(key), slots))
    per_slot = placed.groupBy("virtual_slot").agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"), F.count("*").alias("rows"))
    bytes_of, rows_of = [0] * slots, [0] * slots
    for slot, total, count in per_slot.collect():  # a row for each slot at most
        bytes_of[slot], rows_of[slot] = total, count
    first = SlotMap.even(shards, slots)
    latest = first.rebalanced(bytes_of)
    first.save(rows, path)
    if latest.version > first.version:
        latest.save(rows, path)
    before, held = [], [0] * shards
    for shard, count in zip(latest.owner, rows_of):
        before.append(held[shard])
        held[shard] += count
    nth = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key))
    place = F.element_at(_constants(before, "long"), F.col("virtual_slot") + 1) + nth - 1
    return placed.withColumns({"shard": latest.shard_of(F.col("virtual_slot")), "place": place})
