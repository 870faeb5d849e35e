"""Shards over fixed virtual slots.

Records hash into a fixed number of slots. Only the sizes of the slots are gathered, and a small
versioned table says which shard holds each slot. Rebalancing edits that table: it moves or swaps
whole slots, and every other record stays where it is.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(*columns: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from columns that tell records apart; null is a value too."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Sum of ``size`` per slot, from rows with ``virtual_slot`` and ``size``. One number per slot."""
    sizes = [0] * slots
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        sizes[row["virtual_slot"]] = row["size"] or 0
    return sizes


def rebalance(sizes: list[int], shard_of: list[int], shards: int) -> list[int]:
    """Edit a slot map until no single move or swap narrows the gap of the fullest and emptiest shard."""
    shard_of = list(shard_of)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard].append((sizes[slot], slot))
    for part in held:
        part.sort()
    loads = [sum(size for size, _ in part) for part in held]
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        best = None
        takers = [(0, -1), *held[empty]]
        for size, slot in held[full]:
            at = bisect_left(takers, (size - gap / 2, -1))
            for back, other in takers[max(0, at - 1):at + 1]:
                left = abs(gap - 2 * (size - back))
                if left < gap and (best is None or left < best[0]):
                    best = (left, (size, slot), (back, other))
        if best is None:
            return shard_of
        _, given, taken = best
        for source, target, item in ((full, empty, given), (empty, full, taken)):
            if item[1] >= 0:
                held[source].remove(item)
                held[target].insert(bisect_left(held[target], item), item)
                loads[source] -= item[0]
                loads[target] += item[0]
                shard_of[item[1]] = target


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Add a version of the slot map below ``path``; existing versions stay."""
    (spark.range(0, len(shard_of), 1, 1)
     .select(F.col("id").cast("int").alias("virtual_slot"),
             F.element_at(F.split(F.lit(",".join(map(str, shard_of))), ","),
                          F.col("id").cast("int") + 1).cast("int").alias("shard"))
     .write.parquet(f"{path}/version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored version of the slot map: virtual_slot, shard."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """Add each record's ``shard`` and ``place``, its position there, gapless from 0.

    ``records`` has ``virtual_slot``; within a slot they stand in the given order. Positions come
    from counts per slot and an order within each slot, so no task sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
              .join(F.broadcast(slot_map), "virtual_slot")
              .select("virtual_slot", "shard",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_place")))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("place_in_slot", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("place", F.col("first_place") + F.col("place_in_slot"))
            .drop("first_place", "place_in_slot"))
