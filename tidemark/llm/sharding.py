"""Placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns, each claiming the first slot of its order that is
still free, until every slot has an owner.  Shares are then even to within one
slot, and when a shard is added or removed few slots change hands.  A row goes
to the owner of the slot that its key hashes to: one lookup in a broadcast
table whose size is fixed.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name

TABLE_SIZE = 65_537  # a prime well above 100 times the shards


def slot_owners(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number that owns each slot.  ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    names = [s.encode() for s in shards]
    place = [zlib.crc32(n) % size for n in names]
    stride = [zlib.crc32(n, 1) % (size - 1) + 1 for n in names]
    owners, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while owners[place[shard]] >= 0:
                place[shard] = (place[shard] + stride[shard]) % size
            owners[place[shard]] = shard
        free -= min(len(shards), free)
    return owners


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot, shard_id, shard`` for every slot."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    slots = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return slots.select("slot", F.col("owner").cast("int").alias("shard_id"), F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place(rows: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot, shard_id, shard``; columns of these names are replaced.

    Rows with equal keys share a shard, and null is a key like any other, so
    keys should be close to unique.
    """
    slot = free_name(rows, "_slot")
    table = F.broadcast(lookup_table(rows.sparkSession, shards, size).withColumnRenamed("slot", slot))
    placed = rows.drop("shard_id", "shard").withColumn(slot, F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    return placed.join(table, slot).drop("slot").withColumnRenamed(slot, "slot")
