"""Placement of rows on shards through a lookup table that the shards fill in turns.

Each shard has a preference order over the slots of a table of prime size, a permutation given by an offset and a
step. The shards take turns, each claiming its best free slot, until the table is full: their shares differ by one
slot at most, and a shard that joins or leaves moves few keys besides its own. A row's key is hashed to a slot and
the broadcast table names the shard, so placement costs the same for any number of rows or shards.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def claim_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the place of its shard in `shards`. `size` is a prime, well above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need names, each once")
    if size < len(shards) or size < 3 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime not below the number of shards")
    position = [zlib.crc32(f"offset {name}".encode()) % size for name in shards]
    step = [1 + zlib.crc32(f"step {name}".encode()) % (size - 1) for name in shards]
    owner, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + step[shard]) % size
            owner[position[shard]] = shard
            free -= 1
            if free == 0:
                return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table: slot, shard. Always `size` rows."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1, numPartitions=1).select(F.posexplode(owners).alias("slot", "_at")).select("slot", F.get(names, F.col("_at").cast("int")).alias("shard"))


def place_on_shards(rows: DataFrame, shards: list[str], key: str, spare: str | None = None, size: int = TABLE_SIZE) -> DataFrame:
    """`rows` with the `slot` of their `key` and its `shard`, beside or in place of columns of those names.

    Equal keys share a shard. Rows with a null key are placed by the column `spare`, so that they do not all meet on
    one shard; without it, or where it is null too, they share one. Every row comes back; an empty table stays empty.
    """
    hashed = F.xxhash64(key) if spare is None else F.when(F.col(key).isNull(), F.xxhash64(spare)).otherwise(F.xxhash64(key))
    slots = F.broadcast(slot_table(rows.sparkSession, shards, size))
    return rows.drop("shard").withColumn("slot", F.pmod(hashed, F.lit(size)).cast("int")).join(slots, "slot")
