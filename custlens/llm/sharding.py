"""Even, stable placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming its next free slot, until
the table is full. A document's key hashes to a slot and the slot names its
shard. All shards hold equally many slots, give or take one, and removing a
shard moves few documents besides its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def _hash(text: str, salt: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{salt}:{text}".encode()).digest()[:8], "big")


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """Shard of each slot. `size` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if size < len(shards) or size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime no smaller than the number of shards")
    slots: list[str | None] = [None] * size
    places = [_hash(shard, "offset") % size for shard in shards]
    skips = [_hash(shard, "skip") % (size - 1) + 1 for shard in shards]
    filled = 0
    while True:
        for turn, shard in enumerate(shards):
            while slots[places[turn]] is not None:
                places[turn] = (places[turn] + skips[turn]) % size
            slots[places[turn]] = shard
            filled += 1
            if filled == size:
                return slots


def place(frame: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add the columns `slot` and `shard` to every row.

    Rows that agree in `keys` go to one shard, null keys too. The table has
    `size` short rows whatever the input, so it is broadcast. Input columns
    named slot or shard are replaced.
    """
    spark: SparkSession = frame.sparkSession
    table = spark.createDataFrame(list(enumerate(fill_table(shards, size))), "slot int, shard string")
    slot = F.pmod(F.xxhash64(*[F.col(f"`{key}`") for key in keys]), F.lit(size)).cast("int")
    return frame.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")
