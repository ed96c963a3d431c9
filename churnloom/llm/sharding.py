"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard id determines a preference order over the slots of a prime-sized lookup table. Shards claim
their next preferred free slot round-robin until the table is full, so slot counts differ by at most
one, and adding or removing a shard reassigns few of the other shards' slots. Each row's key is hashed
to a slot. Rows are processed with built-in Spark functions only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from churnloom.sources.folders import Folder

# Limit the size of the lookup table because it is broadcast.
MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class ShardTable:
    """A Maglev lookup table for a set of shard ids. With 100 slots per shard, imbalance is at most 1%.

    To minimize data movement when resharding, keep `slots` and the ids of the remaining shards unchanged.
    """

    shards: Sequence[int] = range(64)
    slots: int = 65_537

    def __post_init__(self) -> None:
        if not self.shards or len(set(self.shards)) != len(self.shards):
            raise ValueError(
                "There must be at least one shard, and no number may repeat"
            )
        if not max(len(self.shards), 2) <= self.slots <= MAX_SLOTS:
            raise ValueError(
                f"The table needs a slot for every shard, and may have {MAX_SLOTS} at most"
            )
        if any(
            self.slots % factor == 0 for factor in range(2, math.isqrt(self.slots) + 1)
        ):
            raise ValueError(
                "The number of slots must be prime, so that every stride visits them all"
            )

    @cached_property
    def owners(self) -> list[int]:
        """The shard id assigned to each slot."""
        shard_preferences = [
            (shard, self.preferences(shard)) for shard in sorted(self.shards)
        ]
        slot_to_shard = [None] * self.slots
        for i in range(self.slots):
            shard, preferred_slots = shard_preferences[i % len(shard_preferences)]
            slot_to_shard[
                next(slot for slot in preferred_slots if slot_to_shard[slot] is None)
            ] = shard
        return slot_to_shard

    def preferences(self, shard: int) -> Iterator[int]:
        """Return all slots in the given shard's preference order."""
        digest = hashlib.sha256(str(shard).encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        stride = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))

    def lookup(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame of `slot` and `shard`."""
        slot_to_shard = split(lit(",".join(map(str, self.owners))), ",").cast(
            "array<int>"
        )
        return spark.range(1, numPartitions=1).select(
            posexplode(slot_to_shard).alias("slot", "shard")
        )


def assign_shards(
    df: DataFrame, table: ShardTable = ShardTable(), key: str = "doc_id"
) -> DataFrame:
    """Add or overwrite the `slot` and `shard` columns without a shuffle.

    Assignment depends only on the key cast to a string, so rows with equal keys, including duplicate
    rows and null keys, share a shard. No rows are dropped, and empty input returns an empty DataFrame.
    """
    slot = pmod(xxhash64(col(key).cast("string")), table.slots).cast("int")
    lookup_df = broadcast(table.lookup(df.sparkSession))
    return df.withColumn("slot", slot).drop("shard").join(lookup_df, "slot")


def write_shards(
    df: DataFrame, folder: Folder, table: ShardTable = ShardTable(), key: str = "doc_id"
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by `shard`, and read them back.

    A shard that is too large for one task, e.g. because of a hot key, is split across several tasks.
    """
    sharded_df = assign_shards(df, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder.path
    )
    return folder.spark.read.schema(sharded_df.schema).parquet(folder.path)
