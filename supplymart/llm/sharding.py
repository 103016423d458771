"""Shard assignment by Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Slot counts per shard differ by at most one, and adding or removing a shard moves few rows between the other shards.
"""

import hashlib
import math
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = range(256)
SLOTS = 65_537
MAX_SLOTS = 2**21


def assign_shards(
    df: DataFrame, key: str, shards: Collection[int] = SHARDS, num_slots: int = SLOTS
) -> DataFrame:
    """Add `slot`, a hash of the key, and `shard`, the owner of that slot, without a shuffle.

    `num_slots` must be prime, ideally at least 100 times the number of shards; keep it fixed when the shards change.
    Rows with equal keys share a shard, as do all rows with a null key; choose a key without hot values to avoid skew.
    All rows, including duplicates, and all columns are preserved, except that existing `slot` and `shard` columns are
    replaced. Only the key column is read. Empty input gives an empty result.
    """
    lookup = build_lookup_table(df.sparkSession, shards, num_slots)
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(num_slots)).cast("int")
    ).drop("shard")
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    ).drop(lookup["slot"])


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by `shard`. Large shards are split."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def build_lookup_table(
    spark: SparkSession, shards: Collection[int], num_slots: int
) -> DataFrame:
    """Build the `slot` to `shard` lookup table as a literal in the query plan, with at most MAX_SLOTS rows."""
    shard_by_slot = F.split(
        F.lit(",".join(map(str, assign_slots(shards, num_slots)))), ","
    )
    lookup = spark.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    return lookup.withColumn("shard", F.col("shard").cast("int"))


def assign_slots(shards: Collection[int], num_slots: int) -> list[int]:
    """Return the shard for each slot. In round-robin order, each shard takes its most preferred unassigned slot."""
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, math.isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {num_slots}"
        )
    if not 1 <= len(shards) <= num_slots:
        raise ValueError(f"there must be between 1 and {num_slots} shards")
    shard_preferences = [
        (shard, _iter_slot_preferences(shard, num_slots))
        for shard in sorted(set(shards))
    ]
    shard_by_slot: dict[int, int] = {}
    for i in range(num_slots):
        shard, preferences = shard_preferences[i % len(shard_preferences)]
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(num_slots)]


def _iter_slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Return a slot permutation seeded only by the shard id. Any step visits all slots because `num_slots` is prime."""
    seed, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest(), "big"), num_slots
    )
    step = seed % (num_slots - 1) + 1
    return ((offset + rank * step) % num_slots for rank in range(num_slots))
