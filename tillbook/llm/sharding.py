"""Sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin,
with each shard taking its next free slot. Slot counts therefore differ by at most one, and adding or removing a
shard moves few rows between the other shards. The table depends only on the shard names. Assigning rows uses only
built-in functions: one hash and one probe of the broadcast table.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast table, regardless of the input size.
MAX_SLOTS = 1 << 20


def shard_names(n_shards: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n_shards)]


def slot_permutation(shard: str, n_slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. `n_slots` is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = 1 + int.from_bytes(digest[8:16]) % (n_slots - 1)
    return ((offset + rank * stride) % n_slots for rank in range(n_slots))


def build_slot_table(shards: Sequence[str], n_slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of `shards`."""
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime below {MAX_SLOTS}, not {n_slots}"
        )
    if not 0 < len(set(shards)) == len(shards) <= n_slots:
        raise ValueError(f"Give 1 to {n_slots} shards with distinct names")
    slot_to_shard: dict[int, str] = {}
    round_robin = cycle(
        [(shard, slot_permutation(shard, n_slots)) for shard in sorted(shards)]
    )
    for shard, preferred_slots in islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], n_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build a DataFrame mapping each `slot` to its `shard`. Uses literals to avoid starting a Python worker."""
    shard_to_index = {shard: str(i) for i, shard in enumerate(shards)}
    shard_indices = F.split(
        F.lit(
            ",".join(
                shard_to_index[shard] for shard in build_slot_table(shards, n_slots)
            )
        ),
        ",",
    )
    hex_names = F.split(F.lit(",".join(shard.encode().hex() for shard in shards)), ",")
    slots_df = spark.range(1, numPartitions=1).select(
        F.posexplode(shard_indices).alias("slot", "owner")
    )
    shard_name = F.unhex(F.get(hex_names, F.col("owner").cast("int"))).cast("string")
    return slots_df.select(F.col("slot").cast("long"), shard_name.alias("shard"))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `slot` and `shard` columns based on the hash of `key`, replacing any existing columns with those names.

    No shuffle is needed. Keys are hashed as strings, so their type doesn't matter. Equal keys share a shard, as do
    null keys. Duplicate rows are preserved, and empty input gives empty output. Use about 100 or more slots per shard.
    """
    slot_col, shard_col = (f"{name}_{uuid.uuid4().hex}" for name in ("slot", "shard"))
    lookup_df = build_lookup_table(df.sparkSession, shards, n_slots).toDF(
        slot_col, shard_col
    )
    sharded_df = df.join(
        F.broadcast(lookup_df),
        F.pmod(F.xxhash64(df[key].cast("string")), n_slots) == lookup_df[slot_col],
    )
    return sharded_df.drop("slot", "shard").withColumnsRenamed(
        {slot_col: "slot", shard_col: "shard"}
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the result of `assign_shards` to a new directory as Parquet partitioned by shard, and read it back.

    A large shard, such as one with a hot key, is written by multiple tasks.
    """
    sharded_df = assign_shards(df, shards, key, n_slots)
    sharded_df.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
