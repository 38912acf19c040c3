"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so there is no hash ring or lookup table
to maintain. Scaling from n to m shards moves a fraction 1 - n/m of the keys, all to the new shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import row_digest, row_struct
from playtally.operators.joins import sized_for_join
from playtally.operators.ranking import with_row_number

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last jump target below `num_shards`."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def _key_hash(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"))


def shard_id(key: str, num_shards: int) -> Column:
    """Compute the zero-based shard id for the column `key` without a shuffle.

    Keys are hashed as strings, so widening their type doesn't change their shard. Null is a valid
    key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit number, not {num_shards}")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return jump_hash_udf(_key_hash(key))


def shard_rows(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Slots are ordered by key hash, so each shard is in a pseudorandom order that doesn't depend on
    the input partitioning. A single range sort distributes each shard across many tasks.

    Rows with equal or null keys, including duplicate rows, share a shard but get distinct slots.
    Existing `shard` and `slot` columns are replaced; all other columns pass through unchanged.
    Empty input produces empty output.
    """
    keyed = df.select(
        row_struct(df, "shard", "slot").alias("row"),
        shard_id(key, num_shards).alias("shard"),
        _key_hash(key).alias("draw"),
    )
    # Use the input partition id as the last sort key so even identical rows can span several tasks.
    keyed = keyed.withColumns(
        {"digest": row_digest("row"), "origin": F.spark_partition_id()}
    )
    numbered = with_row_number(keyed, ["shard", "draw", "digest", "origin"], "position")
    shard_offsets = sized_for_join(
        numbered.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = F.col("position") - F.col("first")
    return numbered.join(shard_offsets, "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of `shard_rows` as Parquet, partitioned by shard. `path` must not exist."""
    sharded = shard_rows(df, num_shards, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def find_rows_to_move(
    sharded: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose `shard` changes when resharding to `num_shards`, with `new_shard`."""
    resharded = sharded.withColumn("new_shard", shard_id(key, num_shards))
    return resharded.filter(F.col("new_shard") != F.col("shard"))
