"""Join utilities that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.session import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48

# Maximum number of keys to push down to scans as an IN predicate.
MAX_IN_LIST_KEYS = 1000

# A key bitmap has at most this many rows of two longs, so it can always be broadcast.
_BITMAP_WORDS = MAX_BROADCAST_BYTES // (16 + _ROW_OVERHEAD_BYTES)

# Approximate members per block when splitting a group for pair generation.
BLOCK_SIZE = 512

# Marks a patch row that deletes its key without inserting a replacement.
TOMBSTONE_COLUMN = "_removed"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending `label_col` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def prepare_skew_join(agg_df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregate for a join on its grouping `key` to a possibly skewed DataFrame.

    Adaptive query execution only splits a hot key across tasks if both join sides come directly
    from a shuffle, but an aggregate on the join key would reuse its existing partitioning. A no-op
    expression hides that partitioning from the planner and costs nothing in a broadcast join.
    """
    return agg_df.withColumn(key, F.greatest(key, key))


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate that has one row per `key`; see `prepare_skew_join`."""
    return rows.join(prepare_skew_join(agg_df, key[0]), list(key), how)


def sized_for_join(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a typically small join side and choose a join hint from its estimated size.

    If it fits in `max_bytes` it is broadcast, which avoids shuffling the other side.
    Otherwise a sort-merge join is used.
    """
    rows = materialize(rows)
    string_cols = (F.col(name).cast("string") for name in rows.columns)
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _ROW_OVERHEAD_BYTES
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= max_bytes else rows.hint("merge")


def build_key_filter(
    keys: DataFrame, max_in_keys: int = MAX_IN_LIST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows matching `keys`, a single-column DataFrame.

    Small key sets become an IN predicate, which lets scans prune buckets and row groups. Larger
    sets use a semi join.
    """
    [key_col], distinct_keys = keys.columns, sized_for_join(keys.distinct())
    key_values = [key for (key,) in distinct_keys.take(max_in_keys + 1)]
    if len(key_values) <= max_in_keys:
        predicate = F.col(key_col).isin(key_values)
        return lambda rows: rows.filter(predicate)
    return lambda rows: rows.join(distinct_keys, key_col, "left_semi").select(
        *rows.columns
    )


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `keys` on `key_col`.

    The key hashes are broadcast as a bitmap of bounded size, so `rows` is not shuffled. Only the
    possible matches need an exact join; false positives increase as the keys reach the millions.
    """
    key_hash = F.xxhash64(key_col)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def drop_tombstones(patch: DataFrame) -> DataFrame:
    """Remove tombstone rows and the tombstone column from a patch."""
    if TOMBSTONE_COLUMN not in patch.columns:
        return patch
    return patch.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
        TOMBSTONE_COLUMN
    )


def apply_patch(rows: DataFrame, patch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace all `rows` for each key present in `patch`. The patch is read twice."""
    unchanged = join_aggregate(rows, patch.select(*key).distinct(), key, "left_anti")
    return union_all([unchanged, drop_tombstones(patch)]).select(*rows.columns)


def _block_count(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK_SIZE).cast("int")


def assign_block(member_col: str, size: str) -> Column:
    """Hash a group member to a block index. `size` names the group size column."""
    return F.pmod(F.hash(member_col), _block_count(size))


def explode_blocks(size: str) -> Column:
    """Generate one row per block index of a group. `size` names the group size column."""
    return F.explode(F.sequence(F.lit(0), _block_count(size) - 1))


def fan_out_join(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort-merge join with an explicit partition count.

    The output may be far larger than the input, so parallelism must not depend on input size alone.
    """
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *key).join(others.hint("merge"), list(key))


def generate_bucket_pairs(members: DataFrame) -> DataFrame:
    """Return `(bucket, a, b)` with a < b for every pair of members in the same bucket.

    The input is `(bucket, member, members)`, where the `members` column is the bucket size. Large
    buckets are split into blocks and each block pair gets its own join key, so no task processes
    the whole bucket.
    """
    block_cols = assign_block("member", "members"), explode_blocks("members")
    salted = members.select("bucket", "member", *block_cols)
    left = salted.toDF("bucket", "a", "x", "y")
    right = salted.toDF("bucket", "b", "y", "x")
    pairs = fan_out_join(left, right, ["bucket", "x", "y"]).filter(
        F.col("a") < F.col("b")
    )
    return pairs.select("bucket", "a", "b")


def generate_cross_team_pairs(members: DataFrame) -> DataFrame:
    """Return `(a, b)` with a < b for members in the same bucket but different teams.

    The input is `(bucket, member, team)`. Each bucket's largest team is excluded from the left
    side of the join, so the cost is linear in that team's size. Large buckets are split into blocks
    as in `generate_bucket_pairs`. The result may contain duplicate pairs.
    """
    team_sizes = members.groupBy("bucket", "team").count()
    bucket_sizes = team_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "team"))["team"].alias("largest"),
        F.sum("count").alias("everyone"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    candidates = materialize(
        join_aggregate(members, bucket_sizes.filter("outsiders > 0"), ["bucket"])
    )

    def add_block_keys(rows: DataFrame, size: str, other_size: str) -> DataFrame:
        return rows.select(
            "bucket",
            "member",
            "team",
            assign_block("member", size),
            explode_blocks(other_size),
        )

    smaller_teams = add_block_keys(
        candidates.filter("team <> largest"), "outsiders", "everyone"
    )
    left = smaller_teams.toDF("bucket", "a", "team_a", "x", "y")
    right = add_block_keys(candidates, "everyone", "outsiders").toDF(
        "bucket", "b", "team_b", "y", "x"
    )
    pairs = fan_out_join(left, right, ["bucket", "x", "y"]).filter("team_a <> team_b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
