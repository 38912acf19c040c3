"""Detect accounts with near-duplicate statistics, which suggest copied files.

A profile is a player's set of positive `(section, stat_key, stat_value)` triples, and similarity
is the Jaccard index of two profiles. These steps avoid an all-pairs comparison:

1. Deduplicate identical profiles to one representative, regardless of the number of copies.
2. Use MinHash LSH banding to put representatives that are likely similar into the same buckets.
3. Split oversized buckets (caused by a shared starter kit, for example) by their profiles' rarest
   triples. This prefix filter is lossless: similar profiles always share one of their rarest few.
4. Verify the remaining candidate pairs exactly, then join the duplicates back in.

Grouping needs fewer pairs. Each profile is first compared with its buckets' first members, which
connects clusters of near-duplicates. Steps 3 and 4 then pair only profiles in different components.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.graphs import connected_components
from playtally.operators.joins import (
    BLOCK_SIZE,
    explode_blocks,
    fan_out_join,
    join_aggregate,
    assign_block,
    generate_cross_team_pairs,
    generate_bucket_pairs,
    sized_for_join,
)
from playtally.operators.ranking import with_preceding_sum
from playtally.session import materialize

TRIPLE_COLUMNS = ["section", "stat_key", "stat_value"]

MIN_TRIPLES = 20
MIN_SIMILARITY = 0.8

# The band count is chosen to meet this false negative rate for pairs exactly at the threshold.
HASHES_PER_BAND = 5
MAX_FALSE_NEGATIVE_RATE = 0.002

# Buckets with more profiles than this are split.
BUCKET_SPLIT_THRESHOLD = 16


def _hash_triples(counters: DataFrame) -> DataFrame:
    positive = counters.filter(F.col("stat_value") > 0)
    return positive.select(
        "uuid", *TRIPLE_COLUMNS, F.xxhash64(*TRIPLE_COLUMNS).alias("token")
    )


def _band_count(min_similarity: float) -> int:
    band_miss_rate = 1 - min_similarity**HASHES_PER_BAND
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE, band_miss_rate))
        if band_miss_rate
        else 1
    )


def _build_minhash_profiles(
    triples: DataFrame, min_triples: int, num_bands: int
) -> DataFrame:
    """Build `(uuid, size, digest, bands)` by partial aggregation, without co-locating triples."""

    def hash_band(index: int) -> Column:
        seeds = range(index * HASHES_PER_BAND, (index + 1) * HASHES_PER_BAND)
        return F.xxhash64(*(F.min(F.hash("token", F.lit(seed))) for seed in seeds))

    digest = F.struct(
        F.bit_xor("token"), F.bit_xor(F.xxhash64(*reversed(TRIPLE_COLUMNS)))
    )
    return (
        triples.groupBy("uuid")
        .agg(
            F.count("*").alias("size"),
            digest.alias("digest"),
            F.array(*map(hash_band, range(num_bands))).alias("bands"),
        )
        .filter(F.col("size") >= min_triples)
    )


def _with_bucket_sizes(members: DataFrame) -> DataFrame:
    """Add each bucket's size and `first` member, dropping singleton buckets."""
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("member").alias("first")
    )
    return materialize(
        join_aggregate(members, sizes.filter(F.col("members") > 1), ["bucket"])
    )


def _split_by_rare_triples(
    large_buckets: DataFrame, triples: DataFrame, min_similarity: float
) -> DataFrame:
    """Rebucket members of oversized buckets by component and each of their rarest triples.

    Buckets that share members form one connected component, so a cluster of near-duplicates, which
    fills a bucket in every band, does not generate the same pairs for each band.
    """
    components = connected_components(
        large_buckets.select("member", "first").toDF("a", "b").distinct()
    )
    sizes = large_buckets.select(F.col("member").alias("uuid"), "size").distinct()
    tokens = materialize(
        join_aggregate(triples.select("uuid", "token"), sizes, ["uuid"])
    )
    tokens_with_counts = join_aggregate(
        tokens, tokens.groupBy("token").count(), ["token"]
    )
    # A match can lack at most this many of a profile's triples, so the prefix needs one more.
    max_missing = F.col("size") - F.floor(F.col("size") * min_similarity)
    prefix_tokens = (
        with_preceding_sum(
            tokens_with_counts, "uuid", ["count", "token"], F.lit(1), "rarer"
        )
        .filter((F.col("rarer") <= max_missing) & (F.col("count") > 1))
        .select(F.col("uuid").alias("member"), "token")
    )
    bucket = F.xxhash64("crowd", "token").alias("bucket")
    return prefix_tokens.join(components.toDF("member", "crowd"), "member").select(
        bucket, "member"
    )


def _assign_lsh_buckets(representatives: DataFrame) -> DataFrame:
    return _with_bucket_sizes(
        representatives.select(
            F.explode("bands").alias("bucket"), F.col("uuid").alias("member"), "size"
        )
    )


def _split_large_buckets(
    buckets: DataFrame, triples: DataFrame, min_similarity: float
) -> DataFrame:
    """Split oversized buckets and return `(bucket, member, members)`."""
    large = buckets.filter(F.col("members") > BUCKET_SPLIT_THRESHOLD)
    small = buckets.filter(F.col("members") <= BUCKET_SPLIT_THRESHOLD).select(
        "bucket", "member", "members"
    )
    if large.isEmpty():
        return small
    split = _with_bucket_sizes(_split_by_rare_triples(large, triples, min_similarity))
    return small.union(split.select(*small.columns))


def _verified(
    pairs: DataFrame,
    representatives: DataFrame,
    triples: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return the `pairs` that meet `min_similarity`, with `shared`, `similarity` and `copies_b`.

    Profiles are compared as arrays of 64-bit triple hashes. Large profiles are hash-partitioned
    into a power-of-two number of parts, so no array is much larger than `BLOCK_SIZE`.
    """
    sizes = representatives.select("uuid", "size", "copies")
    max_size = F.greatest("size_a", "size_b")
    pairs = materialize(
        pairs.join(sizes.toDF("a", "size_a", "copies_a"), "a")
        .join(sizes.toDF("b", "size_b", "copies_b"), "b")
        .filter(F.least("size_a", "size_b") / max_size >= min_similarity)
        .withColumn("parts", F.ceil(F.pow(2, F.ceil(F.log2(max_size / BLOCK_SIZE)))))
    )
    candidates = pairs.select(
        F.explode(F.array("a", "b")).alias("uuid"), "parts"
    ).distinct()
    token_arrays = (
        triples.join(sized_for_join(candidates), "uuid")
        .groupBy("uuid", "parts", F.pmod("token", "parts"))
        .agg(F.collect_list("token"))
    )
    overlap = F.sum(F.size(F.array_intersect("tokens_a", "tokens_b")))
    similarity = overlap / (F.col("size_a") + F.col("size_b") - overlap)
    return (
        pairs.join(token_arrays.toDF("a", "parts", "part", "tokens_a"), ["a", "parts"])
        .join(
            token_arrays.toDF("b", "parts", "part", "tokens_b"), ["b", "parts", "part"]
        )
        .groupBy("a", "b", "copies_b", "size_a", "size_b")
        .agg(overlap.alias("shared"), similarity.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .drop("size_a", "size_b")
    )


def _deduplicate_profiles(
    triples: DataFrame, min_triples: int, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return `(uuid, original, copies, size)` for all profiles, and the representative profiles."""
    profiles = materialize(
        _build_minhash_profiles(triples, min_triples, _band_count(min_similarity))
    )
    representatives = materialize(
        profiles.groupBy("digest", "size", "bands").agg(
            F.min("uuid").alias("uuid"), F.count("*").alias("copies")
        )
    )
    copies = profiles.select("uuid", "digest").join(
        representatives.withColumnRenamed("uuid", "original"), "digest"
    )
    return copies.select("uuid", "original", "copies", "size"), representatives


def cloned_accounts(
    counters: DataFrame,
    min_triples: int = MIN_TRIPLES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `(uuid_a, uuid_b, shared, similarity)` for similar profiles, with exact metrics.

    Identical profiles are always found; other matches are missed with probability at most
    `MAX_FALSE_NEGATIVE_RATE`. Output size is quadratic in the number of copies of a profile. Use
    `clone_groups` for one row per account.
    """
    triples = _hash_triples(counters)
    copies, representatives = _deduplicate_profiles(
        triples, min_triples, min_similarity
    )
    pairs = generate_bucket_pairs(
        _split_large_buckets(
            _assign_lsh_buckets(representatives), triples, min_similarity
        )
    )
    matches = _verified(
        pairs.select("a", "b").distinct(), representatives, triples, min_similarity
    )
    duplicated = copies.filter(
        (F.col("copies") > 1) & (F.col("uuid") == F.col("original"))
    )
    edges = matches.union(
        duplicated.select("uuid", "uuid", "copies", "size", F.lit(1.0))
    )
    right = copies.select(
        F.col("original").alias("b"),
        assign_block("uuid", "copies").alias("block"),
        F.col("uuid").alias("partner"),
    )
    left = edges.join(copies.select(F.col("original").alias("a"), "uuid"), "a")
    left = left.withColumn("block", explode_blocks("copies_b"))
    return (
        fan_out_join(left, right, ["b", "block"])
        .filter((F.col("a") != F.col("b")) | (F.col("uuid") < F.col("partner")))
        .select(
            F.least("uuid", "partner").alias("uuid_a"),
            F.greatest("uuid", "partner").alias("uuid_b"),
            "shared",
            "similarity",
        )
    )


def clone_groups(
    counters: DataFrame,
    min_triples: int = MIN_TRIPLES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `(uuid, group_uuid, group_size)` for the connected components of `cloned_accounts`."""
    triples = _hash_triples(counters)
    copies, representatives = _deduplicate_profiles(
        triples, min_triples, min_similarity
    )
    buckets = _assign_lsh_buckets(representatives)

    def find_matches(pairs: DataFrame) -> DataFrame:
        verified = _verified(pairs.distinct(), representatives, triples, min_similarity)
        return materialize(verified.select("a", "b"))

    initial_matches = find_matches(
        buckets.select("first", "member").toDF("a", "b").filter("a <> b")
    )
    components = materialize(
        connected_components(initial_matches).toDF("member", "team")
    )

    def with_components(members: DataFrame) -> DataFrame:
        joined = members.join(components, "member", "left")
        return joined.withColumn("team", F.coalesce("team", "member"))

    spans_components = (F.min("team") != F.max("team")).alias("is_mixed")
    mixed_buckets = (
        with_components(buckets)
        .groupBy("bucket")
        .agg(spans_components)
        .filter("is_mixed")
    )
    unresolved = materialize(
        join_aggregate(buckets, mixed_buckets, ["bucket"], "left_semi")
    )
    cross_matches = find_matches(
        generate_cross_team_pairs(
            with_components(_split_large_buckets(unresolved, triples, min_similarity))
        )
    )

    edges = (
        components.toDF("a", "b")
        .union(cross_matches)
        .union(copies.select("uuid", "original"))
    )
    labels = materialize(connected_components(edges).toDF("uuid", "label"))
    groups = labels.groupBy("label").agg(
        F.min("uuid").alias("group_uuid"), F.count("*").alias("group_size")
    )
    return join_aggregate(labels, groups, ["label"]).drop("label")
