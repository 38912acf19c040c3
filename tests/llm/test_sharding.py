"""Test jump hashing against the published algorithm, row movement on resharding, and slot assignment."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.plans import read_table, shard_manifest
from playtally.llm.sharding import (
    jump_hash,
    find_rows_to_move,
    shard_id,
    shard_rows,
    write_shards,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    with_clashing_columns,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_reference(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(int(k) % 2**64, shards) for k in keys
    ]


def test_resharding_is_balanced_and_moves_rows_only_to_new_shards(spark):
    sharded_df = (
        spark.range(40_000).toDF("doc_id").withColumn("shard", shard_id("doc_id", 8))
    )
    shard_sizes = [
        row["count"] for row in sharded_df.groupBy("shard").count().collect()
    ]
    move_counts = dict(
        find_rows_to_move(sharded_df, 10).groupBy("new_shard").count().collect()
    )
    assert shard_sizes == pytest.approx([5000] * 8, rel=0.05)
    assert move_counts == pytest.approx({8: 4000, 9: 4000}, rel=0.05)


def test_sharding_preserves_edge_case_rows_and_is_independent_of_partitioning(
    cluster_like,
):
    rows = [
        (key, text) for key in (None, 1, 1, -5, 2**63 - 1) for text in EDGE_CASE_TEXTS
    ]
    docs_df = with_clashing_columns(
        cluster_like.createDataFrame(rows, "doc_id long, text string")
    )
    sharded_df = shard_rows(docs_df.withColumn("Shard", F.lit("replaced")), 3)
    assert_contiguous_slots(sharded_df.collect())
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df
    )
    assert collect_sorted_rows(
        shard_rows(docs_df.repartition(6), 3)
    ) == collect_sorted_rows(sharded_df)


def test_slot_assignment_for_identical_rows_is_spread_across_tasks(cluster_like):
    duplicates_df = cluster_like.range(0, 21_000, numPartitions=21).select(
        F.lit(1).alias("doc_id")
    )
    sharded_rows = (
        shard_rows(duplicates_df, 4)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_contiguous_slots(sharded_rows)
    assert max(Counter(row.task for row in sharded_rows).values()) < 21_000 / 4


def test_written_shards_round_trip(spark, tmp_path):
    docs_df = documents(spark, [f"text {n}" for n in range(200)])
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df.collect())
    assert collect_sorted_rows(
        written_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(shard_rows(documents(spark, []), 8)) == []


def test_manifest_lists_byte_size_of_every_document(spark, small_dir):
    manifest = shard_manifest(spark, small_dir).collect()
    docs = read_table(spark, small_dir, "documents").collect()
    assert_contiguous_slots(manifest)
    assert {row[:2] for row in manifest} == {
        (d.doc_id, len(d.text.encode()) + 1) for d in docs
    }
    assert all(row.grown_shard in (row.shard, 8) for row in manifest)
