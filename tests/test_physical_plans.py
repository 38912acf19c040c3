"""Tests for the physical plan properties that keep jobs fast on large datasets."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.jobs import serving
from playtally.operators.joins import (
    build_key_filter,
    join_aggregate,
    split_by_key_bitmap,
    sized_for_join,
)
from playtally.operators.leaderboards import leaderboard
from playtally.plans import reports
from playtally.plans.insights import weekly_top_miners
from playtally.session import default_settings, materialize, new_temp_path
from playtally.sources.commits import TableFolder
from playtally.sources.store import COUNTERS, PLAYERS, read_store, save_store
from tests.compare import rows_of
from tests.samples import make_df, make_store


def get_executed_plan(df: DataFrame) -> str:
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    tagged_df = materialize(df.withColumn("task", F.spark_partition_id()))
    partition_sizes = [
        row["count"] for row in tagged_df.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "plan",
    [reports.player_stats_count, reports.player_comprehensive, reports.top_miners],
)
def test_player_reports_shuffle_each_table_once_for_one_join(
    cluster_like, small_dir, plan
):
    plan_text = get_executed_plan(plan(cluster_like, small_dir))
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Join"),
        plan_text.count("FileScan"),
    ) == (2, 1, 2)
    assert "partial_" in plan_text and "updated_at" not in plan_text


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(stat_key,game:diamond_ore)" in get_executed_plan(
        reports.diamond_miners(spark, small_dir)
    )
    plan_text = get_executed_plan(reports.player_mined_detail(spark, small_dir))
    assert len(re.findall(r"PushedFilters: \[[^\n]*(In|EqualTo)\(uuid", plan_text)) == 2


def test_section_read_prunes_other_partitions(spark, folder):
    rows = [("a", "mined", "x", 1), ("a", "used", "x", 1)]
    save_store(folder, make_store(spark, [("a",)], counters=rows))
    txn = folder.begin()
    txn.patch(COUNTERS, make_df(spark, "counters", rows))
    plan_text = get_executed_plan(leaderboard(read_store(txn.commit()), "mined"))
    scans = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "section_group" in line
    ]
    pruning_pattern = re.compile(r"PartitionFilters: .*= mined.* PushedFilters")
    unpruned = [scan for scan in scans if not pruning_pattern.search(scan)]
    # For other sections, only patch UUIDs are read, so the patches can be merged in one join.
    assert len(scans) == 3 and len(unpruned) == 1
    assert "store_layer" in unpruned[0] and unpruned[0].endswith("struct<uuid:string>")


@pytest.fixture(scope="module")
def patched(cluster_like, tmp_path_factory):
    """Create a store of 3,000 players with 300 mined counters each, then commit three patches."""

    def build_store(start, end):
        uuids = cluster_like.range(start, end).selectExpr("string(id) AS uuid")
        players = uuids.selectExpr("*", "'n' || uuid AS name").to(PLAYERS.schema)
        values = uuids.selectExpr(
            "*", "'mined' AS section", "explode(sequence(1, 300)) stat_value"
        )
        counters = values.selectExpr("*", "'k' || stat_value AS stat_key").to(
            COUNTERS.schema
        )
        return replace(make_store(cluster_like), players=players, counters=counters)

    folder = TableFolder(cluster_like, str(tmp_path_factory.mktemp("patched")))
    save_store(folder, build_store(0, 3000))
    for start in (0, 5, 2995):
        txn = folder.begin()
        changes = build_store(start, start + 10)
        txn.write(patch={PLAYERS: changes.players, COUNTERS: changes.counters})
        commit = txn.commit()
    return commit


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by its counters table scans."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    scanned_rows = 0
    for node in nodes:
        children = node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        nodes += [node.plan()] if "QueryStage" in node.nodeName() else []
        if (
            node.nodeName().startswith("Scan")
            and "stat_key" in node.schema().simpleString()
        ):
            scanned_rows += node.metrics().apply("numOutputRows").value()
    return scanned_rows


def test_report_on_patched_store_shuffles_only_patches(patched):
    report = leaderboard(read_store(patched), "mined", size=4000)
    exchange_depth = None
    for line in get_executed_plan(report).splitlines():
        depth = re.search("[A-Z]", line).start()
        if exchange_depth is None or depth <= exchange_depth:
            exchange_depth = depth if "Exchange" in line else None
        if "FileScan" in line:
            assert ("Bucketed: true" in line) == (exchange_depth is None), line
    assert [row.unique_blocks for row in report.collect()] == [300] * 3005


@pytest.mark.parametrize(
    ("max_listed", "selection"), [(9, r"In\(uuid"), (1, "LeftSemi")]
)
def test_key_filter_is_applied_to_each_layer_before_merging_patches(
    patched, max_listed, selection
):
    uuids = patched.spark.createDataFrame([("7",), ("77",)], "uuid string")
    players = patched.read(PLAYERS, build_key_filter(uuids, max_listed))
    plan_text = get_executed_plan(players)
    assert len(re.findall(selection, plan_text)) == plan_text.count("FileScan") == 3
    assert plan_text.index("LeftOuter") < re.search(selection, plan_text).start()
    assert sorted(row.name for row in players.collect()) == ["n7", "n77"]


def test_lookups_skip_most_counter_rows(patched):
    store_args = patched.spark, patched.folder.location
    by_uuid = serving.get_counters_by_uuid(*store_args, "7")
    by_name = serving.get_counters_by_name(*store_args, "N7")
    by_stat = serving.get_counters_by_stat(*store_args, "mined", "k150")
    assert [df.count() for df in (by_uuid, by_name, by_stat)] == [300, 300, 3005]
    assert max(count_scanned_rows(by_uuid), count_scanned_rows(by_name)) < 0.4 * 900_000
    assert count_scanned_rows(by_stat) < 0.15 * 900_000


def test_join_side_is_broadcast_only_below_size_threshold(spark):
    keys = spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(10**9).join(sized_for_join(keys), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        spark.range(10**9).join(sized_for_join(keys, 1000), "id")
    )


def test_key_bitmap_split_preserves_all_rows_with_few_false_positives(cluster_like):
    df = cluster_like.range(20_000)
    keys = cluster_like.range(0, 20_000, 10)
    candidates, unmatched = map(rows_of, split_by_key_bitmap(df, keys, "id"))
    assert sorted(candidates + unmatched) == rows_of(df)
    assert set(rows_of(keys)) <= set(candidates) and len(candidates) < 2020


@pytest.fixture
def skewed(spark):
    """Create a DataFrame with a third of its rows on one key, using scaled-down AQE thresholds."""
    session = spark.newSession()
    for setting, value in {
        "shuffle.partitions": "32",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    return session.range(90_000, numPartitions=12).selectExpr(
        "id",
        "string(if(id % 3 = 0, 0, id % 9000)) AS key",
        "timestamp_ntz '2024-01-01' + make_dt_interval(0, 0, 0, id * 9) AS time",
    )


def test_join_aggregate_splits_hot_key_across_partitions(skewed):
    key_counts = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(key_counts, "key")) > 1 / 3
    assert max_partition_fraction(join_aggregate(skewed, key_counts, ["key"])) < 0.1


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_temp_path(spark, "x").startswith(checkpoint_dir)
    assert new_temp_path(spark, "x") != new_temp_path(spark, "x")
