"""Tests comparing skew-resistant ordering and graph algorithms with naive implementations."""

from __future__ import annotations

import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtally.operators import joins
from playtally.operators.graphs import connected_components, resolve_chains
from playtally.operators.ranking import with_row_number, with_preceding_sum
from tests.compare import rows_of
from tests.samples import hours_after_now


@pytest.fixture(scope="module")
def events(cluster_like):
    """Create events for a hot key with dense, tied timestamps and sparse keys with long gaps."""
    rng = random.Random(0)
    keys = ["hot"] * 600 + [f"k{rng.randrange(40)}" for _ in range(200)]
    rows = [
        (
            key,
            hours_after_now(rng.choice([0, 24, 48, 900]) + rng.randrange(-8, 8) / 4),
            n,
            rng.choice("aaab"),
        )
        for n, key in enumerate(keys)
    ]
    schema = "key string, time timestamp_ntz, id long, value string"
    return cluster_like.createDataFrame(rows, schema)


def test_rows_are_numbered_and_returned_in_order(events):
    numbered = with_row_number(events, ["key", "time", "id"], "place").collect()
    assert list(map(tuple, numbered)) == [
        (*row, n + 1) for n, row in enumerate(rows_of(events))
    ]


def test_preceding_sum_matches_window_function(events):
    order = [F.desc("time"), F.asc("id")]
    preceding_sum = F.sum("id").over(Window.partitionBy("key").orderBy(*order)) - F.col(
        "id"
    )
    actual = with_preceding_sum(events, "key", order, F.col("id"), "ahead")
    assert rows_of(actual) == rows_of(events.withColumn("ahead", preceding_sum))


def test_bucket_split_into_blocks_generates_each_pair_once(cluster_like, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_SIZE", 4)
    members = [(size, member, size) for size in (1, 3, 30) for member in range(size)]
    members_df = cluster_like.createDataFrame(
        members, "bucket int, member int, members int"
    )
    expected = [
        (size, *pair) for size in (3, 30) for pair in combinations(range(size), 2)
    ]
    assert rows_of(joins.generate_bucket_pairs(members_df)) == expected


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(cluster_like):
    rng = random.Random(0)
    successors = {node: rng.randrange(220) for node in range(200)}
    successors |= {node: node + 1 for node in range(1000, 1300)} | {
        -1: -2,
        -2: -3,
        -3: -2,
    }
    expected = {}
    for source in successors:
        node, hops = source, 0
        while node in successors and hops <= len(successors):
            node, hops = successors[node], hops + 1
        expected[source] = None if node in successors else (node, hops)
    paths = resolve_chains(
        cluster_like.createDataFrame(successors.items(), "source long, target long")
    )
    assert {
        p.source: (p.target, p.hops) if p.ends else None for p in paths.collect()
    } == expected


def test_connected_components_match_naive_set_merging(cluster_like):
    rng = random.Random(0)
    edges = [(rng.randrange(300), 300 + rng.randrange(300)) for _ in range(350)]
    edges += [(n, n + 1) for n in range(1000, 1400)] + [
        (2000, n) for n in range(2001, 2400)
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]
    graph = cluster_like.createDataFrame(
        [*edges, *edges[:9], (5, None), (-1, -1)], ["a", "b"]
    )
    labelled = rows_of(connected_components(graph).select("label", "node"))
    actual = [
        [node for _, node in rows] for _, rows in groupby(labelled, lambda row: row[0])
    ]
    assert sorted(actual) == sorted(map(sorted, expected))
