"""Test progress metrics derived from successive snapshots of cumulative counters."""

from __future__ import annotations

from datetime import date

import pytest

from playtally.operators import history
from playtally.operators.leaderboards import leaderboard_movement
from playtally.operators.snapshots import parse_valid_snapshots
from tests.compare import rows_of
from tests.samples import (
    make_stats_json,
    make_df,
    hours_after_now,
    make_stat_file,
    make_store,
)


def make_mining_snapshots(spark, *fetches):
    """Build snapshots from `(uuid, hour, mined counters)` tuples, assigning file ids in input order."""
    files = [
        make_stat_file(n, u, hour, make_stats_json(mined=counters))
        for n, (u, hour, counters) in enumerate(fetches)
    ]
    return parse_valid_snapshots(make_df(spark, "stat_files", files))


def test_gains_are_grouped_by_week_and_resume_after_counter_reset(spark):
    monday_hour = 5 * 24
    totals = [(0, 100), (1, 130), (2, 10), (monday_hour - 1, 15), (monday_hour, 22)]
    snapshots = make_mining_snapshots(
        spark, *(("a", hour, {"x": total}) for hour, total in totals), ("a", 3, {})
    )
    assert rows_of(history.weekly_leaders(snapshots)) == [
        (date(2024, 1, 29), 1, "a", 35),
        (date(2024, 2, 5), 1, "a", 7),
    ]


def test_intermediate_totals_may_exceed_int64(spark):
    max_int64 = 2**63 - 1
    mined_counters = [{"x": max_int64, "y": 1}, {"x": max_int64, "y": 3}, {"x": 5}]
    snapshots = make_mining_snapshots(
        spark, *(("a", hour, counters) for hour, counters in enumerate(mined_counters))
    )
    assert history.weekly_leaders(snapshots).first().gained == 2
    assert leaderboard_movement(make_store(spark), snapshots).first().new_total == 5


def test_ranks_outside_top_n_are_exact(spark):
    store = make_store(
        spark, counters=[(f"p{n}", "mined", "x", 100 - n) for n in range(30)]
    )
    snapshots = make_mining_snapshots(
        spark, ("p0", 0, {"x": 0}), ("p25", 0, {"x": 500}), ("new", 0, {"x": 99})
    )
    assert rows_of(leaderboard_movement(store, snapshots, size=2)) == [
        ("new", None, 99, None, 2, None),
        ("p0", 100, 0, 1, 31, -30),
        ("p1", 99, 99, 2, 3, -1),
        ("p25", 75, 500, 26, 1, 25),
    ]


def test_reappearing_counter_starts_new_validity_period(spark):
    mined_counters = [
        {"x": 1, "y": 1},
        {"x": 1, "y": 1},
        {},
        {"y": 1},
        {"x": 1, "y": 2},
    ]
    snapshots = make_mining_snapshots(
        spark, *(("a", hour, counters) for hour, counters in enumerate(mined_counters))
    )
    assert rows_of(history.counter_history(snapshots).drop("uuid", "section")) == [
        ("x", 1, 0, hours_after_now(0), hours_after_now(3)),
        ("x", 1, 4, hours_after_now(4), None),
        ("y", 1, 0, hours_after_now(0), hours_after_now(4)),
        ("y", 2, 4, hours_after_now(4), None),
    ]
