"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from playtally.operators import sketches
from playtally.plans import estimates, estimates_sql
from playtally.plans.common import load_valid_snapshots
from tests.compare import rows_of, query_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    assert len(estimated) == len(exact)
    for (key, *approx_counts), (exact_key, *exact_counts) in zip(
        estimated, sorted(exact)
    ):
        assert (key, approx_counts) == (
            exact_key,
            pytest.approx(exact_counts, rel=0.03, abs=1),
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT section, stat_key, list(stat_value ORDER BY stat_value)
        FROM counters WHERE stat_value IS NOT NULL GROUP BY ALL"""
    values_by_stat = {row[:2]: row[2] for row in query_duckdb(sql, data_dir)}
    for row in estimates.approx_stat_quantiles(spark, data_dir).collect():
        values = values_by_stat.pop(row[:2])
        assert row.players == len(values) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not values_by_stat


def test_quantiles_preserve_64_bit_precision(spark):
    stat_columns = {
        "section": F.lit("mined"),
        "stat_key": F.lit("x"),
        "stat_value": F.lit(2**62 + 1),
    }
    assert (
        sketches.stat_quantiles(spark.range(3).withColumns(stat_columns)).first().p50
        == 2**62 + 1
    )


def test_approx_stat_reach_is_within_tolerance(spark, data_dir):
    estimated = rows_of(estimates.approx_stat_reach(spark, data_dir))
    exact = sorted(query_duckdb(estimates_sql.EXACT_STAT_REACH_SQL, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert_close(estimated, exact)


def test_approx_rolling_players_is_within_tolerance(spark, data_dir):
    exact = query_duckdb(estimates_sql.EXACT_ROLLING_PLAYERS_SQL, data_dir)
    assert_close(rows_of(estimates.approx_rolling_players(spark, data_dir)), exact)


def test_daily_sketches_estimate_distinct_players_over_date_range(spark, awkward_dir):
    snapshots = load_valid_snapshots(spark, awkward_dir)
    daily_sketches = sketches.daily_player_sketches(snapshots)
    exact = snapshots.filter("month(sync_ts) = 2").select("uuid").distinct().count()
    estimated = sketches.estimate_players_between(
        daily_sketches, date(2024, 2, 1), date(2024, 2, 29)
    )
    assert rows_of(estimated) == [(exact,)]
