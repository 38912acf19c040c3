"""Tests for report edge cases."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from playtally.operators import activity, catalog, economy, leaderboards, totals
from playtally.plans import reports
from tests.compare import assert_same_rows, rows_of, query_duckdb
from tests.samples import NOW, make_df, make_store


def test_status_thresholds_are_inclusive_to_the_second(spark):
    last_seen = [
        NOW - timedelta(days, seconds) for days in (7, 30, 90) for seconds in (0, 1)
    ] + [None]
    players = make_df(
        spark, "players", [(str(n), None, None, ts) for n, ts in enumerate(last_seen)]
    )
    statuses = [row[-1] for row in rows_of(activity.player_summary(players, NOW))]
    assert statuses == [
        "Active",
        "Recent",
        "Recent",
        "Inactive",
        "Inactive",
        "Dormant",
        "Dormant",
    ]


def test_multiplied_totals_match_sql_join_fanout(spark, awkward_dir):
    sections = totals.TOTALLED_SECTIONS
    sums = ", ".join(f"coalesce(sum({s}.stat_value), 0)" for s in sections)
    joins = " ".join(
        f"LEFT JOIN counters {s} ON {s}.uuid = p.uuid AND {s}.section = '{s}'"
        for s in sections
    )
    expected = query_duckdb(
        f"SELECT p.uuid, {sums} FROM players p {joins} GROUP BY ALL", awkward_dir
    )
    actual = reports.player_comprehensive(spark, awkward_dir).collect()
    assert_same_rows([(row.uuid, *row[4:10]) for row in actual], expected)


def test_sums_beyond_64_bits_are_exact_as_decimal_and_overflow_as_bigint(spark):
    max_bigint = 2**63 - 1
    store = make_store(
        spark, [("a",)], counters=[("a", "mined", key, max_bigint) for key in "xyz"]
    )
    assert (
        totals.comprehensive_totals(store, multiplied=True).first().total_blocks_mined
        == 3 * max_bigint
    )
    with pytest.raises(ArithmeticException):
        totals.section_totals(store, "mined").collect()


def test_quotients_round_half_away_from_zero_to_four_places(spark):
    counters = [(str(n), "mined", "x", int(n == 0)) for n in range(32)]
    counters += [
        ("a", "custom", "game:play_time", 100_000),
        ("b", "custom", "game:play_time", 18),
    ]
    store = make_store(spark, [("a",), ("b",)], counters=counters)
    popularity = economy.key_popularity(store.counters, "mined")
    assert popularity.first().avg_per_player == Decimal("0.0313")
    hours = [row.hours_played for row in leaderboards.playtime_hours(store).collect()]
    assert hours == [Decimal("1.3889"), Decimal("0.0003")]


def test_leaderboard_breaks_ties_at_cutoff_by_ascending_uuid(spark):
    uuids = [f"{n:03}" for n in reversed(range(102))]
    counters = [(uuid, "mined", "x", None if uuid == "000" else 5) for uuid in uuids]
    store = make_store(
        spark, zip(uuids, uuids), counters=[*counters, ("ghost", "mined", "x", 9)]
    )
    leaderboard = leaderboards.leaderboard(store, "mined").collect()
    assert [row.name for row in leaderboard] == sorted(uuids)[1:101]


@pytest.fixture
def namesakes(spark):
    names = {"1": "bob", "2": "Álex", "3": "alex", "4": None, "5": "Alex ", "6": "Zed"}
    counters = [(uuid, "killed_by", "x", int(uuid)) for uuid in names]
    return make_store(spark, names.items(), [(uuid, "{}") for uuid in names], counters)


@pytest.mark.parametrize("max_listed", [1, 10])
def test_lookups_ignore_case_and_accents_but_not_spaces(namesakes, max_listed):
    filtered_store = totals.filter_store_by_names(
        namesakes, ["ALEX", "alex", "nobody"], max_listed
    )
    for table in (filtered_store.players, filtered_store.raw, filtered_store.counters):
        assert rows_of(table.select("uuid")) == [("2",), ("3",)]
    assert totals.comprehensive_totals(
        totals.filter_store_by_names(namesakes, [], max_listed)
    ).isEmpty()


def test_deaths_sort_by_collated_name_then_count(namesakes):
    names = [row.name for row in leaderboards.deaths(namesakes).collect()]
    assert names == [None, "alex", "Álex", "Alex ", "bob", "Zed"]


def test_registered_views_are_queryable_and_replace_earlier_definitions(
    spark, namesakes
):
    lookup_sql = "SELECT death_count FROM v_player_deaths WHERE name = 'alex'"
    catalog.register_views(namesakes, NOW)
    assert rows_of(spark.sql(lookup_sql)) == [(3,)]
    catalog.register_views(namesakes, NOW, loose_names=True)
    assert rows_of(spark.sql(lookup_sql)) == [(2,), (3,)]
    assert rows_of(spark.sql("SELECT death_count FROM v_player_deaths LIMIT 1")) == [
        (4,)
    ]
    join_sql = "SELECT stat_value FROM players JOIN player_stats_killed_by USING (uuid)"
    assert rows_of(spark.sql(f"{join_sql} WHERE name = 'ZED'")) == [(6,)]
