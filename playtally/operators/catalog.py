"""Expose the store's tables and standard reports as Spark SQL temporary views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from playtally.functions.names import collate_name
from playtally.model import NAMESPACE, Store, TableNames
from playtally.operators import activity, economy, leaderboards, totals

VIEW_PREFIX = "v_"


def get_report_builders(
    store: Store, as_of: datetime, namespace: str = NAMESPACE
) -> dict[str, Callable[[], DataFrame]]:
    """Return lazy builders for the fourteen standard reports, keyed by report name."""
    return {
        "player_summary": lambda: activity.player_summary(store.players, as_of),
        "player_stats_count": lambda: totals.stats_count(store),
        "player_mining_totals": lambda: totals.section_totals(store, "mined"),
        "player_kill_totals": lambda: totals.section_totals(store, "killed"),
        "top_miners": lambda: leaderboards.leaderboard(store, "mined"),
        "top_warriors": lambda: leaderboards.leaderboard(store, "killed"),
        "top_crafters": lambda: leaderboards.leaderboard(store, "crafted"),
        "diamond_miners": lambda: leaderboards.diamond_miners(store, namespace),
        "most_active": lambda: activity.most_active(store.players, as_of),
        "player_comprehensive": lambda: totals.comprehensive_totals(
            store, multiplied=True
        ),
        "popular_items_mined": lambda: economy.key_popularity(store.counters, "mined"),
        "popular_mobs_killed": lambda: economy.key_popularity(store.counters, "killed"),
        "player_deaths": lambda: leaderboards.deaths(store),
        "new_players": lambda: activity.new_players(store.players, as_of),
    }


def register_views(
    store: Store,
    as_of: datetime,
    names: TableNames = TableNames(),
    namespace: str = NAMESPACE,
    loose_names: bool = False,
) -> dict[str, str]:
    """Register the eleven tables and the standard reports (`v_<report>`) as temporary views.

    Existing views are replaced. With `loose_names`, `WHERE name = '...'` is case- and
    accent-insensitive. Returns a mapping from each name to its kind: `table` or `view`.
    """
    builders = get_report_builders(store, as_of, namespace)
    relations = {
        "table": store.tables(names),
        "view": {VIEW_PREFIX + name: build() for name, build in builders.items()},
    }
    for name, df in (relations["table"] | relations["view"]).items():
        if loose_names and "name" in df.columns:
            df = df.withColumn("name", collate_name("name"))
        df.createOrReplaceTempView(name)
    return {
        name: kind for kind, dfs_by_name in relations.items() for name in dfs_by_name
    }
