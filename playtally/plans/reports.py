"""Standard reports on the store, and common queries against them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import activity, catalog, economy, leaderboards, totals
from playtally.plans.common import STORE_TIME, load_input_store

# Default player names for lookups.
DEFAULT_PLAYER_NAME = "Mossgrub"
DEFAULT_COMPARISON_NAMES = (DEFAULT_PLAYER_NAME, "Pebblewisp")


def player_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return each player's tenure and activity status."""
    return activity.player_summary(load_input_store(spark, data_dir).players, as_of)


def active_players(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return summaries of players seen in the last seven days."""
    return activity.active_players(load_input_store(spark, data_dir).players, as_of)


def lapsed_players(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return summaries of players not seen for more than 60 days."""
    return activity.lapsed_players(load_input_store(spark, data_dir).players, as_of)


def most_active(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return players seen in the last 30 days, most recent first."""
    return activity.most_active(load_input_store(spark, data_dir).players, as_of)


def new_players(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return players who joined in the last 30 days, with their activity status."""
    return activity.new_players(load_input_store(spark, data_dir).players, as_of)


def active_new_players(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return players who joined in the last 30 days and are still active."""
    return activity.active_new_players(load_input_store(spark, data_dir).players, as_of)


def player_stats_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's distinct stats in each section."""
    return totals.stats_count(load_input_store(spark, data_dir))


def stats_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players' stat counts, ranked by the number of distinct block types mined."""
    return leaderboards.stats_count_ranked(load_input_store(spark, data_dir))


def player_mining_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total blocks mined and number of distinct block types."""
    return totals.section_totals(load_input_store(spark, data_dir), "mined")


def player_kill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total mobs killed and number of distinct mob types."""
    return totals.section_totals(load_input_store(spark, data_dir), "killed")


def player_comprehensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all major stats per player, with totals inflated as if by join fan-out.

    See `totals.comprehensive_totals`.
    """
    return totals.comprehensive_totals(
        load_input_store(spark, data_dir), multiplied=True
    )


def player_comprehensive_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all major stats per player, with actual totals (no join fan-out)."""
    return totals.comprehensive_totals(load_input_store(spark, data_dir))


def compare_players(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_COMPARISON_NAMES
) -> DataFrame:
    """Return the `player_comprehensive` rows for players matching any of `names`."""
    filtered_store = totals.filter_store_by_names(
        load_input_store(spark, data_dir), names
    )
    return totals.comprehensive_totals(filtered_store, multiplied=True)


def player_profile(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_PLAYER_NAME
) -> DataFrame:
    """Return the `player_comprehensive` rows for all players matching `name`."""
    return compare_players(spark, data_dir, [name])


def top_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by blocks mined."""
    return leaderboards.leaderboard(load_input_store(spark, data_dir), "mined")


def top_ten_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by blocks mined."""
    return leaderboards.leaderboard(load_input_store(spark, data_dir), "mined", size=10)


def top_warriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by mobs killed."""
    return leaderboards.leaderboard(load_input_store(spark, data_dir), "killed")


def top_crafters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by items crafted."""
    return leaderboards.leaderboard(load_input_store(spark, data_dir), "crafted")


def diamond_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by diamond ore mined and register the result as temp view `v_diamond_miners`."""
    ranking = leaderboards.diamond_miners(load_input_store(spark, data_dir))
    ranking.createOrReplaceTempView("v_diamond_miners")
    return ranking


def all_diamond_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the `diamond_miners` result through its temp view."""
    diamond_miners(spark, data_dir)
    return spark.sql("SELECT * FROM v_diamond_miners")


def playtime_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by hours played."""
    return leaderboards.playtime_hours(load_input_store(spark, data_dir))


def player_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's death counts by cause."""
    return leaderboards.deaths(load_input_store(spark, data_dir))


def deaths_of_player(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_PLAYER_NAME
) -> DataFrame:
    """Return the causes of death for all players matching `name`, most frequent first."""
    return leaderboards.deaths(
        totals.filter_store_by_names(load_input_store(spark, data_dir), [name]),
        by_name=False,
    )


def player_mined_detail(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_PLAYER_NAME
) -> DataFrame:
    """Return the mined block counts for all players matching `name`, highest first."""
    filtered_store = totals.filter_store_by_names(
        load_input_store(spark, data_dir), [name]
    )
    return leaderboards.section_detail(filtered_store, "mined").select(
        "name", "stat_key", "stat_value"
    )


def popular_items_mined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mining counts per block across all players."""
    return economy.key_popularity(load_input_store(spark, data_dir).counters, "mined")


def popular_mobs_killed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate kill counts per mob across all players."""
    return economy.key_popularity(load_input_store(spark, data_dir).counters, "killed")


def top_twenty_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most mined blocks."""
    return popular_items_mined(spark, data_dir).limit(20)


def top_ten_mobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most killed mobs."""
    return popular_mobs_killed(spark, data_dir).limit(10)


def most_killed_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most killed mob."""
    return economy.most_killed_mob(load_input_store(spark, data_dir).counters)


def register_views(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Register the tables and standard reports as SQL views, and return their row counts."""
    relation_types = catalog.register_views(load_input_store(spark, data_dir), as_of)
    count_queries = (
        f"SELECT '{name}' AS relation_name, '{relation_type}' AS kind, count(*) AS row_count FROM {name}"
        for name, relation_type in relation_types.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))
