"""Analytical reports: rankings, rates, the game's economy, history and linked accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import (
    accounts,
    activity,
    clones,
    economy,
    history,
    leaderboards,
    names,
    totals,
)
from playtally.plans.common import (
    STORE_TIME,
    load_valid_snapshots,
    publish_table,
    load_input_store,
)
from playtally.sources.tables import InputTables


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with duplicate names, which make lookups by name ambiguous."""
    return names.shared_names(load_input_store(spark, data_dir).players)


def player_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rank and percentile in each section."""
    return leaderboards.section_ranks(load_input_store(spark, data_dir).counters)


def stat_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players for each stat."""
    return leaderboards.stat_leaderboards(load_input_store(spark, data_dir))


def deadliest_mobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deaths caused by each mob with the number of times it was killed."""
    return economy.deadliest_mobs(load_input_store(spark, data_dir).counters)


def item_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's inflows, outflows and net gain across all players."""
    return economy.item_flow(load_input_store(spark, data_dir).counters)


def player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rates, kill/death ratio and most mined block per player."""
    return totals.player_rates(load_input_store(spark, data_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Return retention metrics for each monthly cohort of new players."""
    return activity.cohort_retention(load_input_store(spark, data_dir).players, as_of)


def leaderboard_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mining leaderboard positions before and after a sync, including entries and exits."""
    return leaderboards.leaderboard_movement(
        load_input_store(spark, data_dir), load_valid_snapshots(spark, data_dir)
    )


def weekly_top_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly leaderboards of blocks mined."""
    leaders = history.weekly_leaders(load_valid_snapshots(spark, data_dir), "mined")
    return leaders.withColumnRenamed("gained", "blocks_gained")


def daily_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hours played, with separate counts of players who played and who were synced."""
    return history.daily_play_time(load_valid_snapshots(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uuid's name history with validity intervals."""
    return names.name_history(InputTables(spark, data_dir).caches())


def counter_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each counter's SCD Type 2 history, since the store keeps only the latest values."""
    history_df = history.counter_history(
        load_valid_snapshots(spark, data_dir, once=True)
    )
    return publish_table(history_df, output, "counter_history")


def resolve_uuid_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each changed uuid to its final uuid, or flag its chain as cyclic."""
    return accounts.resolve_uuid_chains(InputTables(spark, data_dir)["uuid_changes"])


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that likely belong to one person, with their mining totals."""
    tables = InputTables(spark, data_dir)
    return accounts.linked_accounts(tables.store(), tables["uuid_changes"])


def cloned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts with nearly identical statistics."""
    return clones.cloned_accounts(load_input_store(spark, data_dir).counters)


def cloned_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the `cloned_accounts` pairs into connected components, with one row per account."""
    return clones.clone_groups(load_input_store(spark, data_dir).counters)
