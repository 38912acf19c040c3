"""Player rankings. Nulls sort last, and ties are broken by ascending uuid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import (
    WIDE_DECIMAL_TYPE,
    rounded_quotient,
    lookup,
    sum_map_values,
    newest,
    wide_sum,
)
from playtally.functions.names import collate_name
from playtally.model import DIAMOND_ORE, NAMESPACE, PLAY_TIME, TICKS_PER_HOUR, Store
from playtally.operators.joins import sized_for_join
from playtally.operators.merge import filter_unsynced
from playtally.operators.ranking import (
    with_row_number,
    with_preceding_sum,
    top_per_group,
)
from playtally.operators.totals import SECTION_LABELS, stats_count
from playtally.session import materialize

BOARD_SIZE = 100

# Published leaderboard names and their distinct key count columns, by section.
BOARDS = {"mined": "miners", "killed": "warriors", "crafted": "crafters"}
VARIETY_COLUMNS = {
    "mined": "unique_blocks",
    "killed": "unique_mobs",
    "crafted": "unique_items",
}


def ranking_order(value_col: str) -> list[Column]:
    """Return the sort order for a ranking: `value_col` descending, then uuid ascending."""
    return [F.desc(value_col), F.asc("uuid")]


def leaderboard(store: Store, section: str, size: int = BOARD_SIZE) -> DataFrame:
    """Return a section's top players by total, with name, distinct key count and `last_seen`."""
    total_col = f"total_{SECTION_LABELS.get(section, section)}"
    key_count_col = VARIETY_COLUMNS.get(section, "unique_keys")
    return (
        store.section(section)
        .groupBy("uuid")
        .agg(F.sum("stat_value").alias(total_col), F.count("*").alias(key_count_col))
        .join(store.players, "uuid")
        .orderBy(*ranking_order(total_col))
        .limit(size)
        .select("name", total_col, key_count_col, "last_seen")
    )


def all_leaderboards(store: Store, size: int = BOARD_SIZE) -> DataFrame:
    """Build the miners, warriors and crafters leaderboards as one table in one counters scan."""
    player_totals = (
        store.counters.filter(F.col("section").isin(*BOARDS))
        .groupBy(lookup(BOARDS, "section").alias("board"), "uuid")
        .agg(F.sum("stat_value").alias("total"), F.count("*").alias("unique_keys"))
        .join(store.players, "uuid")
    )
    return top_per_group(player_totals, ["board"], ranking_order("total"), size).select(
        "board", "position", "uuid", "name", "total", "unique_keys", "last_seen"
    )


def section_detail(store: Store, section: str, by_name: bool = False) -> DataFrame:
    """Join a section's counters to their players, sorted by value descending.

    If `by_name` is set, sort by player name first.
    """
    sort_cols = [*ranking_order("stat_value"), F.asc("stat_key")]
    detail = store.section(section).join(store.players, "uuid")
    return (
        detail.orderBy(collate_name("name"), *sort_cols)
        if by_name
        else detail.orderBy(*sort_cols)
    )


def stat_ranking(store: Store, section: str, stat_key: str) -> DataFrame:
    """Return all players with the given stat, sorted by `stat_value` descending."""
    counters = store.section(section).filter(F.col("stat_key") == stat_key)
    return counters.join(store.players, "uuid").orderBy(*ranking_order("stat_value"))


def diamond_miners(store: Store, namespace: str = NAMESPACE) -> DataFrame:
    """Rank players by diamond ore mined."""
    ranking = stat_ranking(store, "mined", namespace + DIAMOND_ORE)
    return ranking.select(
        "name", F.col("stat_value").alias("diamonds_mined"), "last_seen"
    )


def playtime_hours(store: Store, namespace: str = NAMESPACE) -> DataFrame:
    """Rank players by hours played."""
    hours = rounded_quotient(F.col("stat_value"), F.lit(TICKS_PER_HOUR)).alias(
        "hours_played"
    )
    return stat_ranking(store, "custom", namespace + PLAY_TIME).select("name", hours)


def deaths(store: Store, by_name: bool = True) -> DataFrame:
    """Return death counts per player and cause, sorted as in `section_detail`."""
    return section_detail(store, "killed_by", by_name).select(
        "name",
        F.col("stat_key").alias("cause_of_death"),
        F.col("stat_value").alias("death_count"),
        "last_seen",
    )


def stats_count_ranked(store: Store) -> DataFrame:
    """Return every player's stat counts, ranked by the number of distinct block types mined."""
    return with_row_number(
        stats_count(store), ranking_order("blocks_mined"), "position"
    )


def section_ranks(counters: DataFrame) -> DataFrame:
    """Return each player's rank per section and the share of its players with a lower total.

    Ties share a rank. Only distinct totals are sorted; their ranks are joined back to the players.
    """
    totals = materialize(
        counters.filter(F.isnotnull("stat_value"))
        .groupBy("section", "uuid")
        .agg(F.sum("stat_value").alias("total"))
    )
    tie_counts = totals.groupBy("section", "total").agg(F.count("*").alias("tied"))
    player_counts = totals.groupBy("section").agg(F.count("*").alias("players"))
    num_below = F.col("players") - F.col("ahead") - F.col("tied")
    ranks = (
        with_preceding_sum(
            tie_counts, "section", [F.desc("total")], F.col("tied"), "ahead"
        )
        .join(player_counts, "section")
        .withColumns(
            {
                "section_rank": F.col("ahead") + 1,
                "share_below": num_below / F.col("players"),
            }
        )
    )
    return totals.join(ranks, ["section", "total"]).select(
        "section", "uuid", "total", "section_rank", "share_below"
    )


def stat_leaderboards(store: Store, size: int = 10) -> DataFrame:
    """Return the top `size` players per stat, with each one's share of the total for all players.

    Normally the full counters table is neither shuffled nor sorted. Orphaned uuids are removed
    with an anti join instead of joining every counter to its player. Each stat's players are then
    hashed into `size` buckets: the smallest bucket maximum is a lower bound for the top `size`
    values, so rows below it are pruned.
    """
    stat_cols = ["section", "stat_key"]
    value = F.col("stat_value")
    orphans = (
        store.counters.select("uuid")
        .distinct()
        .join(store.players, "uuid", "left_anti")
    )
    counters = store.counters.filter(value > 0).join(
        sized_for_join(orphans), "uuid", "left_anti"
    )
    thresholds = (
        counters.groupBy(*stat_cols, F.pmod(F.hash("uuid"), size))
        .agg(F.max(value).alias("best"), wide_sum(value).alias("total"))
        .groupBy(*stat_cols)
        .agg(
            F.when(F.count("*") == size, F.min("best")).otherwise(0).alias("bar"),
            F.sum("total").cast("double").alias("total"),
        )
    )
    candidates = counters.join(sized_for_join(thresholds), stat_cols).filter(
        value >= F.col("bar")
    )
    share = (value / F.col("total")).alias("share_of_total")
    return (
        top_per_group(candidates, stat_cols, ranking_order("stat_value"), size)
        .join(store.players, "uuid")
        .select(*stat_cols, "position", "uuid", "name", "stat_value", share)
    )


def leaderboard_movement(
    store: Store, snapshots: DataFrame, section: str = "mined", size: int = BOARD_SIZE
) -> DataFrame:
    """Compare a section's leaderboard positions before and after syncing `snapshots`.

    Includes players on either leaderboard. Positions outside the top `size` are also exact.
    """
    old_totals = (
        store.section(section).groupBy("uuid").agg(F.sum("stat_value").alias("old"))
    )
    latest_totals = (
        snapshots.withColumn("total", sum_map_values(section, WIDE_DECIMAL_TYPE))
        .groupBy("uuid")
        .agg(newest("total").alias("latest"))
    )
    totals = materialize(
        old_totals.join(
            filter_unsynced(latest_totals, store.players, "latest.sync_ts"),
            "uuid",
            "full",
        )
        .select(
            "uuid", "old", F.coalesce("latest.value", "old").cast("long").alias("new")
        )
        .unpivot("uuid", ["old", "new"], "board", "total")
        .filter(F.isnotnull("total"))
    )
    # At most twice the leaderboard size, so it is safe to broadcast.
    leaders = top_per_group(totals, ["board"], ranking_order("total"), size).select(
        "uuid"
    )
    ranked = with_preceding_sum(
        totals, "board", ranking_order("total"), F.lit(1), "ahead"
    )
    metrics = {"total": F.col("total"), "position": F.col("ahead") + 1}
    return (
        ranked.join(F.broadcast(leaders), "uuid", "left_semi")
        .groupBy("uuid")
        .agg(
            *(
                F.max(F.when(F.col("board") == board, metric)).alias(f"{board}_{name}")
                for name, metric in metrics.items()
                for board in ("old", "new")
            )
        )
        .withColumn("places_gained", F.col("old_position") - F.col("new_position"))
    )
