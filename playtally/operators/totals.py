"""Reports with one row per player.

Counters are aggregated to one row per player in a single pass, then joined once with `players`.
The join drops counters whose uuid is missing from `players`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import (
    is_stat,
    keys_in,
    sum_or_zero,
    value_in,
    wide_sum,
)
from playtally.functions.names import collate_name
from playtally.model import NAMESPACE, PLAY_TIME, TICKS_PER_HOUR, Store

# Label used for each section in report column names.
SECTION_LABELS = {
    "used": "items_used",
    "mined": "blocks_mined",
    "broken": "items_broken",
    "killed": "mobs_killed",
    "crafted": "items_crafted",
    "dropped": "items_dropped",
    "killed_by": "killed_by_count",
    "picked_up": "items_picked_up",
}

# Sections for which the comprehensive report includes totals and key counts, respectively.
TOTALLED_SECTIONS = ("mined", "killed", "crafted", "used", "dropped", "picked_up")
VARIETY_SECTIONS = ("mined", "killed", "crafted")

MAX_IN_LIST_UUIDS = 1000


def _aggregate_per_player(
    store: Store,
    player_cols: Sequence[str],
    sections: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Return `player_cols` for all players, with `metrics` over `sections` defaulting to 0."""
    per_player = (
        store.counters.filter(F.col("section").isin(*sections))
        .groupBy("uuid")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return store.players.join(per_player, "uuid", "left").select(
        *player_cols, *(F.zeroifnull(name).alias(name) for name in metrics)
    )


def stats_count(store: Store) -> DataFrame:
    """Count each player's distinct stats in every section except `custom`."""
    metrics = {label: keys_in(section) for section, label in SECTION_LABELS.items()}
    return _aggregate_per_player(store, ["uuid", "name"], list(SECTION_LABELS), metrics)


def section_totals(store: Store, section: str) -> DataFrame:
    """Return each player's total and distinct key count for one section."""
    label = SECTION_LABELS.get(section, section)
    metrics = {f"total_{label}": F.sum("stat_value"), f"unique_{label}": F.count("*")}
    return _aggregate_per_player(store, ["uuid", "name"], [section], metrics)


def comprehensive_totals(store: Store, multiplied: bool = False) -> DataFrame:
    """Return all major totals in one row per player.

    `multiplied` reproduces the join fan-out of a SQL view that joins the six section tables on
    uuid before summing: each total is multiplied by the player's row counts in the other five
    sections. Use it only to match reports built on such a view. The product is computed directly,
    without running that join.
    """

    def sum_section(section: str) -> Column:
        if not multiplied:
            return F.sum(value_in(section))
        a, b, c, d, e = (
            factor for other, factor in fanout_factors.items() if other != section
        )
        # The product of two row counts fits in a bigint, which is much cheaper than decimal math.
        return wide_sum(value_in(section)) * (a * b) * (c * d) * e

    key_counts = {section: keys_in(section) for section in TOTALLED_SECTIONS}
    fanout_factors = {
        section: F.greatest(count, F.lit(1)) for section, count in key_counts.items()
    }
    metrics = {f"total_{SECTION_LABELS[s]}": sum_section(s) for s in TOTALLED_SECTIONS}
    metrics |= {f"unique_{SECTION_LABELS[s]}": key_counts[s] for s in VARIETY_SECTIONS}
    player_cols = ["uuid", "name", "first_seen", "last_seen"]
    return _aggregate_per_player(store, player_cols, TOTALLED_SECTIONS, metrics)


def filter_store_by_names(
    store: Store, names: Sequence[str], max_in_list_size: int = MAX_IN_LIST_UUIDS
) -> Store:
    """Filter the store to players whose name is in `names`, ignoring case and accents.

    Matching uuids are collected eagerly. Up to `max_in_list_size` matches become an IN predicate
    that is pushed down to the other tables' scans; larger sets use a join instead.
    """
    players = store.players.filter(collate_name("name").isin(list(names)))
    uuids = [row.uuid for row in players.select("uuid").take(max_in_list_size + 1)]
    if len(uuids) <= max_in_list_size:
        return store.map(lambda df: df.filter(F.col("uuid").isin(uuids)))
    return replace(store.of_players(players), players=players)


def player_rates(store: Store, namespace: str = NAMESPACE) -> DataFrame:
    """Return hourly rates, kills per death and the most-mined block for players with play time."""
    counters = store.counters.filter(F.col("stat_value") > 0)
    sections = ("mined", "killed", "crafted", "killed_by")
    totals = (
        counters.filter(
            F.col("section").isin(*sections) | is_stat("custom", namespace + PLAY_TIME)
        )
        .groupBy("uuid")
        .agg(
            *(
                sum_or_zero(value_in(s).cast("double")).alias(s)
                for s in ("custom", *sections)
            )
        )
        .filter(F.col("custom") > 0)
    )
    most_mined = F.min_by("stat_key", F.struct(-F.col("stat_value"), "stat_key"))
    favourite_blocks = (
        counters.filter(F.col("section") == "mined")
        .groupBy("uuid")
        .agg(most_mined.alias("favourite_block"))
    )
    hours = F.col("custom") / TICKS_PER_HOUR
    return (
        store.players.join(totals, "uuid")
        .join(favourite_blocks, "uuid", "left")
        .select(
            "uuid",
            "name",
            hours.alias("hours_played"),
            (F.col("mined") / hours).alias("mined_per_hour"),
            (F.col("killed") / hours).alias("kills_per_hour"),
            (F.col("crafted") / hours).alias("crafted_per_hour"),
            F.try_divide("killed", "killed_by").alias("kills_per_death"),
            "favourite_block",
        )
    )


def player_storage_summary(store: Store) -> DataFrame:
    """Return all players with `raw_rows`, `raw_updated_at`, `counter_rows` and `counter_total`."""
    raw = store.raw.groupBy("uuid").agg(
        F.count("*").alias("raw_rows"), F.max("updated_at").alias("raw_updated_at")
    )
    counters = store.counters.groupBy("uuid").agg(
        F.count("*").alias("counter_rows"),
        F.sum("stat_value").alias("counter_total"),
        F.count_distinct("section").alias("sections"),
    )
    joined = store.players.join(raw, "uuid", "left").join(counters, "uuid", "left")
    return joined.fillna(0, ["raw_rows", "counter_rows", "counter_total", "sections"])
