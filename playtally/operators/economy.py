"""Reports with one row per block, item or mob. Hot keys are partially aggregated map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import rounded_quotient, sum_or_zero, value_in

FLOW_SECTIONS = ("mined", "crafted", "picked_up", "used", "dropped", "broken")


def key_popularity(counters: DataFrame, section: str) -> DataFrame:
    """Return the player count, total, mean and maximum for each stat key in a section.

    Rows are sorted by total descending. The mean only includes players with a value for the key.
    """
    total_col = f"total_{section}"
    return (
        counters.filter(F.col("section") == section)
        .groupBy("stat_key")
        .agg(
            F.count("*").alias(f"players_{section}"),
            F.sum("stat_value").alias(total_col),
            rounded_quotient(F.sum("stat_value"), F.count("stat_value")).alias(
                "avg_per_player"
            ),
            F.max("stat_value").alias("highest_by_one_player"),
        )
        .orderBy(F.desc(total_col), "stat_key")
    )


def most_killed_mob(counters: DataFrame) -> DataFrame:
    """Return the most killed mob, or an empty DataFrame if nothing was killed."""
    top_mob = key_popularity(counters, "killed").limit(1)
    return top_mob.select("stat_key", F.col("total_killed").alias("total_kills"))


def mob_combat_stats(counters: DataFrame) -> DataFrame:
    """Return `(uuid, stat_key, kills, deaths)` for each player-mob pair with a kill or death."""
    return (
        counters.filter(
            F.col("section").isin("killed", "killed_by") & (F.col("stat_value") > 0)
        )
        .groupBy("uuid", "stat_key")
        .agg(
            sum_or_zero(value_in("killed")).alias("kills"),
            sum_or_zero(value_in("killed_by")).alias("deaths"),
        )
    )


def deadliest_mobs(counters: DataFrame) -> DataFrame:
    """Aggregate player deaths and kills per mob, and count players with more deaths than kills."""
    kills, deaths = F.col("kills"), F.col("deaths")
    return (
        mob_combat_stats(counters)
        .groupBy("stat_key")
        .agg(
            F.sum(deaths).alias("deaths"),
            F.count_if(deaths > 0).alias("victims"),
            F.sum(kills).alias("kills"),
            F.count_if(kills > 0).alias("hunters"),
            F.count_if(deaths > kills).alias("outmatched"),
        )
        .withColumn("deaths_per_kill", F.try_divide(deaths, kills))
    )


def item_flow(counters: DataFrame) -> DataFrame:
    """Return mined, gained and spent amounts, net gain and distinct player count per item."""
    gained = F.col("crafted") + F.col("picked_up")
    spent = F.col("used") + F.col("dropped") + F.col("broken")
    return (
        counters.filter(
            F.col("section").isin(*FLOW_SECTIONS) & F.isnotnull("stat_value")
        )
        .groupBy("stat_key")
        .agg(
            *(
                sum_or_zero(value_in(section)).alias(section)
                for section in FLOW_SECTIONS
            ),
            F.count_distinct("uuid").alias("players"),
        )
        .select(
            "stat_key", *FLOW_SECTIONS, (gained - spent).alias("net_gain"), "players"
        )
    )
