"""Combat strength ratings for players and mobs, adjusted for opponent strength.

This is a Bradley-Terry model, fitted by minorization-maximization (Hunter, 2004). Every fighter
starts at strength 1 with a prior of one win and one loss against an opponent of that strength, so
undefeated fighters keep a finite rating. Each iteration updates the players and then the mobs:

    new strength = (wins + 1) / (2 / (s + 1) + sum over opponents of fights / (s + their strength))
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import number_array
from playtally.operators.economy import mob_combat_stats
from playtally.operators.joins import union_with_labels
from playtally.session import materialize, materialize_to_parquet

PASSES = 20

# Up to this many mobs, their strengths are embedded in the query plan as an array literal.
MAX_LISTED_MOBS = 20_000

_PASSES_PER_CHECKPOINT = 4

_RATING_COLUMNS = ("wins", "losses", "strength")


def _update_strength(wins, strength, weight_sum):
    """Apply one update to numbers or columns. `weight_sum` is the formula's sum over opponents."""
    return (wins + 1.0) / (2.0 / (strength + 1.0) + weight_sum)


def _init_ratings(
    pairs: DataFrame, key: str, wins_col: str, losses_col: str, *extra_aggs
) -> DataFrame:
    aggs = [
        F.sum(wins_col).alias("wins"),
        F.sum(losses_col).alias("losses"),
        F.lit(1.0).alias("strength"),
    ]
    return materialize(pairs.groupBy(key).agg(*aggs, *extra_aggs))


def _fit_by_joins(
    pairs: DataFrame, mobs: DataFrame, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ratings for any number of mobs, joining the pairs to both sides' strengths per update."""

    def update_ratings(ratings: DataFrame, opponents: DataFrame) -> DataFrame:
        fighter_key = ratings.columns[0]
        opponent_key = opponents.columns[0]
        weight_sum = F.sum(F.col("fights") / (F.col("strength") + F.col("opposed")))
        return materialize_to_parquet(
            pairs.join(
                opponents.select(opponent_key, F.col("strength").alias("opposed")),
                opponent_key,
            )
            .join(ratings, fighter_key)
            .groupBy(fighter_key, *_RATING_COLUMNS)
            .agg(
                _update_strength(F.col("wins"), F.col("strength"), weight_sum).alias(
                    "updated"
                )
            )
            .select(fighter_key, "wins", "losses", F.col("updated").alias("strength"))
        )

    players = _init_ratings(pairs, "uuid", "kills", "deaths")
    for _ in range(passes):
        players = update_ratings(players, mobs)
        mobs = update_ratings(mobs, players)
    return players, mobs


def _fit_in_place(
    pairs: DataFrame, mobs: DataFrame, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ratings for a small number of mobs. Iterations shuffle per-mob sums, not player rows.

    Each player's row holds an array of fight counts, with at most one entry per mob.
    """
    spark = pairs.sparkSession
    mob_table = mobs.toArrow()
    mob_indices = mob_table.select(["stat_key"]).append_column(
        "mob", pa.array(range(len(mob_table)), "int32")
    )
    matchups = F.collect_list(F.struct("mob", "fights")).alias("bouts")
    indexed_pairs = pairs.join(
        F.broadcast(spark.createDataFrame(mob_indices)), "stat_key"
    )
    players = _init_ratings(indexed_pairs, "uuid", "kills", "deaths", matchups)

    mob_wins = mob_table["wins"].to_numpy()
    mob_strengths = np.ones(len(mob_table))
    player_strength = F.col("strength")

    def weight(matchup: Column) -> Column:
        return matchup["fights"] / (player_strength + F.col("opposed")[matchup["mob"]])

    player_weight_sum = F.aggregate(
        "bouts", F.lit(0.0), lambda acc, matchup: acc + weight(matchup)
    )
    new_strength = _update_strength(F.col("wins"), player_strength, player_weight_sum)
    mob_weight_sum = F.sum(weight(F.col("bout")))
    for iteration in range(1, passes + 1):
        opponent_cols = {"opposed": number_array(mob_strengths.tolist(), "double")}
        players = (
            players.withColumns(opponent_cols)
            .withColumn("strength", new_strength)
            .drop("opposed")
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0:
            players = materialize(players)
        matchup_rows = players.select(
            player_strength, F.explode("bouts").alias("bout")
        ).withColumns(opponent_cols)
        weight_sums = dict(
            matchup_rows.groupBy("bout.mob").agg(mob_weight_sum).collect()
        )
        mob_strengths = _update_strength(
            mob_wins,
            mob_strengths,
            np.array([weight_sums[mob] for mob in range(len(mob_table))]),
        )
    mob_ratings = mob_table.drop_columns("strength").append_column(
        "strength", pa.array(mob_strengths)
    )
    return players, spark.createDataFrame(mob_ratings)


def fit_strength_ratings(
    counters: DataFrame, passes: int = PASSES, max_listed_mobs: int = MAX_LISTED_MOBS
) -> DataFrame:
    """Return `(kind, fighter, wins, losses, strength)` for every player and mob that has fought."""
    fight_count = F.col("kills").cast("double") + F.col("deaths")
    pairs = materialize(mob_combat_stats(counters).withColumn("fights", fight_count))
    mobs = _init_ratings(pairs, "stat_key", "deaths", "kills")
    fit = _fit_in_place if mobs.count() <= max_listed_mobs else _fit_by_joins
    players, mobs = fit(pairs, mobs, passes)
    ratings_by_kind = {
        "player": players.select(F.col("uuid").alias("fighter"), *_RATING_COLUMNS),
        "mob": mobs.select(F.col("stat_key").alias("fighter"), *_RATING_COLUMNS),
    }
    return union_with_labels("kind", ratings_by_kind)
