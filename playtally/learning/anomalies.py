"""Anomaly detection on player counters, for moderator review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import is_stat, sum_or_zero
from playtally.model import DIAMOND_ORE, NAMESPACE, PLAY_TIME, TICKS_PER_HOUR, Store
from playtally.operators.joins import join_aggregate, sized_for_join, union_all
from playtally.session import materialize

# Stat key of the derived metric that counts a player's distinct stats.
VARIETY = "variety"

# Pseudo-count of players that shrinks each metric's standard deviation toward a prior of 1.
# This prevents a stat that only a few players have from producing extreme scores.
_PRIOR_PLAYERS = 5

# Added to all play times, so that activity in the first minute doesn't imply an extreme rate.
_SMOOTHING_HOURS = 0.1


def find_suspicious_diamond_miners(
    store: Store,
    min_blocks: int = 1000,
    threshold: float = 3.0,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Return players whose diamond ore share of mined blocks has a z-score above `threshold`.

    Only players with at least `min_blocks` mined are compared, since small samples are noisy.
    """
    diamonds = F.when(F.col("stat_key") == namespace + DIAMOND_ORE, F.col("stat_value"))
    blocks = F.sum("stat_value").alias("blocks_mined")
    share = F.col("diamonds_mined") / F.col("blocks_mined")
    population = materialize(
        store.section("mined")
        .filter(F.col("stat_value") > 0)
        .groupBy("uuid")
        .agg(blocks, sum_or_zero(diamonds).alias("diamonds_mined"))
        .filter(F.col("blocks_mined") >= min_blocks)
        .join(store.players, "uuid")
        .select(
            "uuid",
            "name",
            "blocks_mined",
            "diamonds_mined",
            share.alias("diamond_share"),
        )
    )
    mean, stddev = population.agg(
        F.avg("diamond_share"), F.stddev_pop("diamond_share")
    ).first()
    z_score = F.try_divide(F.col("diamond_share") - (mean or 0.0), F.lit(stddev or 0.0))
    return population.withColumn("z_score", z_score).filter(
        F.col("z_score") > threshold
    )


def score_player_anomalies(store: Store, namespace: str = NAMESPACE) -> DataFrame:
    """Compute an anomaly `score` for every player's counters relative to their play time.

    Each stat, and the distinct stat count, is regressed on play time on a log-log scale, and the
    residuals are standardized to z-scores. Bots deviate across all stats and exploits in one, so
    the score is the root mean square of the z-scores plus the largest positive z-score. Each row
    includes the stat with the highest z-score and its actual and expected values. Typical players
    score about 2 to 3. Zero play time is treated as a real value, while players with unknown play
    time are compared with all players. The score is null only for players without any counters.
    """
    stat_cols = ["section", "stat_key"]
    hours = F.col("hours_played")
    value = F.col("stat_value")
    is_play_time = is_stat("custom", namespace + PLAY_TIME)
    is_metric = (value > 0) & ~is_play_time
    per_player = store.counters.groupBy("uuid").agg(
        (F.max(F.when(is_play_time & (value >= 0), value)) / TICKS_PER_HOUR).alias(
            "hours_played"
        ),
        F.lit("").alias("section"),
        F.lit(VARIETY).alias("stat_key"),
        F.count_if(is_metric).alias("stat_value"),
    )
    stats = store.counters.filter(is_metric).select("uuid", *stat_cols, value)
    stats = join_aggregate(stats, per_player.select("uuid", hours), ["uuid"])
    metrics = materialize(union_all([stats, per_player]))

    def smoothed_stddev(sum_of_squares: Column, num_players: Column) -> Column:
        return F.sqrt(
            (sum_of_squares + _PRIOR_PLAYERS) / (num_players + _PRIOR_PLAYERS)
        )

    x = F.log(hours + _SMOOTHING_HOURS)
    y = F.log1p(value)
    x_train = F.when(hours > 0, x)
    slope = F.zeroifnull(F.regr_slope(y, x_train))
    residual_sum_of_squares = F.regr_syy(y, x_train) - slope * F.regr_sxy(y, x_train)
    baselines = metrics.groupBy(*stat_cols).agg(
        slope.alias("slope"),
        (F.regr_avgy(y, x_train) - slope * F.regr_avgx(y, x_train)).alias("level"),
        smoothed_stddev(residual_sum_of_squares, F.count(x_train)).alias("spread"),
        F.avg(y).alias("overall_level"),
        smoothed_stddev(F.var_pop(y) * F.count("*"), F.count("*")).alias(
            "overall_spread"
        ),
    )
    predicted = F.col("level") + F.col("slope") * x
    expected = F.coalesce(predicted, "overall_level")
    z = (y - expected) / F.nvl2(predicted, F.col("spread"), F.col("overall_spread"))
    stat_details = F.struct(
        z.alias("deviation"),
        *stat_cols,
        "stat_value",
        F.expm1(expected).alias("expected_value"),
    )
    scores = (
        metrics.join(sized_for_join(baselines), stat_cols)
        .groupBy("uuid", "hours_played")
        .agg(F.sqrt(F.avg(z * z)).alias("typical"), F.max(stat_details).alias("worst"))
    )
    score = F.col("typical") + F.greatest("worst.deviation", F.lit(0.0))
    return store.players.join(scores, "uuid", "left").select(
        "uuid", "name", "hours_played", score.alias("score"), "worst.*"
    )
