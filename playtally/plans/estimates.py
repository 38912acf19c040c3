"""Plans for sketch-based approximations and machine learning models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.learning import anomalies, forecasts, ratings, recommendations, styles
from playtally.operators import sketches
from playtally.plans.common import (
    STORE_TIME,
    load_valid_snapshots,
    publish_table,
    load_input_store,
)


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each stat."""
    return sketches.stat_quantiles(load_input_store(spark, data_dir).counters)


def approx_stat_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per stat key across the store and all valid fetched files."""
    return sketches.stat_reach(
        load_input_store(spark, data_dir).counters,
        load_valid_snapshots(spark, data_dir),
    )


def approx_rolling_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to `output` and estimate rolling 1-, 7- and 30-day distinct players."""
    daily_sketches = sketches.daily_player_sketches(
        load_valid_snapshots(spark, data_dir)
    )
    return sketches.estimate_rolling_players(
        publish_table(daily_sketches, output, "daily_players")
    )


def mob_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate mobs and players by combat strength."""
    return ratings.fit_strength_ratings(load_input_store(spark, data_dir).counters)


def suspicious_diamond_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with an unusually high ratio of diamond ore to total blocks mined."""
    return anomalies.find_suspicious_diamond_miners(load_input_store(spark, data_dir))


def unusual_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's anomaly score from their counters relative to play time."""
    return anomalies.score_player_anomalies(load_input_store(spark, data_dir))


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five play styles."""
    return styles.cluster_play_styles(load_input_store(spark, data_dir).counters)


def return_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_TIME
) -> DataFrame:
    """Predict each stored player's probability of playing again."""
    return forecasts.predict_player_return(
        load_input_store(spark, data_dir), load_valid_snapshots(spark, data_dir), as_of
    )


def play_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's hours played from their other counters."""
    return forecasts.estimate_play_time(load_input_store(spark, data_dir))


def craft_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items for each player to craft and evaluate them against one held-out item."""
    return recommendations.evaluate_recommendations(
        load_input_store(spark, data_dir).counters
    )
