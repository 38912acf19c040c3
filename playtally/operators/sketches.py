"""Approximate aggregates using mergeable sketches, whose size doesn't grow with player count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.model import COUNTER_KEY
from playtally.operators.snapshots import flatten_counters
from playtally.session import default_settings, materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14

# KLL sketch parameter k, giving a rank error of about 0.15%.
KLL_SIZE = 2000

# A task with more groups than this falls back to sort-based aggregation and spills.
SKETCHES_PER_TASK = 16_384

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _players_sketch() -> Column:
    # Hash the uuid first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("uuid"), HLL_BITS).alias("players")


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def _aggregate_in_memory(df: DataFrame) -> DataFrame:
    """Materialize a per-stat sketch aggregation with a higher sort-based fallback threshold.

    By default, Spark falls back to sorting its input beyond 128 groups.
    """
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            SKETCHES_PER_TASK
        )
    }
    with default_settings(df.sparkSession, settings):
        return materialize(df)


def stat_quantiles(counters: DataFrame) -> DataFrame:
    """Return each stat's exact value count and approximate quantiles (always observed values)."""
    sketches = (
        counters.filter(F.isnotnull("stat_value"))
        .groupBy("section", "stat_key")
        .agg(
            F.count("*").alias("players"),
            F.kll_sketch_agg_bigint("stat_value", KLL_SIZE).alias("sketch"),
        )
    )
    quantile_cols = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return _aggregate_in_memory(sketches.withColumns(quantile_cols).drop("sketch"))


def stat_reach(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each stat key's exact section count and approximate distinct player count.

    Considers positive values in the stored counters or in any snapshot.
    """
    combined = counters.select(*COUNTER_KEY, "stat_value").union(
        flatten_counters(snapshots, "uuid")
    )
    return _aggregate_in_memory(
        combined.filter(F.col("stat_value") > 0)
        .groupBy("stat_key", "section")
        .agg(_players_sketch())
        .groupBy("stat_key")
        .agg(
            F.count("*").alias("sections"),
            _estimate_distinct_count(F.col("players")).alias("approx_players"),
        )
    )


def daily_player_sketches(snapshots: DataFrame) -> DataFrame:
    """Return `(sync_date, players)` with one HLL sketch of synced players per day."""
    return snapshots.groupBy(F.to_date("sync_ts").alias("sync_date")).agg(
        _players_sketch()
    )


def estimate_players_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `players` in an inclusive date range by merging daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("sync_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        _estimate_distinct_count(F.col("players")).alias("players")
    )


def estimate_rolling_players(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct players over trailing `window_days` windows for each date with a sketch."""
    age, sketch = F.col("age"), F.col("players")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("sync_date", age).alias("sync_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                _estimate_distinct_count(F.when(age < days, sketch)).alias(
                    f"players_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(age == 0)
        .drop("age")
    )
