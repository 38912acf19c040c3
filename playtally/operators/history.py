"""Player activity between snapshots, computed as deltas of the lifetime totals in each file.

All functions take valid snapshots, which may include duplicate and out-of-order deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import (
    WIDE_DECIMAL_TYPE,
    sum_map_values,
    sum_or_zero,
    wide_sum,
)
from playtally.functions.time import week_start
from playtally.model import COUNTER_KEY, FILE_ORDER, NAMESPACE, SECTIONS, TICKS_PER_HOUR
from playtally.operators.joins import sized_for_join, union_all
from playtally.operators.leaderboards import BOARD_SIZE, ranking_order
from playtally.operators.merge import PLAYER_SECTION_KEY
from playtally.operators.ranking import top_per_group
from playtally.operators.sequences import with_neighbours
from playtally.operators.snapshots import extract_sections, play_ticks
from playtally.session import materialize

# Counts of counter values across files: the target per task and the per-player skew threshold.
_READINGS_PER_TASK = 1_000_000
HOT_PLAYER_READINGS = _READINGS_PER_TASK // 10


def _extract_readings(snapshots: DataFrame, total: Column) -> DataFrame:
    return snapshots.select("uuid", *FILE_ORDER, total.alias("total")).distinct()


def _compute_gains(readings: DataFrame) -> DataFrame:
    """Return readings that exceed the player's previous reading, with the delta as `gain`.

    A decrease after a restore or reset is ignored, and later gains start from the lower total.
    """
    non_null = readings.filter(F.isnotnull("total"))
    lagged = with_neighbours(
        non_null, ["uuid"], FILE_ORDER, before={"previous": "total"}
    )
    return lagged.withColumn("gain", F.col("total") - F.col("previous")).filter(
        F.col("gain") > 0
    )


def weekly_leaders(
    snapshots: DataFrame, section: str = "mined", size: int = BOARD_SIZE
) -> DataFrame:
    """Rank the top players by weekly gain in a section, with weeks running Monday to Sunday.

    Returns `(week_start, position, uuid, gained)`.
    """
    weekly_gains = (
        _compute_gains(
            _extract_readings(snapshots, sum_map_values(section, WIDE_DECIMAL_TYPE))
        )
        .groupBy(week_start(F.col("sync_ts")).alias("week_start"), "uuid")
        .agg(F.sum("gain").cast("long").alias("gained"))
    )
    leaders = top_per_group(weekly_gains, ["week_start"], ranking_order("gained"), size)
    return leaders.select("week_start", "position", "uuid", "gained")


def daily_play_time(snapshots: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Return daily counts of synced, first-time synced and active players, plus hours played."""
    readings = materialize(_extract_readings(snapshots, play_ticks(namespace)))
    readings = readings.withColumn("play_date", F.to_date("sync_ts"))
    synced = readings.groupBy("play_date").agg(
        F.count_distinct("uuid").alias("players_synced")
    )
    first_synced = (
        readings.groupBy("uuid")
        .agg(F.min("play_date").alias("play_date"))
        .groupBy("play_date")
        .agg(F.count("*").alias("players_first_synced"))
    )
    activity = (
        _compute_gains(readings)
        .groupBy("play_date")
        .agg(
            F.count_distinct("uuid").alias("players_played"),
            (wide_sum(F.col("gain")).cast("double") / TICKS_PER_HOUR).alias(
                "hours_played"
            ),
        )
    )
    daily_stats = synced.join(first_synced, "play_date", "left").join(
        activity, "play_date", "left"
    )
    return daily_stats.fillna(0)


def _diff_counters(sections: DataFrame, is_first: Column) -> DataFrame:
    """Return one row per key that differs between a section's `counters` and `previous` maps."""
    value_pairs = F.map_zip_with(
        "previous",
        "counters",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    changed_pairs = F.map_filter(
        value_pairs, lambda _, pair: ~pair["old"].eqNullSafe(pair["new"])
    )
    # A deleted key becomes null, which closes its last validity period without opening a new one.
    new_values = F.transform_values(changed_pairs, lambda _, pair: pair["new"])
    changed_counters = F.when(is_first, F.col("counters")).otherwise(new_values)
    return sections.select(
        *PLAYER_SECTION_KEY,
        *FILE_ORDER,
        F.explode(changed_counters).alias("stat_key", "stat_value"),
    )


def _build_periods_by_player(files: DataFrame, num_partitions: int) -> DataFrame:
    """Return counter changes with `valid_to`, using a single shuffle of the files by player."""
    sections = extract_sections(
        files.repartition(num_partitions, "uuid"), "uuid", *FILE_ORDER
    )
    previous = F.lag("counters").over(
        Window.partitionBy(*PLAYER_SECTION_KEY).orderBy(*FILE_ORDER)
    )
    changes = _diff_counters(
        sections.withColumn("previous", previous), F.isnull("previous")
    )
    counter_window = Window.partitionBy(*COUNTER_KEY).orderBy(*FILE_ORDER)
    return changes.withColumn("valid_to", F.lead("sync_ts").over(counter_window))


def _build_periods_by_slice(files: DataFrame) -> DataFrame:
    """Build the same periods as `_build_periods_by_player`, splitting each player across tasks.

    This needs more shuffles. Consecutive files are compared by section digest first, and their
    maps are only compared where the digests differ.
    """
    sections = materialize(extract_sections(files, "uuid", *FILE_ORDER))
    digests = sections.withColumn("digest", F.md5(F.to_json("counters"))).drop(
        "counters"
    )
    lag_columns = {"previous_id": "file_id", "previous_digest": "digest"}
    lagged = with_neighbours(digests, PLAYER_SECTION_KEY, FILE_ORDER, lag_columns)
    file_counters = sections.select("file_id", "section", "counters")
    changed_sections = (
        lagged.filter(~F.col("digest").eqNullSafe(F.col("previous_digest")))
        .withColumn("is_first", F.isnull("previous_id"))
        .withColumn("previous_id", F.coalesce("previous_id", "file_id"))
        .join(file_counters, ["file_id", "section"])
        .join(
            file_counters.toDF("previous_id", "section", "previous"),
            ["previous_id", "section"],
        )
    )
    changes = materialize(_diff_counters(changed_sections, F.col("is_first")))
    return with_neighbours(
        changes, COUNTER_KEY, FILE_ORDER, after={"valid_to": "sync_ts"}
    )


def counter_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of counter values, with source file and validity period.

    `snapshots` must be deduplicated by file. Consecutive sections are compared as maps and only
    changed keys become rows, which avoids exploding the many unchanged counters. A player's files
    are processed in one task unless they hold more than `HOT_PLAYER_READINGS` counter values.
    """
    files = materialize(snapshots.select("uuid", *FILE_ORDER, *SECTIONS))
    reading_count = F.sum(
        sum(F.greatest(F.size(section), F.lit(0)) for section in SECTIONS)
    )
    player_readings = files.groupBy("uuid").agg(reading_count.alias("readings"))
    is_hot = F.col("readings") > HOT_PLAYER_READINGS
    total, has_hot_players = player_readings.agg(
        sum_or_zero("readings"), F.bool_or(is_hot)
    ).first()
    min_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    period_dfs = []
    if has_hot_players:
        hot_players = sized_for_join(player_readings.filter(is_hot).select("uuid"))
        period_dfs.append(
            _build_periods_by_slice(files.join(hot_players, "uuid", "left_semi"))
        )
        files = files.join(hot_players, "uuid", "left_anti")
    period_dfs.append(
        _build_periods_by_player(
            files, max(min_partitions, total // _READINGS_PER_TASK)
        )
    )
    periods = union_all(period_dfs).filter(F.isnotnull("stat_value"))
    return periods.select(
        *COUNTER_KEY,
        "stat_value",
        "file_id",
        F.col("sync_ts").alias("valid_from"),
        "valid_to",
    )
