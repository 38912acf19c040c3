"""Backfills that replay recorded files through each streaming job and return its final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.totals import player_storage_summary
from playtally.plans.common import get_output_folder, load_input_store
from playtally.sources.commits import Commit
from playtally.sources.store import read_store
from playtally.sources.tables import InputTables
from playtally.streaming import boards, health, names, play, sync
from playtally.streaming.replay import Recording, replay


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: Callable[..., StreamingQuery],
    **extra_recordings: Recording,
) -> Commit:
    folder = get_output_folder(spark, output, "stream")
    files = Recording(InputTables(spark, data_dir).files(), "arrived_at")
    replay(job, folder, {"files": files, **extra_recordings})
    return folder.open()


def sync_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the files into an empty store and return a per-player storage summary."""
    job = partial(sync.sync_stream, read_caches=InputTables(spark, data_dir).caches)
    return player_storage_summary(
        read_store(_run_backfill(spark, data_dir, output, job))
    ).select(
        "uuid",
        "name",
        "first_seen",
        "last_seen",
        "sections",
        "counter_rows",
        "counter_total",
    )


def stream_top_miners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill and return the live mining leaderboard."""
    leaderboard = _run_backfill(spark, data_dir, output, boards.live_leaderboard).read(
        boards.LEADERBOARD
    )
    return leaderboard.toDF(
        "position", "uuid", "total_blocks_mined", "unique_blocks", "updated_at"
    )


def stream_popular_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute block popularity as incoming files replace the stored counters."""
    job = partial(boards.live_popularity, store=load_input_store(spark, data_dir))
    popularity = _run_backfill(spark, data_dir, output, job).read(boards.POPULARITY)
    return popularity.toDF(
        "stat_key", "players_mined", "total_mined", "highest_by_one_player"
    )


def stream_sync_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hourly feed metrics for duplicate deliveries, invalid files and arrival delays."""
    return _run_backfill(spark, data_dir, output, health.feed_health).read(
        health.HOURLY_HEALTH
    )


def stream_resolve_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each valid file with its player name from a separate stream of name caches."""
    caches = Recording(InputTables(spark, data_dir)["name_caches"], "sync_ts")
    commit = _run_backfill(spark, data_dir, output, names.name_files, caches=caches)
    return commit.read(names.NAMED_FILES).select("file_id", "uuid", "sync_ts", "name")


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each player's files into play sessions."""
    sessions = _run_backfill(spark, data_dir, output, play.play_sessions).read(
        play.SESSIONS
    )
    return sessions.drop("least_ticks", "most_ticks")


def stream_rollback_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the files in which a player's cumulative play time decreased."""
    return _run_backfill(spark, data_dir, output, play.rollback_alerts).read(
        play.ALERTS
    )
