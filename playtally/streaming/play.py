"""Streaming sessionization and rollback detection based on each player's play time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.time import EPOCH, elapsed, timestamp_literal
from playtally.model import FILE_ORDER, NAMESPACE
from playtally.operators.joins import TOMBSTONE_COLUMN, prepare_skew_join, union_all
from playtally.operators.sequences import with_neighbours
from playtally.operators.snapshots import play_ticks, parse_valid_snapshots
from playtally.session import materialize
from playtally.sources.commits import Draft, Table, TableFolder
from playtally.streaming.batches import SEEN_FILES, commit_each_batch, deduplicate_files

SESSION_GAP_MINUTES = 90

SESSIONS = Table(
    "sessions",
    "uuid string, session_start timestamp_ntz, session_end timestamp_ntz, files long,"
    " least_ticks long, most_ticks long, ticks_played long",
    key=("uuid", "session_start"),
)
ALERTS = Table(
    "alerts",
    "file_id long, uuid string, sync_ts timestamp_ntz, ticks long, previous_file_id long,"
    " previous_ticks long",
    key=("file_id",),
)

# State tables: each reading paired with its predecessor, and each player's latest reading.
_READING_TYPE = "struct<sync_ts:timestamp_ntz, file_id:long, ticks:long>"
COMPARISONS = Table(
    "comparisons", f"uuid string, reading {_READING_TYPE}, previous {_READING_TYPE}"
)
LATEST_READINGS = Table(
    "latest", f"uuid string, reading {_READING_TYPE}", key=("uuid",)
)


def _extract_readings(files: DataFrame, namespace: str) -> DataFrame:
    ticks = play_ticks(namespace).alias("ticks")
    return parse_valid_snapshots(files, namespace).select("uuid", *FILE_ORDER, ticks)


def _get_min_sync_ts(readings: DataFrame) -> datetime:
    """Return the earliest `sync_ts`. Used as a filter literal, it lets scans skip older files."""
    return readings.agg(F.min("sync_ts")).first()[0] or datetime.max


def session_changes(
    stored_sessions: DataFrame, readings: DataFrame, gap_minutes: int
) -> DataFrame:
    """Build the patch that creates, extends and merges sessions for the new `readings`.

    Readings are pre-aggregated into time buckets as long as the gap, so no bucket spans two
    sessions. This limits a player's window to a few rows per day, regardless of file count.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    is_new = F.col("is_new")
    bucket = F.floor(
        elapsed("SECOND", timestamp_literal(EPOCH), F.col("sync_ts"))
        / (60 * gap_minutes)
    )
    new_intervals = readings.groupBy("uuid", bucket.alias("slot")).agg(
        F.min("sync_ts").alias("session_start"),
        F.max("sync_ts").alias("session_end"),
        F.count("*").alias("files"),
        F.min("ticks").alias("least_ticks"),
        F.max("ticks").alias("most_ticks"),
        F.lit(True).alias("is_new"),
    )
    player_sessions = stored_sessions.join(
        readings.select("uuid").distinct(), "uuid", "left_semi"
    )
    window = Window.partitionBy("uuid").orderBy(start, is_new)
    previous_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    continues_session = start <= previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    intervals = (
        union_all([player_sessions.withColumn("is_new", F.lit(False)), new_intervals])
        .withColumn("opens", ~F.coalesce(continues_session, F.lit(False)))
        .withColumn("begun", F.max(F.when(F.col("opens"), start)).over(window))
    )
    upserts = (
        intervals.groupBy("uuid", F.col("begun").alias("session_start"))
        .agg(
            F.max(end).alias("session_end"),
            F.sum("files").alias("files"),
            F.min("least_ticks").alias("least_ticks"),
            F.max("most_ticks").alias("most_ticks"),
            F.bool_or(is_new).alias("is_new"),
        )
        .filter(is_new)
        .withColumn("ticks_played", F.col("most_ticks") - F.col("least_ticks"))
        .drop("is_new")
    )
    deletes = intervals.filter(~is_new & ~F.col("opens")).select(*SESSIONS.key)
    return union_all([upserts, deletes.withColumn(TOMBSTONE_COLUMN, F.lit(True))])


def play_sessions(
    files: DataFrame,
    folder: TableFolder,
    gap_minutes: int = SESSION_GAP_MINUTES,
    namespace: str = NAMESPACE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `SESSIONS`, including open sessions. A gap over `gap_minutes` ends a session."""

    def process_batch(batch: DataFrame, txn: Draft) -> None:
        new_readings = deduplicate_files(batch, txn.read(SEEN_FILES))
        can_merge = F.col("session_end") >= timestamp_literal(
            _get_min_sync_ts(new_readings) - timedelta(minutes=gap_minutes)
        )
        changes = session_changes(
            txn.read(SESSIONS).filter(can_merge), new_readings, gap_minutes
        )
        txn.write(patch={SESSIONS: changes, SEEN_FILES: new_readings.select("file_id")})

    return commit_each_batch(
        _extract_readings(files, namespace), folder, process_batch, every
    )


def _pair_with_previous_readings(new_readings: DataFrame, txn: Draft) -> DataFrame:
    """Build `COMPARISONS` rows for new readings and stored readings that directly follow one.

    History is read only from the batch's earliest timestamp onward. A player's last reading before
    that is either their latest reading or the `previous` value of a row in that range.
    """
    recent = txn.read(COMPARISONS).filter(
        F.col("reading.sync_ts") >= timestamp_literal(_get_min_sync_ts(new_readings))
    )
    stored = (
        recent.select(
            "uuid", F.explode(F.array("reading", "previous")).alias("reading")
        )
        .union(txn.read(LATEST_READINGS))
        .join(
            prepare_skew_join(new_readings.select("uuid").distinct(), "uuid"),
            "uuid",
            "left_semi",
        )
        .dropna()
        .distinct()
    )
    incoming = new_readings.select(
        "uuid", F.struct(*FILE_ORDER, "ticks").alias("reading")
    )
    readings = union_all([stored, incoming.withColumn("is_new", F.lit(True))])
    order_by = [f"reading.{column}" for column in FILE_ORDER]
    lag_columns = {"previous": "reading", "follows_new": "is_new"}
    paired = with_neighbours(
        readings, ["uuid"], order_by, lag_columns, after={"next": "reading.file_id"}
    )
    return paired.filter(F.col("is_new") | F.col("follows_new"))


def _alert_changes(comparisons: DataFrame) -> DataFrame:
    """Build the patch that upserts alerts and deletes those that no longer apply."""
    is_rollback = (F.col("reading.ticks") < F.col("previous.ticks")).eqNullSafe(True)
    return comparisons.filter(is_rollback | F.isnull("is_new")).select(
        "reading.file_id",
        "uuid",
        "reading.sync_ts",
        "reading.ticks",
        F.col("previous.file_id").alias("previous_file_id"),
        F.col("previous.ticks").alias("previous_ticks"),
        (~is_rollback).alias(TOMBSTONE_COLUMN),
    )


def rollback_alerts(
    files: DataFrame,
    folder: TableFolder,
    namespace: str = NAMESPACE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `ALERTS`: files with less play time than the same player's previous file.

    Files are compared in fetch order, so late arrival alone never raises an alert.
    An alert is written once, and rewritten only if a late file changes its previous reading.
    """

    def process_batch(batch: DataFrame, txn: Draft) -> None:
        new_readings = deduplicate_files(
            batch, txn.read(COMPARISONS).select("reading.file_id")
        )
        comparisons = materialize(_pair_with_previous_readings(new_readings, txn))
        latest = comparisons.filter(F.isnull("next")).select("uuid", "reading")
        history = comparisons.select("uuid", "reading", "previous")
        txn.write(
            patch={
                ALERTS: _alert_changes(comparisons),
                COMPARISONS: history,
                LATEST_READINGS: latest,
            }
        )

    readings = _extract_readings(files, namespace).filter(F.isnotnull("ticks"))
    return commit_each_batch(readings, folder, process_batch, every)
