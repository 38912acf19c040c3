"""Read statistics files and name caches directly from game directories.

A game directory contains `usercache.json` and a world directory, which contains one
`stats/<uuid>.json` per player. Executors read the files from any file system URI, so a remote game
needs no local copy. Every entry in a stats directory becomes a row, regardless of name or size, so
that a sync can report it as applied, quarantined or ignored.
"""

from __future__ import annotations

import calendar
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.time import timestamp_literal
from playtally.sources.filesystem import HadoopFiles
from playtally.sources.folder_scans import (
    open_with_arrow,
    scan_on_executors,
    scan_through_hadoop,
)

CACHE_FILE = "usercache.json"
STATS_FOLDER = "stats"

# Run directories are named <sync_ts>_<run_id>, e.g. 20240131T050000_17.
_RUN_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
_RUN_GLOB = "[0-9]*T[0-9]*_*[0-9]"


class SyncInputs(NamedTuple):
    """Inputs to a sync: statistics files and their runs' name caches."""

    files: DataFrame
    caches: DataFrame


def _scan_sync_inputs(
    spark: SparkSession,
    root: str,
    run_glob: str | None,
    world: str,
    run_id: Column,
    sync_ts: Column,
) -> SyncInputs:
    """Scan files and name caches. A run has one file per player, so `run_id` also orders them."""
    if not HadoopFiles(spark).is_folder(root):
        raise FileNotFoundError(f"No such folder: {root}")
    layout = run_glob, f"{world}/{STATS_FOLDER}", CACHE_FILE
    if arrow_root := open_with_arrow(root):
        entries = scan_on_executors(spark, arrow_root, *layout)
    else:
        entries = scan_through_hadoop(spark, root, *layout)
    run_columns = [run_id.alias("run_id"), sync_ts.alias("sync_ts")]
    name = F.col("name")
    files = entries.select(
        run_id.alias("file_id"), *run_columns, name.alias("file_name"), "body"
    )
    caches = entries.filter(F.isnull(name)).select(*run_columns, "body")
    return SyncInputs(files.filter(F.isnotnull("file_name")), caches)


def scan_world(spark: SparkSession, world_path: str, sync_ts: datetime) -> SyncInputs:
    """Scan a live world as a single run at `sync_ts`.

    Raises FileNotFoundError if the stats directory is missing.
    """
    game_dir, _, world_name = (
        HadoopFiles(spark).qualified(str(world_path)).rpartition("/")
    )
    run_id = F.lit(calendar.timegm(sync_ts.utctimetuple())).cast("long")
    return _scan_sync_inputs(
        spark, game_dir, None, world_name, run_id, timestamp_literal(sync_ts)
    )


def scan_runs(spark: SparkSession, source: str, world: str = "world") -> SyncInputs:
    """Scan all `<source>/<sync_ts>_<run_id>/` game directories, each fetched by one run.

    Raises FileNotFoundError if `source` is missing or a run has no stats directory.
    """
    run_id = F.substring_index("folder", "_", -1).cast("long")
    sync_ts = F.to_timestamp_ntz(
        F.substring_index("folder", "_", 1), F.lit(_RUN_TIME_FORMAT)
    )
    return _scan_sync_inputs(
        spark,
        HadoopFiles(spark).qualified(str(source)),
        _RUN_GLOB,
        world,
        run_id,
        sync_ts,
    )
