"""Sync job that ingests fetched files into the store in a single commit."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.time import utc_now
from playtally.jobs.maintenance import get_table_upgrades
from playtally.model import NAMESPACE, Store, TableNames
from playtally.operators import merge
from playtally.operators.joins import sized_for_join, union_all
from playtally.operators.leaderboards import BOARD_SIZE, all_leaderboards
from playtally.operators.names import get_cached_names
from playtally.operators.quality import outcome_counts
from playtally.operators.snapshots import (
    RULE_VIOLATION_STATUSES,
    VALID,
    only_valid,
    parse_snapshots,
    get_rejected_files,
)
from playtally.session import cached, min_shuffle_partitions
from playtally.sources.commits import ADDED_SECTIONS, Commit, Table, TableFolder
from playtally.sources.store import (
    COUNTERS,
    PLAYERS,
    QUARANTINE,
    RAW,
    frames_by_table,
    set_table_names,
    read_store,
    size_shuffles_for_stores,
)
from playtally.sources.tables import (
    repartition_by_text_size,
    small_splits,
    estimate_text_partitions,
)
from playtally.sources.worlds import scan_runs, scan_world

log = logging.getLogger(__name__)

FAILED_RUNS = Table(
    "failed_runs",
    "run_id long, file_id long, file_name string, status string",
    key=("run_id", "file_id", "file_name"),
)
LEADERBOARDS = Table(
    "leaderboards",
    "board string, position long, uuid string, name string, total long, unique_keys long,"
    " last_seen timestamp_ntz",
)

# Status assigned in strict mode to the valid files of a failed run.
WITHHELD = "withheld"

# Commit metadata flag set once a sync uses `seen_on_change`: `last_seen` may then lag the files.
_LAST_SEEN_LAGS = "last_seen_lags"


@dataclass(frozen=True)
class SyncOptions:
    """Options that control how files are merged into the store.

    namespace: prefix of the section names in the documents.
    table_names: table names exposed to readers; None keeps the store's current names.
    strict: reject an entire run if it contains a `bad_shape` or `out_of_range` file.
    prune_missing: also delete sections that are missing from a player's latest file.
    seen_on_change: update `last_seen` only when the document changed, so that it reflects when the
        player last played rather than when their file was last fetched.
    """

    namespace: str = NAMESPACE
    table_names: TableNames | None = None
    strict: bool = False
    prune_missing: bool = False
    seen_on_change: bool = False


@dataclass(frozen=True)
class FileCounts:
    """Distinct file counts for a sync: valid, quarantined, non-statistics and from failed runs."""

    processed: int
    skipped: int
    ignored: int
    withheld: int


@dataclass(frozen=True)
class SyncResult:
    """The commit created by a sync and its file counts by outcome."""

    commit: Commit
    files: FileCounts


def compute_store_changes(
    commit: Commit,
    snapshots: DataFrame,
    caches: DataFrame,
    options: SyncOptions = SyncOptions(),
) -> Store:
    """Compute store patches from valid snapshots. Normally only the players table is read."""
    players = commit.read_players(PLAYERS, snapshots)
    changed_at = None
    sections = commit.sections()
    if options.seen_on_change or commit.notes.get(_LAST_SEEN_LAGS):
        raw = commit.read_players(RAW, snapshots)
        players = merge.with_sync_watermarks(players, raw)
        if options.seen_on_change:
            changed_at = merge.get_last_change_times(
                merge.with_fingerprints(snapshots), players, raw
            )
    names = get_cached_names(caches, estimate_text_partitions(caches))
    changes = merge.build_store_patches(
        players, snapshots, names, changed_at, options.prune_missing, sections
    )
    if not options.prune_missing:
        return changes
    untracked_counters = commit.read(COUNTERS).filter(~F.col("section").isin(*sections))
    tombstones = merge.build_section_tombstones(untracked_counters, changes.raw)
    return replace(changes, counters=union_all([changes.counters, tombstones]))


def _withhold_runs(snapshots: DataFrame, violations: DataFrame) -> DataFrame:
    failed = sized_for_join(
        violations.select("run_id", F.lit(True).alias("failed")).distinct()
    )
    status = F.when(F.col("failed") & (F.col("status") == VALID), WITHHELD)
    flagged = snapshots.join(failed, "run_id", "left")
    return flagged.withColumn("status", status.otherwise(F.col("status"))).drop(
        "failed"
    )


def _count_files(snapshots: DataFrame) -> FileCounts:
    files = snapshots.select(*QUARANTINE.key, "status").distinct()
    withheld_count = F.count_if(F.col("status") == WITHHELD)
    return FileCounts(*files.agg(*outcome_counts(), withheld_count).first())


@contextmanager
def _cached_snapshots(
    files: DataFrame, namespace: str, added_sections: Mapping[str, str] | None
) -> Iterator[DataFrame]:
    """Parse and cache snapshots, keeping partition size independent of the number of files.

    Shuffles inside the block use at least as many partitions, so merge tasks stay bounded too.
    """
    with ExitStack() as stack:
        with small_splits(files.sparkSession):
            parsed = stack.enter_context(
                cached(
                    parse_snapshots(
                        repartition_by_text_size(files), namespace, added_sections
                    )
                )
            )
            # Input splits are planned when the scan first runs, so trigger it inside this block.
            num_partitions = parsed.select(F.spark_partition_id()).distinct().count()
        with min_shuffle_partitions(files.sparkSession, num_partitions):
            yield parsed


def sync_files(
    files: DataFrame,
    caches: DataFrame,
    folder: TableFolder,
    options: SyncOptions = SyncOptions(),
) -> SyncResult:
    """Validate fetched files, resolve player names and merge the data into the store in `folder`.

    Missing tables and columns are created, and invalid files go to the `QUARANTINE` table. Files
    are parsed once, only changed rows are written, and the commit is atomic: a failure leaves the
    store unchanged, so the sync is safe to retry.
    """
    txn = folder.begin()
    txn.write(replace=get_table_upgrades(txn, utc_now()))
    added_sections = txn.notes.get(ADDED_SECTIONS)
    with _cached_snapshots(files, options.namespace, added_sections) as parsed:
        snapshots = parsed
        if options.strict:
            violations = parsed.filter(F.col("status").isin(*RULE_VIOLATION_STATUSES))
            txn.patch(
                FAILED_RUNS, violations.select(*FAILED_RUNS.key, "status").distinct()
            )
            snapshots = _withhold_runs(parsed, violations)
        counts = _count_files(snapshots)
        changes = compute_store_changes(txn, only_valid(snapshots), caches, options)
        txn.write(
            patch={**frames_by_table(changes), QUARANTINE: get_rejected_files(parsed)}
        )
    set_table_names(txn, options.table_names)
    txn.notes["last_sync"] = asdict(counts)
    if options.seen_on_change:
        txn.notes[_LAST_SEEN_LAGS] = True
    commit = txn.commit()
    log.info("Committed version %d of %s: %s", commit.version, folder.location, counts)
    return SyncResult(commit, counts)


def sync_world(
    world: str,
    folder: TableFolder,
    options: SyncOptions = SyncOptions(),
    sync_ts: datetime | None = None,
) -> SyncResult:
    """Sync a live world folder as a single run at `sync_ts` (default: now)."""
    return sync_files(
        *scan_world(folder.spark, world, sync_ts or utc_now()), folder, options
    )


def sync_run_folders(
    source: str,
    folder: TableFolder,
    options: SyncOptions = SyncOptions(),
    world: str = "world",
) -> SyncResult:
    """Sync the fetched game folders of all runs under `source`; see `worlds.scan_runs`."""
    return sync_files(*scan_runs(folder.spark, source, world), folder, options)


def publish_leaderboards(
    store: Commit, target: TableFolder, size: int = BOARD_SIZE
) -> Commit:
    """Overwrite `LEADERBOARDS` with the three leaderboards computed from one store commit."""
    txn = target.begin()
    with size_shuffles_for_stores(store):
        txn.replace(LEADERBOARDS, all_leaderboards(read_store(store), size))
    txn.notes["leaderboards_of_version"] = store.version
    return txn.commit()
