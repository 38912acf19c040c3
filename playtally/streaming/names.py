"""Enrich a stream of files with player names from a stream of name caches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.model import NAMESPACE
from playtally.operators.joins import union_all
from playtally.operators.names import parse_cache_entries, last_entries, resolve_names
from playtally.operators.snapshots import parse_valid_snapshots
from playtally.sources.commits import Draft, Table, TableFolder
from playtally.streaming.batches import commit_each_batch, filter_to_batch_range

NAMED_FILES = Table(
    "named_files",
    "run_id long, uuid string, file_id long, sync_ts timestamp_ntz, name string",
    key=("file_id", "run_id"),
)
NAMES = Table("names", "run_id long, uuid string, name string")

_FILE_COLUMNS = ("run_id", "uuid", "file_id", "sync_ts")


def name_files(
    files: DataFrame,
    caches: DataFrame,
    folder: TableFolder,
    namespace: str = NAMESPACE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `NAMED_FILES`: every valid file with the player name from its run's cache.

    A file is written immediately, with a null name if its cache hasn't arrived, and updated when it
    does. Unlike a stream-stream outer join, which needs a watermark, this never drops a late cache.
    """

    def process_batch(batch: DataFrame, txn: Draft) -> None:
        is_file = F.isnotnull("file_id")
        new_files = batch.filter(is_file).select(*_FILE_COLUMNS)
        cache_entries = batch.filter(~is_file)
        new_names = (
            last_entries(cache_entries).drop("sync_ts").filter(F.isnotnull("name"))
        )
        names = (
            filter_to_batch_range(txn.read(NAMES), new_files, "run_id")
            .union(new_names)
            .distinct()
        )
        unmatched = filter_to_batch_range(
            txn.read(NAMED_FILES), cache_entries, "run_id"
        ).filter(F.isnull("name"))
        newly_matched = unmatched.join(
            new_names, ["run_id", "uuid"], "left_semi"
        ).select(*_FILE_COLUMNS)
        named_files = resolve_names(newly_matched.union(new_files).distinct(), names)
        txn.write(patch={NAMED_FILES: named_files, NAMES: new_names})

    combined = union_all(
        [
            parse_valid_snapshots(files, namespace).select(*_FILE_COLUMNS),
            parse_cache_entries(caches),
        ]
    )
    return commit_each_batch(combined, folder, process_batch, every)
