"""The persistent store: players, raw documents and counters in one `TableFolder`."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from playtally.model import (
    COUNTERS_SCHEMA,
    PLAYERS_SCHEMA,
    RAW_SCHEMA,
    Store,
    TableNames,
)
from playtally.session import run_concurrently, min_shuffle_partitions
from playtally.sources.commits import Commit, Draft, Table, TableFolder

# Player lookups use buckets and Bloom filters; stat lookups use section partitions and sort order.
PLAYERS = Table(
    "players", PLAYERS_SCHEMA, key=("uuid",), bucketed=True, order=("uuid",)
)
RAW = Table("raw", RAW_SCHEMA, key=("uuid",), bucketed=True, order=("uuid",))
COUNTERS = Table(
    "counters",
    COUNTERS_SCHEMA,
    key=("uuid", "section"),
    by_section=True,
    bucketed=True,
    order=("stat_key", "uuid"),
)
STORE_TABLES = (PLAYERS, RAW, COUNTERS)

QUARANTINE = Table(
    "quarantine",
    "file_id long, run_id long, sync_ts timestamp_ntz, file_name string, status string,"
    " body string",
    key=("file_id", "sync_ts", "file_name"),
)


def frames_by_table(store: Store) -> dict[Table, DataFrame]:
    """Map each of the store's three tables to its DataFrame."""
    return {PLAYERS: store.players, RAW: store.raw, COUNTERS: store.counters}


def read_store(commit: Commit) -> Store:
    """Read the store as of `commit`. Missing tables are empty and have their declared schemas."""
    return Store(*map(commit.read, STORE_TABLES), commit.sections())


def size_shuffles_for_stores(*commits: Commit) -> AbstractContextManager[None]:
    """Temporarily use enough shuffle partitions for the largest store table in `commits`."""
    num_partitions = max(
        commit.pieces(table) for commit in commits for table in STORE_TABLES
    )
    return min_shuffle_partitions(commits[0].spark, num_partitions)


def get_table_names(commit: Commit) -> TableNames:
    """Return the store's most recently configured table names."""
    return TableNames(**commit.notes.get("table_names", {}))


def set_table_names(txn: Draft, names: TableNames | None) -> None:
    """Record the table names exposed to readers. Passing None keeps the current names."""
    if names is not None:
        txn.notes["table_names"] = asdict(names)


def read_tables(commit: Commit) -> dict[str, DataFrame]:
    """Return the eleven tables by configured name. Each section table scans only its own files."""
    return read_store(commit).tables(get_table_names(commit))


def save_store(
    folder: TableFolder, store: Store, names: TableNames | None = None
) -> Commit:
    """Overwrite all three tables in one atomic commit."""
    txn = folder.begin()
    txn.write(replace=frames_by_table(store))
    set_table_names(txn, names)
    return txn.commit()


def init_store_from_parquet(
    folder: TableFolder,
    players: str | None = None,
    raw: str | None = None,
    counters: str | None = None,
) -> Commit:
    """Initialize a store from existing Parquet tables without copying or modifying them.

    If `folder` already contains a store, return its latest commit unchanged.
    """
    latest_commit = folder.open()
    if latest_commit.version:
        return latest_commit
    txn = folder.begin()
    sources = [
        (table, path)
        for table, path in zip(STORE_TABLES, (players, raw, counters))
        if path
    ]
    run_concurrently(folder.spark, [partial(txn.adopt, *source) for source in sources])
    return txn.commit()
