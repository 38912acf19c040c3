"""Store maintenance jobs: upgrade, compact, rebuild, delete, rekey, archive and import."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.model import FILES_SCHEMA, NAMESPACE, SECTIONS
from playtally.operators import accounts, legacy
from playtally.operators.activity import INACTIVE_DAYS, is_dormant
from playtally.operators.joins import (
    TOMBSTONE_COLUMN,
    apply_patch,
    sized_for_join,
    union_all,
)
from playtally.operators.snapshots import (
    VALID,
    only_valid,
    parse_documents,
    per_section,
)
from playtally.session import cached, materialize, run_concurrently
from playtally.sources.commits import ADDED_SECTIONS, Commit, Draft, Table, TableFolder
from playtally.sources.store import (
    COUNTERS,
    PLAYERS,
    STORE_TABLES,
    frames_by_table,
    set_table_names,
    read_store,
    size_shuffles_for_stores,
    get_table_names,
)

UUID_CHANGES = Table("uuid_changes", "old_uuid string, new_uuid string, reason string")
REJECTED_IMPORTS = Table(
    "rejected_imports",
    "table_name string, uuid string, name string, reason string, section string, stat_key string,"
    " stat_value long",
)
UNUSABLE_DOCUMENTS = Table("unusable_documents", "uuid string, status string")

# Names already used by parsed file columns, player columns and the store's folders.
_RESERVED_NAMES = {
    *SECTIONS,
    *PLAYERS.schema.names,
    *FILES_SCHEMA.names,
    *("status", "plain", "updated_at", "changed_at", "origin", "other"),
    *("cached_name", "first_sync", "last_sync", "synced_until", "is_stored"),
}


def get_table_upgrades(commit: Commit, run_ts: datetime) -> dict[Table, DataFrame]:
    """Map each stored table with missing columns to its rows after a schema upgrade at `run_ts`."""
    upgrades = {}
    for table in STORE_TABLES:
        stored = commit.schema(table)
        if stored is not None and set(table.schema.names) - {
            n.lower() for n in stored.names
        }:
            upgrades[table] = legacy.add_missing_columns(
                commit.read(table), table.schema, run_ts
            )
    return upgrades


def upgrade_store(folder: TableFolder, run_ts: datetime) -> Commit:
    """Add missing tables and columns to an older store, preserving existing rows and columns."""
    txn = folder.begin()
    new_tables = {
        table: txn.read(table) for table in STORE_TABLES if txn.schema(table) is None
    }
    upgrades = new_tables | get_table_upgrades(txn, run_ts)
    if not upgrades:
        return folder.open()
    txn.write(replace=upgrades)
    return txn.commit()


def compact_store(folder: TableFolder) -> Commit:
    """Compact all patches into the three base tables, so reports can read them without a join."""
    txn = folder.begin()
    txn.write(replace=frames_by_table(read_store(txn)))
    return txn.commit()


def rebuild_counters(
    folder: TableFolder,
    added: Mapping[str, str] | None = None,
    namespace: str = NAMESPACE,
) -> Commit:
    """Recompute all counters from the stored raw documents, without fetching any files.

    `added` maps extra sections, beyond the nine built-in ones, to their `stats` members; None keeps
    the store's setting. They get their own tables and are updated by every sync. Players with an
    invalid document keep their existing counters and are recorded in `UNUSABLE_DOCUMENTS`.
    """
    txn = folder.begin()
    added = dict(txn.notes.get(ADDED_SECTIONS, {}) if added is None else added)
    for section in added:
        if section in _RESERVED_NAMES or not re.fullmatch("[a-z][a-z0-9_]*", section):
            raise ValueError(f"A new section can't be called {section!r}")
    txn.notes[ADDED_SECTIONS] = added
    store = read_store(txn)
    documents = store.raw.select(
        "uuid", "updated_at", F.col("stats_json").alias("body")
    )
    with cached(parse_documents(documents, namespace, added).drop("body")) as parsed:
        valid = only_valid(parsed)
        exploded = F.explode("counters").alias("stat_key", "stat_value")
        sections = valid.select(
            "uuid", "updated_at", per_section("counters", store.sections)
        )
        rebuilt_counters = sections.select("uuid", "section", exploded, "updated_at")
        unchanged_counters = store.counters.join(
            valid.select("uuid"), "uuid", "left_anti"
        )
        invalid = parsed.filter(F.col("status") != VALID).select("uuid", "status")
        txn.replace(UNUSABLE_DOCUMENTS, invalid)
        txn.replace(COUNTERS, union_all([unchanged_counters, rebuilt_counters]))
    return txn.commit()


def _rewrite_without(txn: Draft, uuids: DataFrame) -> None:
    remaining = read_store(txn).map(lambda df: df.join(uuids, "uuid", "left_anti"))
    txn.write(replace=frames_by_table(remaining))


def delete_players(folder: TableFolder, requests: DataFrame) -> Commit:
    """Hard-delete the players whose `uuid` is in `requests`, with their raw documents and counters.

    Tables are rewritten rather than patched, so no data file in the new version contains the rows.
    """
    txn = folder.begin()
    with size_shuffles_for_stores(txn):
        _rewrite_without(txn, sized_for_join(requests.select("uuid").distinct()))
    return txn.commit()


def rekey_players(
    folder: TableFolder, uuid_changes: DataFrame, run_ts: datetime
) -> Commit:
    """Remap player uuids across all their rows, rejecting collisions. Changes are not transitive.

    This run's changes are recorded in `UUID_CHANGES`, with a reason for each rejected one.
    """
    txn = folder.begin()
    store = read_store(txn)
    txn.replace(UUID_CHANGES, accounts.validate_uuid_changes(store, uuid_changes))
    valid_changes = txn.read(UUID_CHANGES).filter(F.isnull("reason"))
    txn.write(
        patch=frames_by_table(
            accounts.build_rekey_patches(store, valid_changes, run_ts)
        )
    )
    return txn.commit()


def _begin_drafts(live: TableFolder, archive: TableFolder) -> tuple[Draft, Draft]:
    if live.location == archive.location:
        raise ValueError("The archive must lie apart from the live store")
    return live.begin(), archive.begin()


def archive_inactive_players(
    live: TableFolder, archive: TableFolder, as_of: datetime, days: int = INACTIVE_DAYS
) -> tuple[Commit, Commit]:
    """Archive players inactive for more than `days` and return the (live, archive) commits.

    Previously archived players keep their archived `first_seen`, plus any name or section missing
    from the live store. The archive is committed first, so a failure between the two commits leaves
    the rows in both stores, and the next run completes the move.
    """
    live_txn, archive_txn = _begin_drafts(live, archive)
    store = read_store(live_txn)
    uuids = sized_for_join(store.players.filter(is_dormant(as_of, days)).select("uuid"))
    inactive = store.of_players(uuids)
    backfill = accounts.build_restore_patches(inactive, read_store(archive_txn)).players
    upserts = frames_by_table(
        replace(inactive, players=apply_patch(inactive.players, backfill, PLAYERS.key))
    )
    set_table_names(archive_txn, get_table_names(live_txn))
    writes = [
        lambda: archive_txn.write(patch=upserts),
        lambda: _rewrite_without(live_txn, uuids),
    ]
    with size_shuffles_for_stores(live_txn, archive_txn):
        run_concurrently(live.spark, writes)
    archive_commit = archive_txn.commit()
    return live_txn.commit(), archive_commit


def restore_returning_players(
    live: TableFolder, archive: TableFolder
) -> tuple[Commit, Commit]:
    """Unarchive players who have reappeared in a sync and return the (live, archive) commits.

    Restores their `first_seen` and backfills any missing name, document or section. The live store
    is committed first, so a failure between the two commits loses no data.
    """
    live_txn, archive_txn = _begin_drafts(live, archive)
    live_store, archive_store = read_store(live_txn), read_store(archive_txn)
    returning_players = archive_store.players.join(
        live_store.players, "uuid", "left_semi"
    )
    with size_shuffles_for_stores(live_txn, archive_txn):
        uuids = sized_for_join(returning_players.select("uuid"))
    live_store, archive_store = live_store.of_players(uuids), archive_store.of_players(
        uuids
    )
    upserts = frames_by_table(accounts.build_restore_patches(live_store, archive_store))
    tombstones = {
        table: df.select(*table.key)
        .distinct()
        .withColumn(TOMBSTONE_COLUMN, F.lit(True))
        for table, df in frames_by_table(archive_store).items()
        if archive_txn.schema(table)
    }
    writes = [
        lambda: live_txn.write(patch=upserts),
        lambda: archive_txn.write(patch=tombstones),
    ]
    with size_shuffles_for_stores(live_txn, archive_txn):
        run_concurrently(live.spark, writes)
    return live_txn.commit(), archive_txn.commit()


def import_dump(
    folder: TableFolder,
    dump_players: DataFrame,
    dump_counters: DataFrame,
    run_ts: datetime,
) -> Commit:
    """Insert new players from a legacy store's dump. Existing players are never modified.

    Rows that fail validation are written to `REJECTED_IMPORTS`.
    """
    txn = folder.begin()
    store = read_store(txn)
    players = materialize(
        legacy.get_importable_players(dump_players, store.players, run_ts)
    )
    uuids = sized_for_join(players.select("uuid"))
    counters = legacy.build_counter_import_patch(
        dump_counters, uuids, store.counters, run_ts
    )
    rejected = legacy.get_rejected_rows(dump_players, dump_counters)
    txn.write(
        replace={REJECTED_IMPORTS: rejected},
        patch={PLAYERS: players, COUNTERS: counters},
    )
    return txn.commit()
