"""Streaming sync of fetched files into the store.

Unlike the batch sync, it handles late-arriving files. It tracks the source file of each part of a
player's data (name, document and each section), and a file only overwrites parts written by an
older file. The final store is therefore independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.model import (
    LONG,
    NAMESPACE,
    SECTIONS,
    TEXT,
    TIME,
    Store,
    TableNames,
    schema_of,
)
from playtally.operators import merge
from playtally.operators.names import get_cached_names
from playtally.operators.snapshots import (
    only_valid,
    parse_snapshots,
    get_rejected_files,
)
from playtally.session import materialize
from playtally.sources.commits import ADDED_SECTIONS, Draft, Table, TableFolder
from playtally.sources.store import (
    PLAYERS,
    QUARANTINE,
    frames_by_table,
    set_table_names,
    read_store,
)
from playtally.sources.tables import repartition_by_text_size
from playtally.streaming.batches import (
    UNKNOWN_FILE,
    commit_each_batch,
    filter_to_batch_range,
)

# The parts tracked for each player in addition to the sections.
_NAME_AND_BODY = ("cached_name", "body")

# The source file's `(sync_ts, file_id)` for each player and stored part.
_LINEAGE_SCHEMA = schema_of(sync_ts=TIME, file_id=LONG)
LINEAGE = Table(
    "origins",
    schema_of(
        uuid=TEXT,
        origin=schema_of(**dict.fromkeys(_NAME_AND_BODY + SECTIONS, _LINEAGE_SCHEMA)),
    ),
    key=("uuid",),
    bucketed=True,
)


def _infer_lineage(store: Store, stored_lineage: DataFrame) -> DataFrame:
    """Infer best-effort lineage from the timestamps of a store that another job has modified."""
    tracked_parts = stored_lineage.schema["origin"].dataType.names

    def infer_part_lineage(part: str, ts: Column) -> Column:
        recorded = (
            F.col("origin")[part]
            if part in tracked_parts
            else F.lit(None).cast(_LINEAGE_SCHEMA)
        )
        fallback = F.struct(ts.alias("sync_ts"), F.lit(UNKNOWN_FILE).alias("file_id"))
        return F.when(recorded["sync_ts"] == ts, recorded).when(
            F.isnotnull(ts), fallback
        )

    last_seen = F.col("last_seen")
    is_unchanged = F.col("origin.body.sync_ts") == last_seen
    name_ts = F.coalesce(
        F.when(is_unchanged, F.col("origin.cached_name.sync_ts")), last_seen
    )
    timestamps = {
        "cached_name": F.when(F.isnotnull("name"), name_ts),
        "body": last_seen,
    }
    timestamps |= {section: F.col(section) for section in store.sections}
    lineage_fields = (
        infer_part_lineage(part, ts).alias(part) for part, ts in timestamps.items()
    )
    section_pivot = store.counters.groupBy("uuid").pivot(
        "section", list(store.sections)
    )
    return (
        store.players.join(section_pivot.agg(F.max("updated_at")), "uuid", "full")
        .join(stored_lineage, "uuid", "left")
        .select("uuid", F.struct(*lineage_fields).alias("origin"))
    )


@cache
def _if_newer(part: str) -> Column:
    """Return the incoming part, or null if the stored one came from the same or a newer file."""
    stored_version = F.col("origin")[part]
    return F.when(
        F.isnull(stored_version) | (F.col(part).dropFields("value") > stored_version),
        F.col(part),
    )


@cache
def _updated_lineage(part: str) -> Column:
    return F.coalesce(F.col(part).dropFields("value"), F.col("origin")[part]).alias(
        part
    )


def _select_newer_parts(
    valid_snapshots: DataFrame, names: DataFrame, txn: Draft
) -> DataFrame:
    """Return the stored row, lineage and any newer parts for each player in the batch."""
    return (
        merge.get_latest_parts(valid_snapshots, ["body", *txn.sections()])
        .join(merge.summarize_player_syncs(valid_snapshots, names), "uuid")
        .join(txn.read_players(LINEAGE, valid_snapshots), "uuid", "left")
        .join(txn.read_players(PLAYERS, valid_snapshots), "uuid", "left")
        .withColumns(
            {part: _if_newer(part) for part in _NAME_AND_BODY + txn.sections()}
        )
    )


def _build_patches(updates: DataFrame, txn: Draft) -> dict[Table, DataFrame]:
    player_columns = (txn.schema(PLAYERS) or PLAYERS.schema).names
    sections = txn.sections()
    players = updates.withColumns(
        {
            "name": F.coalesce("cached_name.value", "name"),
            "first_seen": F.least("first_seen", "first_sync"),
            "last_seen": F.greatest("last_seen", "last_sync"),
        }
    )
    changes = Store(
        players.select(*player_columns),
        merge.to_raw_rows(updates).drop("file_id"),
        merge.build_counter_patch(merge.to_section_rows(updates, sections)),
    )
    lineage = F.struct(*map(_updated_lineage, _NAME_AND_BODY + sections)).alias(
        "origin"
    )
    return {**frames_by_table(changes), LINEAGE: updates.select("uuid", lineage)}


def sync_stream(
    files: DataFrame,
    read_caches: Callable[[], DataFrame],
    folder: TableFolder,
    namespace: str = NAMESPACE,
    table_names: TableNames | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a stream of fetched files into the store in `folder`, one commit per micro-batch.

    `read_caches` is called for every batch to pick up newly arrived name caches.
    A file that arrives before its run's cache is merged without a name. Sections added by a
    rebuild are also updated, starting with the next batch.
    """

    def parse_batch(batch: DataFrame, txn: Draft) -> DataFrame:
        return parse_snapshots(
            repartition_by_text_size(batch), namespace, txn.notes.get(ADDED_SECTIONS)
        )

    def process_batch(snapshots: DataFrame, txn: Draft) -> None:
        if txn.notes.get("origins_of_version", 0) != txn.version - 1:
            txn.replace(LINEAGE, _infer_lineage(read_store(txn), txn.read(LINEAGE)))
        names = get_cached_names(
            filter_to_batch_range(read_caches(), snapshots, "run_id")
        )
        updates = materialize(_select_newer_parts(only_valid(snapshots), names, txn))
        rejected = get_rejected_files(snapshots)
        txn.write(patch={**_build_patches(updates, txn), QUARANTINE: rejected})
        set_table_names(txn, table_names)
        txn.notes["origins_of_version"] = txn.version

    return commit_each_batch(files, folder, process_batch, every, prepare=parse_batch)
