"""Merge valid snapshots into the store.

Any number of runs is merged in one pass, equivalent to applying their files sequentially by
`sync_ts` and `file_id`. Each player's files are first reduced to the latest value of every part
(name, document, section). Partial aggregation before the shuffle limits even a hot player to a few
rows per task. Only the resulting row per player is joined to the stored tables.

Files at or before a player's stored `last_seen` are already synced and are skipped, which makes
syncs idempotent. The `build_*_patch` functions return patches containing only the rows to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import newest
from playtally.functions.json_values import json_fingerprint, strict_variant
from playtally.model import COUNTER_KEY, FILE_ORDER, SECTIONS, Store
from playtally.operators.joins import TOMBSTONE_COLUMN, apply_patch
from playtally.operators.names import RUN_PLAYER_KEY
from playtally.operators.sequences import with_neighbours
from playtally.operators.snapshots import per_section
from playtally.session import materialize

PLAYER_SECTION_KEY = ["uuid", "section"]


def _is_unsynced(ts_col: str) -> Column:
    return F.isnull("synced_until") | (F.col(ts_col) > F.col("synced_until"))


def with_sync_watermarks(players: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Add `synced_until` if missing: the watermark up to which a player's files have been applied.

    It defaults to `last_seen`. If `last_seen` only advances on changes, pass `raw` to use the later
    of `last_seen` and the raw document's `updated_at`.
    """
    if "synced_until" in players.columns:
        return players
    if raw is None:
        return players.withColumn("synced_until", F.col("last_seen"))
    raw_watermarks = raw.select("uuid", F.col("updated_at").alias("synced_until"))
    joined = players.join(raw_watermarks, "uuid", "left")
    return joined.withColumn("synced_until", F.greatest("synced_until", "last_seen"))


def filter_unsynced(
    df: DataFrame, players: DataFrame, ts_col: str = "sync_ts"
) -> DataFrame:
    """Keep rows whose `ts_col` is after the player's sync watermark, or whose player has none."""
    watermarks = with_sync_watermarks(players).select("uuid", "synced_until")
    return (
        df.join(watermarks, "uuid", "left")
        .filter(_is_unsynced(ts_col))
        .drop("synced_until")
    )


def get_latest_parts(snapshots: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Return the latest `(sync_ts, file_id, value)` per uuid for each column in `parts`."""
    return snapshots.groupBy("uuid").agg(*(newest(part).alias(part) for part in parts))


def summarize_player_syncs(snapshots: DataFrame, names: DataFrame) -> DataFrame:
    """Return `first_sync`, `last_sync` and the latest `cached_name` for each uuid.

    `cached_name` is a `(sync_ts, file_id, value)` struct.
    """
    run_syncs = snapshots.groupBy(*RUN_PLAYER_KEY).agg(
        F.min("sync_ts").alias("first_sync"), F.max(F.struct(*FILE_ORDER)).alias("last")
    )
    return (
        run_syncs.join(names, RUN_PLAYER_KEY, "left")
        .select("uuid", "first_sync", "last.*", "name")
        .groupBy("uuid")
        .agg(
            F.min("first_sync").alias("first_sync"),
            F.max("sync_ts").alias("last_sync"),
            newest("name").alias("cached_name"),
        )
    )


def with_fingerprints(snapshots: DataFrame) -> DataFrame:
    """Add a `fingerprint` that is identical for documents with the same JSON value."""
    return snapshots.withColumn("fingerprint", json_fingerprint(F.col("body")))


def get_last_change_times(
    snapshots: DataFrame, players: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the last document change time, `changed_at`, for each uuid with unsynced files.

    `changed_at` is null if nothing changed. `snapshots` must come from `with_fingerprints`. Each
    file is compared with the previous one, and the first with the stored document, which is only
    parsed if no later file contains a change.
    """
    fingerprints = snapshots.select(
        "uuid", *FILE_ORDER, F.col("fingerprint").alias("print")
    )
    lagged = with_neighbours(
        filter_unsynced(fingerprints.distinct(), players),
        ["uuid"],
        FILE_ORDER,
        before={"previous": "print"},
    )
    per_player = lagged.groupBy("uuid").agg(
        F.max(F.when(F.col("print") != F.col("previous"), F.col("sync_ts"))).alias(
            "last_change"
        ),
        F.min(F.struct(*FILE_ORDER, "print")).alias("first"),
    )
    stored_json = F.col("stats_json")
    fingerprint_matches = json_fingerprint(stored_json).eqNullSafe(F.col("first.print"))
    matches_stored = fingerprint_matches & F.isnotnull(strict_variant(stored_json))
    changed_at = F.coalesce(
        "last_change", F.when(~matches_stored, F.col("first.sync_ts"))
    )
    return per_player.join(raw, "uuid", "left").select(
        "uuid", changed_at.alias("changed_at")
    )


def _with_stored_players(sync_summary: DataFrame, players: DataFrame) -> DataFrame:
    """Left join `summarize_player_syncs` output to stored players, keeping only unsynced rows."""
    stored_players = with_sync_watermarks(players).withColumn("is_stored", F.lit(True))
    return sync_summary.join(stored_players, "uuid", "left").filter(
        _is_unsynced("last_sync")
    )


def _merge_player_columns(df: DataFrame, change_times: DataFrame | None) -> DataFrame:
    last_seen = F.col("last_sync")
    if change_times is not None:
        df = df.join(change_times, "uuid")
        last_seen = F.coalesce("changed_at", "last_seen")
    new_name = F.when(_is_unsynced("cached_name.sync_ts"), F.col("cached_name.value"))
    first_seen = F.when(F.col("is_stored"), F.col("first_seen")).otherwise(
        F.col("first_sync")
    )
    return df.withColumns(
        {
            "name": F.coalesce(new_name, "name"),
            "first_seen": first_seen,
            "last_seen": last_seen,
        }
    )


def build_player_patch(
    players: DataFrame,
    snapshots: DataFrame,
    names: DataFrame,
    change_times: DataFrame | None = None,
) -> DataFrame:
    """Build the row to upsert for each player with unsynced files.

    Existing players keep `first_seen`, and keep their name unless a name cache provides one.
    `last_seen` advances to the latest file, or to the latest change if `change_times` (from
    `get_last_change_times`) is given.
    """
    unsynced_players = _with_stored_players(
        summarize_player_syncs(snapshots, names), players
    )
    return _merge_player_columns(unsynced_players, change_times).select(
        *players.columns
    )


def to_raw_rows(parts: DataFrame) -> DataFrame:
    """Convert the `body` struct to raw table rows, including the source `file_id`."""
    return parts.filter(F.isnotnull("body")).select(
        "uuid",
        F.col("body.value").alias("stats_json"),
        F.col("body.sync_ts").alias("updated_at"),
        "body.file_id",
    )


def build_raw_patch(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each player's latest unsynced document, verbatim to avoid data loss."""
    return filter_unsynced(
        to_raw_rows(get_latest_parts(snapshots, ["body"])), players, "updated_at"
    )


def to_section_rows(
    parts: DataFrame, sections: tuple[str, ...] = SECTIONS
) -> DataFrame:
    """Unpivot the section structs into `(uuid, section, counters, updated_at)` rows."""
    return (
        parts.select("uuid", per_section("part", sections))
        .filter(F.isnotnull("part"))
        .select(
            *PLAYER_SECTION_KEY,
            F.col("part.value").alias("counters"),
            F.col("part.sync_ts").alias("updated_at"),
        )
    )


def get_replacement_sections(
    players: DataFrame, snapshots: DataFrame, prune_missing: bool = False
) -> DataFrame:
    """Return `(uuid, section, counters, updated_at)` for each section replaced by unsynced files.

    By default each section comes from the latest file with counters for it, and missing sections
    keep their stored values. With `prune_missing`, all nine sections come from the latest file, and
    `counters` is null for any it omits.
    """
    if prune_missing:
        latest = F.max_by(F.struct("sync_ts", *SECTIONS), F.struct(*FILE_ORDER)).alias(
            "last"
        )
        latest_files = snapshots.groupBy("uuid").agg(latest).select("uuid", "last.*")
        updated_at = F.col("sync_ts").alias("updated_at")
        sections = latest_files.select("uuid", per_section("counters"), updated_at)
    else:
        sections = to_section_rows(get_latest_parts(snapshots, SECTIONS))
    return filter_unsynced(sections, players, "updated_at")


def build_counter_patch(sections: DataFrame) -> DataFrame:
    """Explode `get_replacement_sections` output into a counter patch keyed by uuid and section."""
    return sections.select(
        *PLAYER_SECTION_KEY,
        F.explode_outer("counters").alias("stat_key", "stat_value"),
        "updated_at",
    ).withColumn(TOMBSTONE_COLUMN, F.isnull("stat_key"))


def build_section_tombstones(counters: DataFrame, uuids: DataFrame) -> DataFrame:
    """Build a patch that deletes every section in `counters` for the players in `uuids`."""
    sections = (
        counters.join(uuids, "uuid", "left_semi").select(*PLAYER_SECTION_KEY).distinct()
    )
    return sections.withColumn(TOMBSTONE_COLUMN, F.lit(True))


def build_store_patches(
    players: DataFrame,
    snapshots: DataFrame,
    names: DataFrame,
    change_times: DataFrame | None = None,
    prune_missing: bool = False,
    sections: tuple[str, ...] = SECTIONS,
) -> Store:
    """Build the player, raw and counter patches from one shared aggregation of the snapshots.

    See `build_player_patch`, `build_raw_patch` and `build_counter_patch`.
    """
    parts = get_latest_parts(snapshots, ["body", *sections]).join(
        summarize_player_syncs(snapshots, names), "uuid"
    )
    parts = materialize(_with_stored_players(parts, players))
    section_rows = parts.select(
        "uuid", "synced_until", "body.*", per_section("part", sections)
    )
    if prune_missing:
        in_latest_file = F.col("part").dropFields("value") == F.struct(*FILE_ORDER)
        counters = F.when(in_latest_file, F.col("part.value"))
        updated_at = F.col("sync_ts")
    else:
        section_rows = section_rows.filter(
            F.isnotnull("part") & _is_unsynced("part.sync_ts")
        )
        counters = F.col("part.value")
        updated_at = F.col("part.sync_ts")
    return Store(
        _merge_player_columns(parts, change_times).select(
            *players.drop("synced_until").columns
        ),
        to_raw_rows(parts).drop("file_id"),
        build_counter_patch(
            section_rows.withColumns({"counters": counters, "updated_at": updated_at})
        ),
    )


def upsert_players(
    players: DataFrame,
    snapshots: DataFrame,
    names: DataFrame,
    change_times: DataFrame | None = None,
) -> DataFrame:
    """Upsert the rows from `build_player_patch` and return the full players table."""
    patch = materialize(build_player_patch(players, snapshots, names, change_times))
    return apply_patch(players, patch, ["uuid"])


def upsert_raw(raw: DataFrame, players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert the rows from `build_raw_patch` and return the full raw table.

    `file_id` is null for rows that were not upserted.
    """
    stored_raw = raw.withColumn("file_id", F.lit(None).cast("long"))
    return apply_patch(
        stored_raw, materialize(build_raw_patch(players, snapshots)), ["uuid"]
    )


def replace_sections(
    counters: DataFrame,
    players: DataFrame,
    snapshots: DataFrame,
    prune_missing: bool = False,
) -> DataFrame:
    """Overwrite the sections from `get_replacement_sections` and return the full counters table.

    Sections are replaced in full, so keys may be deleted and values may decrease.
    """
    sections = materialize(get_replacement_sections(players, snapshots, prune_missing))
    merge_key = ["uuid"] if prune_missing else PLAYER_SECTION_KEY
    return apply_patch(counters, build_counter_patch(sections), merge_key)


def diff_counters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return counters that differ between two tables, with `change`, `old_value` and `new_value`.

    `change` is `insert`, `delete` or `update`. Other columns of either table pass through.
    """
    old = old.withColumnRenamed("stat_value", "old_value").withColumn(
        "in_old", F.lit(True)
    )
    new = new.withColumnRenamed("stat_value", "new_value").withColumn(
        "in_new", F.lit(True)
    )
    change_type = (
        F.when(F.isnull("in_old"), "insert")
        .when(F.isnull("in_new"), "delete")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "update")
    )
    joined = old.join(new, list(COUNTER_KEY), "full").withColumn("change", change_type)
    return joined.filter(F.isnotnull("change")).drop("in_old", "in_new")


def build_change_feed(
    counters: DataFrame, players: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that `replace_sections` would apply to `counters`."""
    sections = materialize(get_replacement_sections(players, snapshots))
    replacement_times = sections.select(
        *PLAYER_SECTION_KEY, F.col("updated_at").alias("replaced_at")
    )
    old_counters = counters.select(*COUNTER_KEY, "stat_value").join(
        replacement_times, PLAYER_SECTION_KEY
    )
    changed_at = F.coalesce("updated_at", "replaced_at").alias("changed_at")
    return diff_counters(old_counters, build_counter_patch(sections)).select(
        *COUNTER_KEY, "change", "old_value", "new_value", changed_at
    )


def apply_change_feed(counters: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Apply a single batch from `build_change_feed` to a replica of the counters table."""
    patch = change_feed.select(
        *COUNTER_KEY,
        F.col("new_value").alias("stat_value"),
        F.col("changed_at").alias("updated_at"),
        (F.col("change") == "delete").alias(TOMBSTONE_COLUMN),
    )
    return apply_patch(counters, patch, COUNTER_KEY)
