"""Account uuid changes, archive restores and account linking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import sum_or_zero
from playtally.functions.time import timestamp_literal
from playtally.model import Store
from playtally.operators.graphs import connected_components, resolve_chains
from playtally.operators.joins import (
    TOMBSTONE_COLUMN,
    join_aggregate,
    split_by_key_bitmap,
    sized_for_join,
    union_all,
)
from playtally.operators.names import shared_names
from playtally.session import materialize

TARGET_TAKEN = "target_taken"
TARGET_CONTESTED = "target_contested"


def get_latest_uuid_changes(uuid_changes: DataFrame) -> DataFrame:
    """Return the latest `(old_uuid, new_uuid)` per old uuid, ignoring no-ops and null uuids."""
    return (
        uuid_changes.filter(F.col("old_uuid") != F.col("new_uuid"))
        .groupBy("old_uuid")
        .agg(
            F.max_by("new_uuid", F.struct("changed_at", "change_id")).alias("new_uuid")
        )
    )


def validate_uuid_changes(store: Store, uuid_changes: DataFrame) -> DataFrame:
    """Return the latest uuid changes for stored players, with a `reason` on rejected changes.

    A change is rejected if its target exists anywhere in the store or is another change's target.
    """
    changes = materialize(
        get_latest_uuid_changes(uuid_changes).join(
            store.players.select(F.col("uuid").alias("old_uuid")),
            "old_uuid",
            "left_semi",
        )
    )
    stored = union_all(
        t.select("uuid") for t in (store.players, store.raw, store.counters)
    )
    all_uuids = stored.select(
        F.col("uuid").alias("new_uuid"), F.lit(True).alias("is_stored")
    ).union(changes.select("new_uuid", F.lit(False)))
    reason = F.when(F.bool_or("is_stored"), TARGET_TAKEN).when(
        F.count("*") > 1, TARGET_CONTESTED
    )
    conflicts = (
        all_uuids.groupBy("new_uuid")
        .agg(F.when(~F.every("is_stored"), reason).alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    validated = join_aggregate(changes, conflicts, ["new_uuid"], "left")
    return validated.select("old_uuid", "new_uuid", "reason")


def build_rekey_patches(
    store: Store, uuid_mapping: DataFrame, seen_at: datetime
) -> Store:
    """Build patches that rekey rows from `old_uuid` to `new_uuid` and update `last_seen`."""
    uuid_mapping = sized_for_join(
        uuid_mapping.select(F.col("old_uuid").alias("uuid"), "new_uuid")
    )
    patch_uuid = F.when(F.col(TOMBSTONE_COLUMN), F.col("uuid")).otherwise(
        F.col("new_uuid")
    )

    def build_patch(table: DataFrame) -> DataFrame:
        candidates, _ = split_by_key_bitmap(table, uuid_mapping, "uuid")
        patch = candidates.join(uuid_mapping, "uuid").withColumn(
            TOMBSTONE_COLUMN, F.explode(F.lit([True, False]))
        )
        return patch.withColumn("uuid", patch_uuid).select(
            *table.columns, TOMBSTONE_COLUMN
        )

    updated_players = store.players.withColumn("last_seen", timestamp_literal(seen_at))
    return Store(
        build_patch(updated_players),
        build_patch(store.raw),
        build_patch(store.counters),
    )


def build_restore_patches(live: Store, archived: Store) -> Store:
    """Build patches that backfill players' `live` rows from their `archived` rows."""
    archived_players = archived.players.select("uuid", "name", "first_seen").toDF(
        "uuid", "then", "since"
    )
    players = live.players.join(archived_players, "uuid").withColumns(
        {"name": F.coalesce("name", "then"), "first_seen": F.col("since")}
    )
    return Store(
        players.select(*live.players.columns),
        archived.raw.join(live.raw, "uuid", "left_anti"),
        archived.counters.join(live.counters, ["uuid", "section"], "left_anti"),
    )


def resolve_uuid_chains(uuid_changes: DataFrame) -> DataFrame:
    """Return each changed uuid's `final_uuid` and `hops`, both null if the chain is `cyclic`."""
    terminates = F.col("ends")
    return resolve_chains(
        get_latest_uuid_changes(uuid_changes).toDF("source", "target")
    ).select(
        F.col("source").alias("old_uuid"),
        F.when(terminates, F.col("target")).alias("final_uuid"),
        F.when(terminates, F.col("hops")).alias("hops"),
        (~terminates).alias("cyclic"),
    )


def linked_accounts(store: Store, uuid_changes: DataFrame) -> DataFrame:
    """Return every account with its group's smallest uuid, size and total blocks mined.

    Accounts are linked by any uuid change or a shared name. Accounts sharing a name are linked to
    one representative, which gives the same connected components as linking every pair.
    """
    change_edges = uuid_changes.select("old_uuid", "new_uuid").toDF("a", "b")
    name_edges = shared_names(store.players).select("uuid", "group_uuid")
    labels = connected_components(change_edges.union(name_edges)).toDF("uuid", "label")
    mined = (
        store.section("mined").groupBy("uuid").agg(F.sum("stat_value").alias("mined"))
    )
    accounts = materialize(
        store.players.select("uuid")
        .union(change_edges.select(F.explode(F.array("a", "b"))).dropna())
        .distinct()
        .join(labels, "uuid", "left")
        .join(mined, "uuid", "left")
        .withColumn("label", F.coalesce("label", "uuid"))
    )
    groups = accounts.groupBy("label").agg(
        F.min("uuid").alias("group_uuid"),
        F.count("*").alias("group_size"),
        sum_or_zero("mined").alias("group_blocks_mined"),
    )
    return join_aggregate(accounts, groups, ["label"]).drop("label", "mined")
