"""Live leaderboards and popularity metrics, updated incrementally for each batch's players."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.aggregates import WIDE_DECIMAL_TYPE, sum_map_values, newest
from playtally.model import FILE_ORDER, NAMESPACE, Store
from playtally.operators.joins import (
    TOMBSTONE_COLUMN,
    build_key_filter,
    apply_patch,
    sized_for_join,
    union_all,
)
from playtally.operators.leaderboards import BOARD_SIZE, ranking_order
from playtally.operators.snapshots import parse_valid_snapshots
from playtally.session import materialize
from playtally.sources.commits import Draft, Table, TableFolder
from playtally.streaming.batches import UNKNOWN_FILE, commit_each_batch

LEADERBOARD = Table(
    "board",
    "position long, uuid string, total long, unique_keys long, updated_at timestamp_ntz",
)
POPULARITY = Table(
    "popularity",
    "stat_key string, players long, total long, highest long",
    key=("stat_key",),
)

# Standings for all players, and for a top-N candidate pool much larger than the leaderboard.
_STANDINGS_SCHEMA = f"uuid string, sync_ts timestamp_ntz, file_id long, total {WIDE_DECIMAL_TYPE}, keys int"
STANDINGS = Table("standings", _STANDINGS_SCHEMA, key=("uuid",), bucketed=True)
CANDIDATES = Table("contenders", _STANDINGS_SCHEMA)
CONTENDERS_PER_PLACE = 10

# Each player's current counters for the section, with their source file.
PLAYER_COUNTERS = Table(
    "holdings",
    "uuid string, held struct<sync_ts:timestamp_ntz, file_id:long, value:map<string,long>>",
    key=("uuid",),
    bucketed=True,
)
# Player count per key and value. Unlike a running maximum, this supports retractions.
HISTOGRAM = Table(
    "histogram",
    "stat_key string, stat_value long, players long",
    key=("stat_key", "stat_value"),
    order=("stat_key", "stat_value"),
)


def _with_positions(leaderboard: DataFrame) -> DataFrame:
    """Add 1-based positions. The leaderboard is already truncated, so it fits in one array."""
    entry = F.struct(-F.col("total"), "uuid", "total", "keys", "sync_ts")
    return (
        leaderboard.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select(
            (F.col("place") + 1).cast("long").alias("position"),
            "entry.uuid",
            F.col("entry.total").cast("long").alias("total"),
            F.col("entry.keys").cast("long").alias("unique_keys"),
            F.col("entry.sync_ts").alias("updated_at"),
        )
    )


def _select_candidates(txn: Draft, updates: DataFrame, size: int) -> DataFrame:
    """Return the top players after applying `updates`: at least `size`, or all if there are fewer.

    The `last_contender` note stores the cutoff (total, uuid) that no non-candidate outranks, or
    None if every player is a candidate. The full standings are scanned only when too many
    candidates have dropped below the cutoff.
    """
    max_candidates = size * CONTENDERS_PER_PLACE

    def collect_top_players(standings: DataFrame) -> pa.Table:
        return (
            standings.orderBy(*ranking_order("total")).limit(max_candidates).toArrow()
        )

    candidates = apply_patch(txn.read(CANDIDATES), updates, ["uuid"])
    if cutoff := txn.notes.get("last_contender"):
        total = F.col("total")
        uuid = F.col("uuid")
        min_total = F.lit(cutoff[0]).cast(WIDE_DECIMAL_TYPE)
        candidates = candidates.filter(
            (total > min_total) | ((total == min_total) & (uuid <= cutoff[1]))
        )
    top_rows = collect_top_players(candidates)
    if cutoff and len(top_rows) < size:
        top_rows, cutoff = collect_top_players(txn.read(STANDINGS)), None
    if len(top_rows) == max_candidates:
        cutoff = [str(top_rows[column][-1]) for column in ("total", "uuid")]
    txn.notes["last_contender"] = cutoff
    return txn.spark.createDataFrame(top_rows, candidates.schema).coalesce(1)


def live_leaderboard(
    files: DataFrame,
    folder: TableFolder,
    section: str = "mined",
    size: int = BOARD_SIZE,
    namespace: str = NAMESPACE,
    every: str | None = None,
) -> StreamingQuery:
    """Publish `LEADERBOARD` after each batch, using each player's latest file with `section`.

    Totals can decrease and let another player back onto the leaderboard, so all standings are
    stored. Each batch ranks only its own players and the candidate pool.
    """

    def process_batch(batch: DataFrame, txn: Draft) -> None:
        latest = (
            batch.groupBy("uuid")
            .agg(F.max("standing").alias("new"))
            .select("uuid", "new.*")
        )
        version = F.struct(*FILE_ORDER)
        stored = txn.read_players(STANDINGS, batch).select(
            "uuid", version.alias("stored")
        )
        newer = latest.join(stored, "uuid", "left").filter(
            _is_newer(version, F.col("stored"))
        )
        updates = materialize(newer.drop("stored"))
        txn.patch(STANDINGS, updates)
        txn.replace(CANDIDATES, _select_candidates(txn, updates, size))
        leaders = txn.read(CANDIDATES).orderBy(*ranking_order("total")).limit(size)
        txn.replace(LEADERBOARD, _with_positions(leaders))

    total = sum_map_values(section, WIDE_DECIMAL_TYPE).alias("total")
    key_count = F.size(section).alias("keys")
    standings = (
        parse_valid_snapshots(files, namespace)
        .filter(F.isnotnull(section))
        .select("uuid", F.struct(*FILE_ORDER, total, key_count).alias("standing"))
    )
    return commit_each_batch(standings, folder, process_batch, every)


def _is_newer(version: Column, stored_version: Column) -> Column:
    return F.isnull(stored_version) | (version > stored_version)


def _seed_popularity(txn: Draft, store: Store, section: str) -> None:
    """Initialize state from the stored counters, using each player's `last_seen` as `sync_ts`."""
    counters = store.section(section)
    value = F.col("stat_value")
    counter_maps = counters.groupBy("uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("stat_key", value))).alias("value")
    )
    sync_ts = F.col("last_seen").alias("sync_ts")
    file_id = F.lit(UNKNOWN_FILE).alias("file_id")
    state = F.struct(sync_ts, file_id, "value").alias("held")
    player_count = F.count("*").alias("players")
    metrics = player_count, F.sum(value).alias("total"), F.max(value).alias("highest")
    txn.write(
        replace={
            PLAYER_COUNTERS: store.players.join(counter_maps, "uuid", "full").select(
                "uuid", state
            ),
            HISTOGRAM: counters.filter(F.isnotnull(value))
            .groupBy(*HISTOGRAM.key)
            .agg(player_count),
            POPULARITY: counters.groupBy("stat_key").agg(*metrics),
        }
    )


def _compute_histogram_deltas(updates: DataFrame) -> DataFrame:
    """Return the net change in player count per key and value, omitting zero deltas."""

    def explode_with_weight(column: str, weight: int) -> DataFrame:
        counters = F.explode(f"{column}.value").alias("stat_key", "stat_value")
        return updates.select(counters, F.lit(weight).alias("players"))

    deltas = union_all(
        [explode_with_weight("new", +1), explode_with_weight("held", -1)]
    )
    return (
        deltas.groupBy(*HISTOGRAM.key)
        .agg(F.sum("players").alias("players"))
        .filter("players <> 0")
    )


def _histogram_changes(txn: Draft, deltas: DataFrame) -> DataFrame:
    deltas = deltas.filter(F.isnotnull("stat_value"))
    key_columns = list(HISTOGRAM.key)
    changed_keys = sized_for_join(deltas.select(*HISTOGRAM.key))
    stored = txn.read(
        HISTOGRAM, lambda df: df.join(changed_keys, key_columns, "left_semi")
    )
    counts = (
        union_all([stored, deltas])
        .groupBy(*key_columns)
        .agg(F.sum("players").alias("players"))
    )
    return counts.withColumn(TOMBSTONE_COLUMN, F.col("players") == 0)


def _popularity_changes(txn: Draft, deltas: DataFrame) -> DataFrame:
    """Return updated metrics for the keys in `deltas`.

    A retracted maximum is recomputed from the histogram, which must already be patched.
    """
    value = F.col("stat_value")
    players = F.col("players")
    key_deltas = deltas.groupBy("stat_key").agg(
        F.sum(players).alias("joined"),
        F.sum(value.cast("decimal(19,0)") * players).alias("gained"),
        F.max(F.when(players > 0, value)).alias("reached"),
        F.max(F.when(players < 0, value)).alias("given_up"),
    )
    metrics = materialize(
        key_deltas.join(txn.read(POPULARITY), "stat_key", "left")
        .withColumn("highest", F.greatest("highest", "reached"))
        .withColumn("fell", (F.col("given_up") == F.col("highest")).eqNullSafe(True))
    )
    histogram = txn.read(
        HISTOGRAM, build_key_filter(metrics.filter("fell").select("stat_key"))
    )
    max_values = histogram.groupBy("stat_key").agg(F.max(value).alias("record"))
    highest = F.when(F.col("fell"), F.col("record")).otherwise(F.col("highest"))
    player_count = F.zeroifnull(players) + F.col("joined")
    total = F.when(F.isnotnull(highest), F.zeroifnull("total") + F.zeroifnull("gained"))
    return metrics.join(max_values, "stat_key", "left").select(
        "stat_key",
        player_count.alias("players"),
        total.cast("long").alias("total"),
        highest.alias("highest"),
        (player_count == 0).alias(TOMBSTONE_COLUMN),
    )


def live_popularity(
    files: DataFrame,
    store: Store,
    folder: TableFolder,
    section: str = "mined",
    namespace: str = NAMESPACE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `POPULARITY` table for a section's keys, seeded from a static `store`.

    The store is read only on the first start. Each batch retracts its players' previous counter
    values and adds their current ones.
    """

    def process_batch(snapshots: DataFrame, txn: Draft) -> None:
        latest = snapshots.groupBy("uuid").agg(newest(section).alias("new"))
        is_newer = _is_newer(
            *(F.col(column).dropFields("value") for column in ("new", "held"))
        )
        stored_counters = txn.read_players(PLAYER_COUNTERS, snapshots)
        updates = materialize(
            latest.join(stored_counters, "uuid", "left").filter(is_newer)
        )
        deltas = materialize(_compute_histogram_deltas(updates))
        new_counters = updates.select("uuid", F.col("new").alias("held"))
        txn.write(
            patch={
                PLAYER_COUNTERS: new_counters,
                HISTOGRAM: _histogram_changes(txn, deltas),
            }
        )
        txn.patch(POPULARITY, _popularity_changes(txn, deltas))

    seed_txn = folder.begin()
    if seed_txn.schema(HISTOGRAM) is None:
        _seed_popularity(seed_txn, store, section)
        seed_txn.commit()
    snapshots = parse_valid_snapshots(files, namespace).filter(F.isnotnull(section))
    return commit_each_batch(
        snapshots.select("uuid", *FILE_ORDER, section), folder, process_batch, every
    )
