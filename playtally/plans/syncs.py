"""End-to-end syncs of the fetched files into a persistent store."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import WIDE_DECIMAL_TYPE
from playtally.functions.time import timestamp_literal
from playtally.jobs import maintenance, serving, sync
from playtally.model import DIAMOND_ORE, NAMESPACE
from playtally.operators.joins import union_with_labels
from playtally.operators.quality import summarize_store
from playtally.operators.totals import player_storage_summary
from playtally.plans.common import STORE_TIME, get_output_folder, open_working_store
from playtally.session import materialize
from playtally.sources.commits import Commit, Draft, Table, TableFolder
from playtally.sources.store import PLAYERS, read_store, save_store
from playtally.sources.tables import InputTables

_PLAYER_COLUMNS = ("uuid", "name", "first_seen", "last_seen")
_COUNTER_SUMMARY_COLUMNS = ("counter_rows", "counter_total")
_INTEGRAL_TYPES = ("int", "bigint", WIDE_DECIMAL_TYPE)


def _run_sync(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> Commit:
    tables = InputTables(spark, data_dir)
    folder = open_working_store(spark, data_dir, output)
    result = sync.sync_files(
        tables.files(), tables.caches(), folder, sync.SyncOptions(**options)
    )
    return result.commit


def sync_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync all files into the store and return a per-player storage summary."""
    store = read_store(_run_sync(spark, data_dir, output))
    return player_storage_summary(store).select(
        *_PLAYER_COLUMNS, "raw_updated_at", *_COUNTER_SUMMARY_COLUMNS
    )


def sync_strict_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync like `sync_batch`, but reject a run if any of its files violates store constraints."""
    store = read_store(_run_sync(spark, data_dir, output, strict=True))
    return player_storage_summary(store).select(
        *_PLAYER_COLUMNS, *_COUNTER_SUMMARY_COLUMNS
    )


def sync_to_leaderboards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync all files, then publish the top miners, warriors and crafters from that commit."""
    commit = _run_sync(spark, data_dir, output)
    leaderboards = sync.publish_leaderboards(commit, commit.folder).read(
        sync.LEADERBOARDS
    )
    return leaderboards.orderBy("board", "position")


class _InterruptingTransaction(Draft):
    def patch(self, table: Table, df: DataFrame) -> None:
        if table is not PLAYERS:
            raise InterruptedError(
                f"The drill stops the sync before it writes {table.name}"
            )
        super().patch(table, df)


class _InterruptingTableFolder(TableFolder):
    """A store that injects a sync failure after the players table is written."""

    draft_type = _InterruptingTransaction


def sync_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_sync_cutoff: datetime = datetime(2024, 2, 14),
) -> DataFrame:
    """Test failure recovery on the file system at `output`.

    Returns a summary of the store as seen by a new reader after each attempt.
    `first` syncs the files before `first_sync_cutoff`. `stopped` processes all files but is
    interrupted after writing one table, so it must match `first`. `restarted` syncs all files and
    `repeated` reruns that sync; both must match a single uninterrupted sync.
    """
    tables = InputTables(spark, data_dir)
    location = open_working_store(spark, data_dir, output).location
    files, caches = tables.files(), tables.caches()

    def run_complete_sync(input_files: DataFrame) -> None:
        sync.sync_files(input_files, caches, TableFolder(spark, location))

    def run_interrupted_sync() -> None:
        with suppress(InterruptedError):
            sync.sync_files(files, caches, _InterruptingTableFolder(spark, location))

    attempts = {
        "first": lambda: run_complete_sync(
            files.filter(F.col("sync_ts") < timestamp_literal(first_sync_cutoff))
        ),
        "stopped": run_interrupted_sync,
        "restarted": lambda: run_complete_sync(files),
        "repeated": lambda: run_complete_sync(files),
    }
    summaries = {}
    for name, attempt in attempts.items():
        attempt()
        summaries[name] = summarize_store(
            read_store(TableFolder(spark, location).open())
        )
    return union_with_labels("attempt", summaries)


def _relation_metrics_sql(spark: SparkSession, name: str) -> str:
    """Build SQL for a relation's row count, sum of integer columns and latest timestamp."""
    dtypes = spark.table(name).dtypes
    sum_exprs = [
        f"zeroifnull(sum({column}::{WIDE_DECIMAL_TYPE}))"
        for column, dtype in dtypes
        if dtype in _INTEGRAL_TYPES
    ]
    max_ts_exprs = [
        f"max({column})" for column, dtype in dtypes if dtype == "timestamp_ntz"
    ]
    return (
        f"SELECT '{name}' AS relation_name, count(*) AS row_count,"
        f" ({' + '.join(['0', *sum_exprs])})::{WIDE_DECIMAL_TYPE} AS number_total,"
        f" greatest({', '.join([*max_ts_exprs, 'NULL', 'NULL::timestamp_ntz'])}) AS latest FROM {name}"
    )


def live_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    post_sync_as_of: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Collect metrics for every table and view at three stages within one Spark session.

    The stages are `given` (initial load), `synced` (after a sync) and `deleted` (after removals).
    """
    tables = InputTables(spark, data_dir)
    folder = get_output_folder(spark, output, "store")

    def compute_metrics(as_of: datetime) -> DataFrame:
        relation_names = serving.refresh_views(spark, folder.location, as_of)
        metrics_sql = " UNION ALL ".join(
            _relation_metrics_sql(spark, name) for name in relation_names
        )
        return materialize(spark.sql(metrics_sql))

    save_store(folder, tables.store())
    stage_metrics = {"given": compute_metrics(STORE_TIME)}
    sync.sync_files(tables.files(), tables.caches(), folder)
    stage_metrics["synced"] = compute_metrics(post_sync_as_of)
    maintenance.delete_players(folder, tables["player_removals"])
    stage_metrics["deleted"] = compute_metrics(post_sync_as_of)
    return union_with_labels("stage", stage_metrics)


def store_lookups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uuid: str = "7b0e51c4-92ad-4f36-8c17-5ea3d9604b7a",
    name: str = "Pebblewisp",
    stat: tuple[str, str] = ("mined", NAMESPACE + DIAMOND_ORE),
) -> DataFrame:
    """Save and sync the store, then look up counters by `uuid`, by `name` and by `stat`."""
    tables = InputTables(spark, data_dir)
    folder = get_output_folder(spark, output, "store")
    save_store(folder, tables.store())
    sync.sync_files(tables.files(), tables.caches(), folder)
    lookup_results = {
        "uuid": serving.get_counters_by_uuid(spark, folder.location, uuid),
        "name": serving.get_counters_by_name(spark, folder.location, name),
        "stat": serving.get_counters_by_stat(spark, folder.location, *stat),
    }
    return union_with_labels("lookup", lookup_results)
