"""Shared defaults and helpers for plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.model import Store
from playtally.operators.snapshots import parse_valid_snapshots
from playtally.session import new_temp_path
from playtally.sources.commits import Table, TableFolder
from playtally.sources.store import init_store_from_parquet
from playtally.sources.tables import InputTables

# As-of timestamp of the input store, used as the default for reports and upgrades.
STORE_TIME = datetime(2024, 1, 31)


def load_input_store(spark: SparkSession, data_dir: str) -> Store:
    """Load the store from the input folder."""
    return InputTables(spark, data_dir).store()


def load_valid_snapshots(
    spark: SparkSession, data_dir: str, once: bool = False
) -> DataFrame:
    """Load valid snapshots from the input folder, deduplicating deliveries if `once` is set."""
    files = InputTables(spark, data_dir).files().drop("arrived_at")
    return parse_valid_snapshots(files.distinct() if once else files)


def get_output_folder(
    spark: SparkSession, output: str | None, label: str
) -> TableFolder:
    """Return a plan's output folder, defaulting to a new temporary path."""
    return TableFolder(spark, output or new_temp_path(spark, label))


def open_working_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> TableFolder:
    """Open the persistent store at `output`, initializing it from the three input tables if new."""
    folder = get_output_folder(spark, output, "store")
    tables = InputTables(spark, data_dir)
    init_store_from_parquet(
        folder, *map(tables.path, ("players", "player_stats", "counters"))
    )
    return folder


def publish_table(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    """Create or overwrite `table_name` at `output` with `df`, then read it back."""
    table = Table(table_name, df.schema)
    transaction = get_output_folder(df.sparkSession, output, table_name).begin()
    transaction.replace(table, df)
    return transaction.commit().read(table)
