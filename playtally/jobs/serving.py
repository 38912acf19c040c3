"""Query a store by location, through refreshable SQL views and efficient lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.aggregates import is_stat
from playtally.functions.time import utc_now
from playtally.model import NAMESPACE, Store
from playtally.operators.catalog import register_views
from playtally.operators.totals import filter_store_by_names
from playtally.sources.commits import Commit, TableFolder
from playtally.sources.store import read_store, get_table_names


def get_latest_commit(spark: SparkSession, location: str) -> Commit:
    """Return the latest commit from any writer. Raises FileNotFoundError if there is none."""
    commit = TableFolder(spark, location).open()
    if not commit.version:
        raise FileNotFoundError(f"No store at {location}")
    return commit


def refresh_views(
    spark: SparkSession,
    location: str,
    as_of: datetime | None = None,
    namespace: str = NAMESPACE,
) -> list[str]:
    """Refresh the session's tables and views to the store's latest commit and return their names.

    All of them stay pinned to that commit until the next call. Reports count days up to `as_of`
    (default: now), and `WHERE name = '...'` is case- and accent-insensitive.
    """
    commit = get_latest_commit(spark, location)
    store = read_store(commit)
    table_names = get_table_names(commit)
    return list(
        register_views(
            store, as_of or utc_now(), table_names, namespace, loose_names=True
        )
    )


def _get_counters_with_names(store: Store) -> DataFrame:
    return store.players.select("uuid", "name").join(store.counters, "uuid")


def get_counters_by_uuid(spark: SparkSession, location: str, uuid: str) -> DataFrame:
    """Return one player's name and counters, scanning only that player's bucket."""
    store = read_store(get_latest_commit(spark, location))
    return _get_counters_with_names(
        store.map(lambda df: df.filter(F.col("uuid") == uuid))
    )


def get_counters_by_name(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Return counters for all players with `name`, ignoring case and accents. Prunes buckets."""
    return _get_counters_with_names(
        filter_store_by_names(read_store(get_latest_commit(spark, location)), [name])
    )


def get_counters_by_stat(
    spark: SparkSession, location: str, section: str, stat_key: str
) -> DataFrame:
    """Return every player's counter for one stat. Files are sorted by stat for data skipping."""
    store = read_store(get_latest_commit(spark, location))
    return _get_counters_with_names(store).filter(is_stat(section, stat_key))
