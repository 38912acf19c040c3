"""Readers for a directory of input tables, each a Parquet file or directory `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.model import (
    CACHES_SCHEMA,
    COUNTERS_SCHEMA,
    FILES_SCHEMA,
    LONG,
    PLAYERS_SCHEMA,
    RAW_SCHEMA,
    TEXT,
    TIME,
    Store,
    schema_of,
)

SCHEMAS = {
    "stat_files": FILES_SCHEMA,
    "name_caches": CACHES_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "player_stats": RAW_SCHEMA,
    "counters": COUNTERS_SCHEMA,
    "player_removals": schema_of(request_id=LONG, uuid=TEXT, requested_at=TIME),
    "uuid_changes": schema_of(
        change_id=LONG, old_uuid=TEXT, new_uuid=TEXT, changed_at=TIME
    ),
    "legacy_players": schema_of(uuid=TEXT, name=TEXT),
    "legacy_counters": schema_of(
        uuid=TEXT, section=TEXT, stat_key=TEXT, stat_value=LONG
    ),
}

# Spark's default minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Target text size for one task to parse and cache. Parsed data is about three times larger.
PIECE_TEXT_BYTES = 32 * 1024 * 1024

# Approximate compression ratio of JSON text in Parquet.
_TEXT_COMPRESSION_RATIO = 4

# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def get_scan_bytes(df: DataFrame) -> int:
    """Return the total size of a scan's input files from Spark's existing file listing."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan that is too small to use every core. Larger scans are not shuffled.

    A few megabytes of compressed JSON take seconds to parse on one core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = get_scan_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism, partition_key) if is_small else df


def estimate_source_bytes(df: DataFrame, files_only: bool = False) -> int:
    """Return the total size of the sources of `df`. Sizes of non-file sources are estimates."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    included = (
        s for s in sources if not files_only or s.nodeName() == "LogicalRelation"
    )
    sizes = (int(str(source.stats().sizeInBytes())) for source in included)
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_text_partitions(df: DataFrame) -> int:
    """Estimate how many `PIECE_TEXT_BYTES` partitions the text in the source files needs."""
    return (
        estimate_source_bytes(df, files_only=True)
        * _TEXT_COMPRESSION_RATIO
        // PIECE_TEXT_BYTES
        + 1
    )


def repartition_by_text_size(files: DataFrame) -> DataFrame:
    """Repartition fetched files to about `PIECE_TEXT_BYTES` of text per partition.

    Small sources are returned unchanged. Larger ones are measured, and shuffled only if a
    partition exceeds twice the target size.
    """
    if estimate_source_bytes(files) <= PIECE_TEXT_BYTES // _TEXT_COMPRESSION_RATIO:
        return files
    text_bytes = F.sum(F.octet_length("body")).alias("text")
    partition_sizes = files.groupBy(F.spark_partition_id()).agg(text_bytes)
    max_bytes, total_bytes = partition_sizes.agg(F.max("text"), F.sum("text")).first()
    if (max_bytes or 0) <= 2 * PIECE_TEXT_BYTES:
        return files
    return files.repartition(
        total_bytes // PIECE_TEXT_BYTES + 1, "file_id", "file_name"
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap split size so `repartition_by_text_size` only shuffles large row groups."""
    original = spark.conf.get(_SPLIT_SETTING, None)
    target_bytes = PIECE_TEXT_BYTES // _TEXT_COMPRESSION_RATIO
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= target_bytes
    ):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, target_bytes)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(_SPLIT_SETTING)
        else:
            spark.conf.set(_SPLIT_SETTING, original)


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in `folder`, which may be any file system URI, with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def files(self) -> DataFrame:
        """Read the fetched statistics files, one row per delivery."""
        return repartition_small_scan(self["stat_files"], "file_id")

    def caches(self) -> DataFrame:
        """Read the sync runs' name caches, one row per delivery."""
        return self["name_caches"]

    def store(self) -> Store:
        """Read the stored players, raw documents and counters."""
        return Store(self["players"], self["player_stats"], self["counters"])
