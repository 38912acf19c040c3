"""Shared streaming utilities: sources, exactly-once commits and state lookups.

Files can arrive days late and must still be processed, which rules out watermarks. The jobs instead
keep their state in Parquet tables, and each micro-batch updates state and output in one commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playtally.session import cached, materialize
from playtally.sources.commits import Draft, Table, TableFolder
from playtally.sources.filesystem import escape_glob

MAX_BATCH_BYTES = 64 * 1024**3

SEEN_FILES = Table("seen_files", "file_id long")

# Sentinel id for stored data whose source file is unknown. It sorts last, so no file with the
# same timestamp overwrites that data.
UNKNOWN_FILE = 2**63 - 1

_QUERY_ID = "sql.streaming.queryId"


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory, at most `max_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(escape_glob(landing_path))


def start(
    writer: DataStreamWriter, folder: TableFolder, every: str | None
) -> StreamingQuery:
    """Start or resume a streaming query, storing its checkpoint alongside its tables.

    `every` is the trigger interval, such as "1 hour". If None, process the available data and stop.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder.location}/checkpoint").start()


def commit_each_batch(
    stream: DataFrame,
    folder: TableFolder,
    process_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    prepare: Callable[[DataFrame, Draft], DataFrame] | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch in a transaction that is committed exactly once.

    Each commit records the batch id. Spark replays a batch if it stopped before checkpointing it,
    and a replayed batch that was already committed is skipped.
    The batch is transformed by `prepare`, if given, and then cached for `process_batch`.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        txn = folder.begin()
        batch_key = [folder.spark.sparkContext.getLocalProperty(_QUERY_ID), batch_id]
        if txn.notes.get("last_batch") == batch_key:
            return
        with cached(prepare(batch, txn) if prepare else batch) as cached_batch:
            process_batch(cached_batch, txn)
        txn.notes["last_batch"] = batch_key
        txn.commit()

    return start(stream.writeStream.foreachBatch(commit_batch), folder, every)


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, id_column: str
) -> DataFrame:
    """Filter `stored` to rows whose `id_column` is within the batch's min/max range.

    Ids increase over time, so this predicate lets the scan skip nearly all older files.
    """
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    return stored.filter(F.col(id_column).between(F.lit(min_id), F.lit(max_id)))


def deduplicate_files(batch: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop files whose `file_id` is already in `seen_files`."""
    seen_in_range = filter_to_batch_range(seen_files, batch, "file_id")
    return materialize(batch.distinct().join(seen_in_range, "file_id", "left_anti"))
