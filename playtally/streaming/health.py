"""Health metrics for the file feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.aggregates import sum_or_zero
from playtally.functions.time import elapsed, hour_start
from playtally.model import NAMESPACE
from playtally.operators.joins import union_all
from playtally.operators.snapshots import REJECTED_STATUSES, parse_snapshots
from playtally.sources.commits import Draft, Table, TableFolder
from playtally.streaming.batches import SEEN_FILES, commit_each_batch, deduplicate_files

LATE_SECONDS = 3600

HOURLY_HEALTH = Table(
    "hours",
    "hour_start timestamp_ntz, deliveries long, files long, bad_files long, late_files long,"
    " max_delay_seconds long",
)
_COUNT_COLUMNS = ("deliveries", "files", "bad_files", "late_files")


def feed_health(
    files: DataFrame,
    folder: TableFolder,
    late_seconds: int = LATE_SECONDS,
    namespace: str = NAMESPACE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `HOURLY_HEALTH`: deliveries and distinct, bad and late files per `sync_ts` hour.

    Each batch adds to the stored metrics, so a late file updates the hour it belongs to.
    """
    sync_ts = F.col("sync_ts")
    arrived_at = F.col("arrived_at")
    is_late = arrived_at > sync_ts + F.make_dt_interval(secs=F.lit(late_seconds))
    deliveries = parse_snapshots(files, namespace).select(
        "file_id",
        hour_start(sync_ts).alias("hour_start"),
        F.col("status").isin(*REJECTED_STATUSES).cast("int").alias("bad_files"),
        is_late.cast("int").alias("late_files"),
        elapsed("SECOND", sync_ts, arrived_at).alias("max_delay_seconds"),
    )

    def process_batch(batch: DataFrame, txn: Draft) -> None:
        new_files = deduplicate_files(batch, txn.read(SEEN_FILES))
        partial_metrics = [
            txn.read(HOURLY_HEALTH),
            batch.select("hour_start", F.lit(1).alias("deliveries")),
            new_files.withColumn("files", F.lit(1)),
        ]
        sums = [sum_or_zero(column).alias(column) for column in _COUNT_COLUMNS]
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        metrics = union_all(partial_metrics).groupBy("hour_start").agg(*sums, max_delay)
        txn.write(
            replace={HOURLY_HEALTH: metrics},
            patch={SEEN_FILES: new_files.select("file_id")},
        )

    return commit_each_batch(deliveries, folder, process_batch, every)
