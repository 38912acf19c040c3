"""Backfill a streaming job from recorded tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.time import EPOCH, timestamp_literal
from playtally.session import run_concurrently, new_temp_path
from playtally.sources.commits import TableFolder
from playtally.streaming.batches import read_landing_stream


class Recording(NamedTuple):
    """Recorded rows and the name of their non-null arrival timestamp column."""

    rows: DataFrame
    time: str

    def waves(self, num_batches: int) -> list[DataFrame]:
        """Split the rows into `num_batches` equal time ranges using pushdown-friendly filters."""
        ts = F.col(self.time)
        min_ts, max_ts = (
            bound or EPOCH for bound in self.rows.agg(F.min(ts), F.max(ts)).first()
        )
        span = max_ts - min_ts + timedelta(seconds=1)
        boundaries = [
            timestamp_literal(min_ts + span * i / num_batches)
            for i in range(num_batches + 1)
        ]
        return [
            self.rows.filter((ts >= start) & (ts < end))
            for start, end in pairwise(boundaries)
        ]


def replay(
    job: Callable[..., StreamingQuery],
    folder: TableFolder,
    recordings: Mapping[str, Recording],
    num_batches: int = 3,
) -> None:
    """Backfill a new `folder` by running `job` on `recordings`, keyed by stream parameter name.

    Rows are appended unchanged to landing directories in batches, in arrival order. After each
    batch the job resumes from its checkpoint, processes the available data and stops, as it would
    under a scheduler.
    """
    if folder.open().version:
        raise FileExistsError(
            f"A backfill needs a new folder, but {folder.location} has tables"
        )
    spark = folder.spark
    landing_paths = {
        name: new_temp_path(spark, f"landing-{name}") for name in recordings
    }
    for batch_dfs in zip(
        *run_concurrently(
            spark, [partial(r.waves, num_batches) for r in recordings.values()]
        )
    ):
        inputs = dict(zip(recordings, batch_dfs))
        run_concurrently(
            spark,
            [
                partial(inputs[n].write.parquet, landing_paths[n], "append")
                for n in inputs
            ],
        )
        streams = {
            n: read_landing_stream(spark, landing_paths[n], inputs[n].schema)
            for n in inputs
        }
        job(folder=folder, **streams).awaitTermination()
