"""Read and write bucketed Parquet directories without a permanent catalog table.

Spark only gets bucketing metadata from the catalog, so a directory is registered as an external
table just long enough to write it or plan a scan. Dropping the table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playtally.operators.joins import union_all


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"playtally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write Parquet to the new directory `path` using a writer configured with `bucketBy`."""
    with _temp_catalog_table(spark) as name:
        writer.saveAsTable(name, "parquet", path=path, __globPaths__="false")


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read Parquet with bucket pruning and shuffle-free joins and aggregations on `bucket_col`."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (__globPaths__ 'false')"
            f" CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(name)


def union_bucketed(dfs: Iterable[DataFrame], bucket_col: str) -> DataFrame:
    """Union DataFrames that are co-partitioned by `bucket_col`, preserving their partitioning.

    Spark only preserves it if each plan ends in a new alias of the column. The optimizer removes
    no-op aliases, so each alias is given unique metadata.
    """
    return union_all(
        df.withMetadata(bucket_col, {"part": uuid.uuid4().hex}) for df in dfs
    )
