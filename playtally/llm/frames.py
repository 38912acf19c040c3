"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.session import new_temp_path

SaveFn = Callable[[DataFrame], DataFrame]

# Small row groups limit reader and writer buffer sizes when rows contain long texts.
TABLE_OPTIONS = {"parquet.block.size": 2**24, "compression": "zstd"}

_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": _MICROSECOND_FORMAT + "XXX",
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}
_BINS_PER_DOUBLING = 8


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's data type for use in a DDL schema string."""
    return rows.schema[column].dataType.simpleString()


def row_struct(rows: DataFrame, *excluded_cols: str) -> Column:
    """Pack all but `excluded_cols` into a struct to avoid name collisions with temporary columns."""
    included_cols = [name for name in rows.columns if name.lower() not in excluded_cols]
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in included_cols)
    )


def row_digest(row: Column | str) -> Column:
    """Return a 128-bit hash of a struct with any schema."""
    return F.unhex(F.md5(F.to_json(row, _TIMESTAMP_OPTIONS)))


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**TABLE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as compressed Parquet in the cluster's shared checkpoint directory."""
    return _write_table(rows, new_temp_path(rows.sparkSession, "table"))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared storage and delete it on exit."""
    temp_dir = new_temp_path(spark, "working")
    try:
        yield temp_dir
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like `save_table` that writes to a temporary `working_folder`."""
    with working_folder(spark) as temp_dir:
        table_ids = count()
        yield lambda rows: _write_table(rows, f"{temp_dir}/{next(table_ids)}")


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect all rows whose positive `count` exceeds a threshold chosen to fit within `limit` rows.

    The threshold comes from a histogram of at most 512 bins, which avoids sorting the rows.
    """
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    cumulative_rows, cutoff_bin = 0, -1
    for bin_index, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        cumulative_rows += bin_size
        if cumulative_rows > limit:
            cutoff_bin = bin_index
            break
    return counts.filter(count_bin > cutoff_bin).toArrow()
