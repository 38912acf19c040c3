"""Exact row numbers and running sums over datasets too large for a single task.

When all rows are needed, they are range-partitioned. Each partition is processed independently,
and only the partition totals are combined. The partitions are materialized because range
boundaries are sampled and could change on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import number_array
from playtally.session import materialize

# monotonically_increasing_id() stores the row number in this many bits below the partition ID.
_ROW_BITS = 33


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Return the top `size` rows per group, with their `position`.

    Spark limits each group to `size` before the shuffle, so large groups cost no more than small
    ones.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = rows.withColumn("position", position).filter(F.col("position") <= size)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by `order` and add a global, one-based row number as `output_col`."""
    ordered = materialize(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset = number_array(list(offsets), "bigint")[partition_id]
    return ordered.withColumn(
        output_col, offset + F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_id")


def with_preceding_sum(
    rows: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of `weight` per group as `output_col`, excluding the current row."""
    partitioned = materialize(
        rows.repartitionByRange(group_col, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    frame = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy(group_col).orderBy("_slice").rowsBetween(*frame)
    )
    row_window = (
        Window.partitionBy(group_col, "_slice").orderBy(*order).rowsBetween(*frame)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one
    # offset row per partition.
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            group_col,
            "_slice",
            F.sum("_weight").over(partition_window).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    return (
        partitioned.join(F.broadcast(offsets), [group_col, "_slice"], "left")
        .withColumn(
            output_col,
            F.zeroifnull("_carried") + F.zeroifnull(F.sum(weight).over(row_window)),
        )
        .drop("_slice", "_carried")
    )
