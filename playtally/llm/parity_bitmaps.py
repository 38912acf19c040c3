"""A lossless bitmap filter for set pairs, using about one bit per token (Sandes et al., 2020).

A set's bitmap stores the parity of its token count in each hash bin. Each bit that differs between
two bitmaps implies at least one differing token. This prunes pairs that only share a passage, or a
phrase by chance, before any text is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Build a set's parity bitmap. The bin count is a power of two and at least the token count."""
    num_bins = max(64, 1 << len(tokens).bit_length())
    return np.packbits(
        np.bincount(tokens & (num_bins - 1), minlength=num_bins) & 1 == 1
    ).tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps.

    The longer bitmap is XOR-folded to the length of the shorter one.
    """
    shorter, longer = sorted([one, other], key=len)
    diff_bits = int.from_bytes(shorter, "big")
    for start in range(0, len(longer), len(shorter)):
        diff_bits ^= int.from_bytes(longer[start : start + len(shorter)], "big")
    return diff_bits.bit_count()


def allowed_difference(threshold_percent: int) -> Column:
    """Return a set's share, by `size`, of the symmetric difference allowed in a matching pair."""
    return F.ceil(F.col("size") * (100 - threshold_percent) / (100 + threshold_percent))


def filter_pairs_by_bitmap(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Keep the id `pairs` whose bitmaps differ by at most their combined slack.

    `bitmaps` has the columns `(id, bitmap, slack)`, in that order.
    """

    @F.arrow_udf("long")
    def bitmap_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(least_difference, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    one, other = pairs.columns
    return (
        pairs.join(bitmaps.toDF(one, "bitmap", "slack"), one)
        .join(bitmaps.toDF(other, "other_bitmap", "other_slack"), other)
        .filter(
            bitmap_distance("bitmap", "other_bitmap")
            <= F.col("slack") + F.col("other_slack")
        )
        .select(one, other)
    )
