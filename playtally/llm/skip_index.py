"""An inverted prefix index with block skipping over its posting lists.

Two sets can match only if both have enough tokens left from their first common token onward. This
positional filter gives each entry a `reach`: the size of the largest set it can still match.
Posting lists are split into blocks by set size, each sorted by token position. A probe skips blocks
whose set size is out of range, and leaves a block at the first entry whose reach is too small.

An entry represents a whole family of sets, using their minimum size and maximum reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import expand_ranges, run_starts, sorted_unique
from playtally.operators.joins import sized_for_join

_LOW_32_MASK = 2**32 - 1


def build_index_entries(prefixes: DataFrame, threshold_percent: int) -> DataFrame:
    """Explode `(family, size, prefix)` rows into one `(token, family, size, reach)` per token."""
    tokens = prefixes.select(
        "family", "size", F.posexplode("prefix").alias("position", "token")
    )
    reach = F.expr(
        f"(size - position) * {100 + threshold_percent} div {threshold_percent} - size"
    )
    return tokens.select("token", "family", "size", reach.alias("reach"))


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries by token and family into one that passes the filter if any member's would."""
    aggregations = F.min("size").alias("size"), F.max("reach").alias("reach")
    return entries.groupBy("token", "family").agg(*aggregations)


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, reaches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-list entries within each other's reach, the larger set first."""
    order = np.lexsort((-reaches, sizes, list_ids))
    list_ids = np.cumsum(run_starts(list_ids[order])) << 32
    sizes = sizes[order]
    reaches = reaches[order]
    # Probes are at least as large as the indexed set, so skip entries with reach below their size.
    indexed = np.flatnonzero(reaches >= sizes)
    is_block_start = run_starts(list_ids[indexed], sizes[indexed])
    block_starts = np.flatnonzero(is_block_start)
    heads = indexed[block_starts]
    position_keys = (np.cumsum(is_block_start) - 1) << 32 | _LOW_32_MASK - reaches[
        indexed
    ]

    first_block = np.searchsorted(
        np.maximum.accumulate(list_ids[heads] | reaches[heads]), list_ids | sizes
    )
    end_block = np.searchsorted(
        list_ids[heads] | sizes[heads], list_ids | np.minimum(sizes, reaches), "right"
    )
    for probes, blocks in expand_ranges(first_block, end_block):
        stops = np.searchsorted(
            position_keys, blocks << 32 | _LOW_32_MASK - sizes[probes], "right"
        )
        for range_indices, entries in expand_ranges(block_starts[blocks], stops):
            yield order[probes[range_indices]], order[indexed[entries]]


def _batch_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by list id (the first column) into column arrays of complete lists."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        postings = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, pending = np.hsplit(
            postings, [np.searchsorted(postings[0], postings[0, -1])]
        )
        yield complete
    yield pending


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for postings in _batch_posting_lists(batches):
        is_list_start = run_starts(postings[0])
        list_ids, families, sizes, reaches = postings[
            :, ~(is_list_start & np.roll(is_list_start, -1))
        ]
        unique_families, family_indices = np.unique(families, return_inverse=True)
        for probes, entries in probe_posting_lists(list_ids, sizes, reaches):
            left = family_indices[probes]
            right = family_indices[entries]
            pairs = np.minimum(left, right) << 32 | np.maximum(left, right)
            pairs = sorted_unique(pairs[left != right])
            if len(pairs):
                yield pa.record_batch(
                    {
                        "a": unique_families[pairs >> 32],
                        "b": unique_families[pairs & _LOW_32_MASK],
                    }
                )


def find_candidate_pairs(entries: DataFrame, long_lists: DataFrame) -> DataFrame:
    """Return family pairs `(a, b)`, a < b, whose entries for a token are within each other's reach.

    `long_lists` has `(token, segments)` for the posting lists to split. Each pair of segments is
    processed as a separate list, which limits skew because no task receives an entire long list.
    """
    segment = F.pmod(F.xxhash64("family"), "segments")
    salted_key = F.xxhash64(
        "token", F.least(segment, "other"), F.greatest(segment, "other")
    )
    return (
        entries.join(sized_for_join(long_lists), "token", "left")
        .withColumn(
            "other", F.explode_outer(F.sequence(F.lit(0), F.col("segments") - 1))
        )
        .select(salted_key.alias("list"), "family", "size", "reach")
        .repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(_scan, "a long, b long")
        .distinct()
    )
