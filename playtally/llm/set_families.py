"""Group highly similar sets into families and derive their overlaps from each family's pivot.

Each member meets the similarity threshold with its family's pivot and is stored as a delta from it.
The overlap of any two members can then be computed from the overlap of their pivots and their small
deltas, and a whole family needs only one entry in each posting list.

MinHash only proposes candidate pivots, and each candidate is verified. A set without a pivot forms
a singleton family, so randomness affects the cost but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import lengths_to_offsets, mix64
from playtally.llm.distinct_texts import DistinctTexts
from playtally.llm.frames import SaveFn
from playtally.llm.parity_bitmaps import (
    allowed_difference,
    filter_pairs_by_bitmap,
    parity_bitmap,
)
from playtally.llm.shingles import HASH_BITS, Shingling
from playtally.llm.texts import split_batches
from playtally.operators.joins import join_aggregate, union_all

_NUM_MINHASHES = 8
_MIN_VOTES = 2
_PERMUTATIONS = mix64(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)) | np.uint64(1)

# If more sets than this fail verification against one pivot, they may form their own family.
_MAX_TURNED_DOWN = 256
_MIN_ASSIGNED_FRACTION = 0.05
_MAX_ASSIGNMENT_ROUNDS = 6

_SHARED_TOKENS_PER_BATCH = 1024

TOKEN_LIST = pa.list_(pa.int64())


def compute_set_signatures(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Compute a signature for each `(set_id, text)` row that contains at least one word.

    A signature has the set's `size`, parity `bitmap`, MinHash values (`ballots`) and mean shingle
    log frequency (`commonness`). `common_prefix` lists the repeated shingles in its prefix, whose
    posting lists may be long.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = list(shingling.sets(chunk["text"]))
            sizes = np.array([len(tokens) for tokens in sets])
            if not sizes.any():
                continue
            non_empty = sizes > 0
            tokens, starts = (
                np.concatenate(sets),
                lengths_to_offsets(sizes[non_empty])[:-1],
            )
            minhashes = [
                np.minimum.reduceat(tokens.view(np.uint64) * p, starts)
                for p in _PERMUTATIONS
            ]
            prefixes = (
                shingling.prefix(token_set) for token_set in sets if len(token_set)
            )
            yield pa.record_batch(
                {
                    "set_id": chunk["set_id"].filter(non_empty),
                    "size": sizes[non_empty],
                    "bitmap": [
                        parity_bitmap(token_set) for token_set in sets if len(token_set)
                    ],
                    "ballots": pa.array(
                        list(np.column_stack(minhashes).view(np.int64)), TOKEN_LIST
                    ),
                    "commonness": np.add.reduceat(tokens >> HASH_BITS, starts)
                    / sizes[non_empty],
                    "common_prefix": pa.array(
                        [p[p >= 2**HASH_BITS] for p in prefixes], TOKEN_LIST
                    ),
                }
            )

    return texts.mapInArrow(
        compute_signatures,
        "set_id long, size long, bitmap binary, ballots array<long>, commonness double,"
        " common_prefix array<long>",
    )


def _propose_pivots(signatures: DataFrame) -> DataFrame:
    """Return `(set_id, family)`, where `family` is the other set leading most of a set's buckets.

    A MinHash bucket's leader is the set with the highest `commonness`, since an original's shingles
    are more frequent than those of its edited copies.
    """
    minhashes = signatures.select(
        "set_id", "commonness", F.explode("ballots").alias("ballot")
    )
    bucket_leaders = (
        minhashes.groupBy("ballot")
        .agg(
            F.max(F.struct("commonness", "set_id")).alias("leader"),
            F.count("*").alias("sets"),
        )
        .filter(F.col("sets") > 1)
    )
    vote_counts = (
        join_aggregate(minhashes.drop("commonness"), bucket_leaders, ["ballot"])
        .filter(F.col("leader.set_id") != F.col("set_id"))
        .groupBy("set_id", "leader")
        .count()
        .filter(F.col("count") >= _MIN_VOTES)
    )
    pivot_id = F.max(F.struct("count", "leader"))["leader"]["set_id"]
    return vote_counts.groupBy("set_id").agg(pivot_id.alias("family"))


def _compare_with_pivots(
    texts: DistinctTexts, candidates: DataFrame, shingling: Shingling
) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = list(shingling.sets(chunk["text"]))
            pivots = shingling.sets(chunk["pivot_text"])
            is_match, token_lists = [], []
            for tokens, pivot in zip(sets, pivots):
                added = tokens[~_contains(pivot, tokens)]
                removed = pivot[~_contains(tokens, pivot)]
                is_match.append(
                    shingling.links(len(tokens) - len(added), len(tokens) + len(pivot))
                )
                token_lists.append(
                    (added, removed, shingling.prefix(tokens))
                    if is_match[-1]
                    else [None] * 3
                )
            arrays = [pa.array(column, TOKEN_LIST) for column in zip(*token_lists)]
            yield pa.record_batch(
                [chunk["set_id"], chunk["family"], pa.array(is_match), *arrays],
                names=["set_id", "family", "follows", "added", "removed", "prefix"],
            )

    pivot_texts = texts.of(candidates.select("family").distinct()).toDF(
        "family", "pivot_text"
    )
    text_pairs = texts.of(candidates).join(pivot_texts, "family")
    return text_pairs.mapInArrow(
        compare_batches,
        "set_id long, family long, follows boolean, added array<long>, removed array<long>,"
        " prefix array<long>",
    )


def assign_to_pivots(
    texts: DistinctTexts, signatures: DataFrame, shingling: Shingling, save: SaveFn
) -> DataFrame:
    """Return `(set_id, family, added, removed, prefix)` for sets that match their pivot, `family`.

    If many sets fail verification against one pivot, the rejected sets are retried among
    themselves, as long as each retry assigns at least `_MIN_ASSIGNED_FRACTION` of them.
    """
    assignments, num_retried = [], 0
    for _ in range(_MAX_ASSIGNMENT_ROUNDS):
        candidates = save(_propose_pivots(signatures))
        bitmaps = signatures.select(
            "set_id", "bitmap", allowed_difference(shingling.percent)
        )
        comparisons = _compare_with_pivots(
            texts, save(filter_pairs_by_bitmap(candidates, bitmaps)), shingling
        )
        assignments.append(save(comparisons.filter("follows").drop("follows")))
        rejected = candidates.join(assignments[-1], "set_id", "left_anti")
        large_groups = (
            rejected.groupBy("family").count().filter(F.col("count") > _MAX_TURNED_DOWN)
        )
        if (
            assignments[-1].count() < _MIN_ASSIGNED_FRACTION * num_retried
            or large_groups.isEmpty()
        ):
            break
        signatures = save(signatures.join(rejected, "set_id", "left_semi"))
        num_retried = signatures.count()
    return union_all(assignments)


def _contains(tokens: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return tokens.take(np.searchsorted(tokens, queries), mode="clip") == queries


class PivotDeltas(NamedTuple):
    """Deltas of `count` members from their `pivot`.

    Member `owners[i]` adds `tokens[i]` if `signs[i]` is +1, or removes it if `signs[i]` is -1.
    """

    pivot: np.ndarray
    count: int
    owners: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls, pivot: np.ndarray, added: pa.ListArray, removed: pa.ListArray
    ) -> PivotDeltas:
        """Build the deltas from each member's lists of added and removed tokens."""
        tokens = [lists.flatten().to_numpy() for lists in (added, removed)]
        owners = [lists.value_parent_indices().to_numpy() for lists in (added, removed)]
        signs = np.repeat([1, -1], [len(part) for part in tokens])
        return cls(
            pivot, len(added), np.concatenate(owners), np.concatenate(tokens), signs
        )

    def gains(self, other: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the set `other`, minus the pivot's overlap with it."""
        return np.bincount(
            self.owners, self.signs * _contains(other, self.tokens), self.count
        )

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Build the member-by-token sign matrix for `tokens`, which must be sorted ascending."""
        signs = np.zeros((self.count, len(tokens)), np.float32)
        mask = _contains(tokens, self.tokens)
        signs[self.owners[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return signs


def compute_intersection_sizes(members: PivotDeltas, others: PivotDeltas) -> np.ndarray:
    """Compute exact pairwise intersection sizes for two families from one pivot intersection."""
    overlaps = np.add.outer(
        members.gains(others.pivot), others.gains(members.pivot)
    ).astype(float)
    overlaps += _contains(members.pivot, others.pivot).sum()
    shared_tokens = np.intersect1d(members.tokens, others.tokens)
    for start in range(0, len(shared_tokens), _SHARED_TOKENS_PER_BATCH):
        tokens = shared_tokens[start : start + _SHARED_TOKENS_PER_BATCH]
        overlaps += members.matrix(tokens) @ others.matrix(tokens).T
    return overlaps.astype(np.int64)
