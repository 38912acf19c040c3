"""Convert texts to sets of word shingles, sorted in one global order with rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import GOLDEN_GAMMA, mix64, sorted_unique
from playtally.llm.frames import SaveFn, collect_most_frequent
from playtally.llm.texts import split_batches, split_words, text_slices, to_utf8

# A token packs a shingle's hash into the low bits and its log2 corpus frequency into the high bits.
HASH_BITS = 58

# Log frequencies are stored in a lookup table indexed by the leading bits of the hash.
_SLOT_BITS = 24
_MAX_FILLED_SLOTS = 2**20
_COUNT_CHUNK_BYTES = 2**24


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, list[slice]]:
    """Hash sliding windows of `width` words; return the hashes and each text's slice of them."""
    words = split_words(to_utf8(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than `width` still produces a single full window.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = (mix64(hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64)
    return hashes, list(map(slice, starts.tolist(), stops.tolist()))


@dataclass(frozen=True)
class Shingling:
    """Shingling settings: `width` in words and the Jaccard similarity threshold in `percent`."""

    width: int
    percent: int
    _levels: Broadcast

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct tokens of each full text in ascending order."""
        for batch_slice in text_slices(texts):
            hashes, spans = _shingle_hashes(texts[batch_slice], self.width)
            log_freqs = self._levels.value[hashes >> (HASH_BITS - _SLOT_BITS)]
            hashes |= log_freqs.astype(np.int64) << HASH_BITS
            yield from (sorted_unique(hashes[span]) for span in spans)

    def prefix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a prefix long enough that any two matching sets share a prefix token."""
        return tokens[: len(tokens) * (100 - self.percent) // 100 + 1]

    def links(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the Jaccard threshold, given their overlap and size sum."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def fit_shingling(
    texts: DataFrame, width: int, threshold_percent: int, save: SaveFn
) -> Shingling:
    """Estimate shingle frequencies from the `text` column so that frequent shingles sort last.

    Each task counts its shingles in chunks and emits those that occur more than once in a chunk.
    Any fixed order gives exact results; this one keeps boilerplate out of the prefixes.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
            shingles = []
            for batch_slice in text_slices(chunk["text"]):
                hashes, spans = _shingle_hashes(chunk["text"][batch_slice], width)
                shingles.append(np.concatenate([hashes[span] for span in spans]))
            shingles = np.sort(np.concatenate(shingles))
            repeated, repeat_counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch(
                {
                    "slot": repeated >> (HASH_BITS - _SLOT_BITS),
                    "count": repeat_counts + 1,
                }
            )

    counts = texts.select("text").mapInArrow(count_repeats, "slot long, count long")
    counts = save(counts.groupBy("slot").agg(F.sum("count").alias("count")))
    top_slots = collect_most_frequent(counts, _MAX_FILLED_SLOTS)
    log_freqs = np.zeros(2**_SLOT_BITS, np.uint8)
    max_log_freq = 2 ** (63 - HASH_BITS) - 1
    log_freqs[top_slots["slot"].to_numpy()] = np.minimum(
        np.log2(top_slots["count"].to_numpy()), max_log_freq
    )
    return Shingling(
        width, threshold_percent, texts.sparkSession.sparkContext.broadcast(log_freqs)
    )
