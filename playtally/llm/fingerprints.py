"""Document fingerprinting with locally consistent parsing.

A text's bytes are split into phrases, each phrase is hashed, and the hashes are parsed recursively
until a single root remains. Phrase boundaries come from deterministic coin tossing (Cole and
Vishkin, 1986), which depends on only a few neighbouring symbols. A passage therefore yields the
same phrases and hashes at any position, except for a few at either end on each level.

All operations are row-wise and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_spans,
    mix64,
    run_starts,
    sorted_unique,
)
from playtally.llm.frames import get_column_type
from playtally.llm.texts import split_batches, text_or_empty, text_slices, to_utf8

# Shorter phrases are single words, which also match between unrelated texts.
MIN_PHRASE_BYTES = 12

_CHUNK_BYTES = 2**17
_NEARBY_ROWS = 256

# Coin-tossing rounds needed to reduce symbols to six colours, keyed by symbol width in bytes.
_COIN_TOSS_ROUNDS = {1: 3, 8: 4}


class PhraseLevel(NamedTuple):
    """Phrases at one parse level: text index (`owners`), byte span, hash (`names`) and root flag."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    names: np.ndarray
    is_root: np.ndarray


def _deterministic_coin_toss(
    colours: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Recolour by the index and value of the lowest bit that differs from the left neighbour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _phrase_starts(symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return phrase start indices: each text's first symbol and each local maximum of the colours.

    Runs of equal symbols are collapsed because coin tossing requires adjacent symbols to differ.
    """
    run_offsets = np.flatnonzero(run_starts(symbols) | is_first)
    colours = symbols[run_offsets]
    is_start = is_first[run_offsets]
    text_starts = np.flatnonzero(is_start)
    for _ in range(_COIN_TOSS_ROUNDS[symbols.itemsize]):
        colours = _deterministic_coin_toss(colours, text_starts)
    is_start[1:-1] |= (
        (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:]) & ~is_start[2:]
    )
    return run_offsets[np.flatnonzero(is_start)]


def parse_phrases(texts: Sequence[bytes], min_bytes: int) -> Iterator[PhraseLevel]:
    """Yield parse levels bottom-up, keeping each text's root and phrases of at least `min_bytes`."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    if not data:
        return
    is_first = np.zeros(len(data), bool)
    is_first[offsets[offsets < len(data)]] = True
    starts = _phrase_starts(np.frombuffer(data, np.uint8), is_first)
    lengths, is_first = np.diff(starts, append=len(data)), is_first[starts]
    hashes = hash_spans(data, starts, lengths)
    while True:
        is_root = is_first & np.append(is_first[1:], True)
        selected = np.flatnonzero((lengths >= min_bytes) | is_root)
        text_indices = np.searchsorted(offsets, starts[selected], "right") - 1
        relative_starts = starts[selected] - offsets[text_indices]
        yield PhraseLevel(
            text_indices,
            relative_starts,
            lengths[selected],
            hashes[selected],
            is_root[selected],
        )
        if is_root.all():
            return
        if is_root.any():
            hashes, starts, lengths, is_first = (
                column[~is_root] for column in (hashes, starts, lengths, is_first)
            )
        boundaries = _phrase_starts(hashes, is_first)
        positions = np.arange(len(hashes)) - np.repeat(
            boundaries, np.diff(boundaries, append=len(hashes))
        )
        hashes = _segment_sums(
            mix64(hashes + positions.view(np.uint64) * GOLDEN_GAMMA), boundaries
        )
        starts, lengths, is_first = (
            starts[boundaries],
            _segment_sums(lengths, boundaries),
            is_first[boundaries],
        )


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the segments beginning at `starts`. Faster than `np.add.reduceat` for short phrases."""
    cumulative_sums = np.cumsum(values)[np.append(starts[1:], len(values)) - 1]
    return np.diff(cumulative_sums, prepend=values.dtype.type(0))


def _compute_fingerprints(
    texts: Sequence[bytes], size: int, min_bytes: int
) -> list[str]:
    root_hashes = np.zeros(len(texts), np.uint64)
    entries = [np.empty(0, np.uint64)]
    shift = np.uint64(32)
    for level in parse_phrases(texts, min_bytes):
        root_hashes[level.owners[level.is_root]] = level.names[level.is_root]
        entries.append(level.owners.view(np.uint64) << shift | level.names >> shift)
    entries = sorted_unique(np.concatenate(entries))
    offsets = np.searchsorted(
        entries >> shift, np.arange(len(texts) + 1, dtype=np.uint64)
    ).tolist()
    hashes = entries.astype(">u4")
    return [
        f"{root_hash:016x}:{hashes[start : min(stop, start + size)].tobytes().hex(',', 4)}"
        for root_hash, start, stop in zip(root_hashes.tolist(), offsets, offsets[1:])
    ]


def fingerprints(
    texts: Column | str, size: int = 128, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Return the `fingerprint` of each text in an array, parsing duplicates in nearby rows once."""

    def sketch_batch(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        sketches = []
        for text_slice in text_slices(encoded.dictionary, _CHUNK_BYTES):
            sketches += _compute_fingerprints(
                to_utf8(encoded.dictionary[text_slice]), size, min_bytes
            )
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        return pa.ListArray.from_arrays(
            offsets, pa.array(sketches, pa.string()).take(encoded.indices)
        )

    @F.arrow_udf("array<string>")
    def sketch(rows: pa.Array) -> pa.Array:
        starts = range(0, len(rows), _NEARBY_ROWS)
        return pa.concat_arrays(
            [sketch_batch(rows.slice(start, _NEARBY_ROWS)) for start in starts]
        )

    return sketch(F.transform(texts, text_or_empty))


def fingerprint(
    text: Column | str, size: int = 128, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Return a text's fingerprint: its root hash, a colon, and its `size` smallest phrase hashes.

    The result depends only on the text, so identical texts and duplicate rows have the same
    fingerprint. Null is treated as empty, and an empty text has an all-zero root and no phrases.
    Texts are never truncated, and parsing uses about 30 times the text's size in memory.
    """
    return fingerprints(F.array(text), size, min_bytes)[0]


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = 128
) -> Column:
    """Estimate phrase Jaccard similarity (0 to 1) from two fingerprints of the given `size`.

    The smallest hashes in the union are a uniform sample of both texts' phrases, and each
    fingerprint records which of them its text contains. Returns 1 for identical texts and null
    for null input.
    """
    hashes = [F.split(F.substring_index(side, ":", -1), ",") for side in (left, right)]
    sample = F.slice(F.sort_array(F.array_union(*hashes)), 1, size)
    return F.array_size(
        F.array_intersect(sample, F.array_intersect(*hashes))
    ) / F.array_size(sample)


def extract_phrases(
    docs: DataFrame,
    min_bytes: int = MIN_PHRASE_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `(doc_id, level, start, length, name)` for roots and phrases of at least `min_bytes`.

    Spans are measured in UTF-8 bytes. Group by `name`, the phrase hash, to find passages shared
    between documents. Null or empty texts produce no phrases. Every row is parsed regardless of
    its key, and other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("doc_id"), text_or_empty(text).alias("text"))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            for level_number, level in enumerate(
                parse_phrases(to_utf8(chunk["text"]), min_bytes), 1
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(level.owners),
                        "level": np.full(len(level.owners), level_number, np.int32),
                        "start": level.starts,
                        "length": level.lengths,
                        "name": level.names.view(np.int64),
                    }
                )

    schema = f"doc_id {get_column_type(texts, 'doc_id')}, level int, start long, length long, name long"
    return texts.mapInArrow(parse_partition, schema)
