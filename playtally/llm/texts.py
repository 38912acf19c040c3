"""Texts inside tasks: Arrow batches cut to a bounded size, and the words of many texts at once.

A word is a run of anything but ASCII white space. Words are known by a 64-bit hash of their bytes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.llm.arrays import lengths_to_offsets, hash_spans, slice_by_budget

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Working arrays take some tens of bytes for each byte of text.
CHUNK_BYTES = 2**19


def build_folding_table(separators: str) -> bytes:
    """A `bytes.translate` table that lower-cases A-Z and turns `separators` into spaces."""
    before = string.ascii_uppercase + separators
    after = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(before.encode(), after.encode())


_WHITESPACE_FOLDING_TABLE = build_folding_table(string.whitespace)


def text_or_empty(column: Column | str) -> Column:
    """The text, empty where it is null, with U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count(column: Column | str) -> Column:
    """The number of words in a text; 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def to_utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of at most `max_bytes` or of a single text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut into `text_slices` of their column `text`."""
    for batch in batches:
        for part in text_slices(batch["text"], max_bytes):
            yield batch[part]


@dataclass(frozen=True)
class WordSpans:
    """Words as spans of `data`. Those of text `n` are numbers `bounds[n]` to `bounds[n + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(
    texts: Sequence[bytes], folding: bytes = _WHITESPACE_FOLDING_TABLE
) -> WordSpans:
    """The words of `texts` after a `folding_table`."""
    data = b" ".join([b"", *texts, b""]).translate(folding)
    inside = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[0::2].copy()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return WordSpans(data, starts, edges[1::2] - starts, bounds)
