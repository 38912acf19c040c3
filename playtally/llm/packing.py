"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition is tokenized and packed locally, with a fixed number of open windows. A piece goes
into the window with the tightest fit; if it fits none and the limit is reached, the fullest window
is emitted. Only windows still open at the end are shuffled, to be merged across partitions.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.frames import save_table, get_column_type
from playtally.llm.texts import split_batches, text_or_empty
from playtally.llm.tokenizing import ID_TYPE, Encoder, get_merge_ranks

_CHUNK_BYTES = 2**23
_WINDOWS_PER_BATCH = 256

# Number of partitions whose leftover windows are merged in one task.
_MERGED_PARTITIONS = 8

# Sequence id layout: partition id, one flag bit for merged leftovers, then a counter.
_COUNTER_BITS = 32


class Piece(NamedTuple):
    """A span of `length` tokens at index `start` in a document of `doc_tokens` tokens."""

    doc_id: object
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: float
) -> Iterator[tuple[list[Piece], bool]]:
    """Yield `(window, is_leftover)` as windows close; leftovers are still open when input ends."""
    by_free_space: list[tuple[int, int, list[Piece]]] = []
    for piece_index, piece in zip(count(), pieces):
        best_fit = bisect_left(by_free_space, (piece.length,))
        free_space, _, window = (
            by_free_space.pop(best_fit)
            if best_fit < len(by_free_space)
            else (capacity, 0, [])
        )
        window.append(piece)
        if free_space == piece.length:
            yield window, False
            continue
        if len(by_free_space) >= open_windows:
            yield by_free_space.pop(0)[2], False
        insort(by_free_space, (free_space - piece.length, piece_index, window))
    for _, _, window in by_free_space:
        yield window, True


def _cut(doc_id: object, ids: bytes, capacity: int) -> Iterator[Piece]:
    width = ID_TYPE.itemsize
    num_tokens = len(ids) // width
    for start in range(0, num_tokens, capacity):
        length = min(capacity, num_tokens - start)
        yield Piece(
            doc_id,
            start,
            length,
            num_tokens,
            ids[start * width : (start + length) * width],
        )


def _to_record_batches(
    windows: Iterable[tuple[list[Piece], bool]], first_id: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    numbered = enumerate(windows, first_id)
    while batch := list(islice(numbered, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (window, is_leftover) in batch:
            offset = 0
            for piece in window:
                rows.append((*piece, sequence_id, offset, is_leftover))
                offset += piece.length
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text with the `tokenizer` definition, append `end_id` and pack into sequences.

    Returns one row per piece: `doc_id, start, length, doc_tokens, token_ids, sequence_id, offset`.
    `token_ids` holds little-endian unsigned 32-bit ids. Pieces are contiguous from offset 0, and
    sequence ids are unique but not consecutive. Only documents longer than `capacity` are split.

    Null or empty text yields only `end_id`. Each row is a separate document, even with a null or
    duplicate id. Ties between windows go to the least recently used. Other columns are ignored,
    and empty input produces empty output.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        f"doc_id {get_column_type(texts, 'doc_id')}, start long, length long, doc_tokens long,"
        " token_ids binary, sequence_id long, offset long, is_leftover boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_merge_ranks(tokenizer))
    )
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_pieces() -> Iterator[Piece]:
            encoder = None
            for chunk in split_batches(batches, _CHUNK_BYTES):
                encoder = encoder or Encoder(*tokenizer_bc.value)
                for doc_id, ids in zip(
                    chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
                ):
                    yield from _cut(doc_id, ids + end_bytes, capacity)

        return _to_record_batches(
            pack_best_fit(iter_pieces(), capacity, open_windows), 0, arrow_schema
        )

    def merge_leftovers(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        longest_first = table.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        pieces = map(
            Piece, *(longest_first[name].to_pylist() for name in Piece._fields)
        )
        first_id = (2 * group_key[0].as_py() + 1) << _COUNTER_BITS
        batches = _to_record_batches(
            pack_best_fit(pieces, capacity, math.inf), first_id, arrow_schema
        )
        return pa.Table.from_batches(batches, arrow_schema)

    partition_bits = F.shiftleft(F.spark_partition_id().cast("long"), _COUNTER_BITS + 1)
    packed = texts.mapInArrow(pack_partition, schema)
    packed = save_table(
        packed.withColumn("sequence_id", partition_bits + F.col("sequence_id"))
    )
    partition_id = F.shiftright("sequence_id", _COUNTER_BITS + 1)
    merged = (
        packed.where("is_leftover")
        .withColumn("merger", partition_id - partition_id % _MERGED_PARTITIONS)
        .groupBy("merger")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where(~F.col("is_leftover")).unionByName(merged).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into `(sequence_id, token_ids, piece_lengths)`, padded to `capacity`.

    Sequences whose length is a power of two are not padded, since they can be batched by length.
    `piece_lengths` defines the boundaries that attention must not cross.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    pad_length = F.when(F.bit_count("used") == 1, 0).otherwise(capacity - F.col("used"))
    pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    ids = F.aggregate("pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.concat(ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias(
            "token_ids"
        ),
        F.col("pieces.length").alias("piece_lengths"),
    )
