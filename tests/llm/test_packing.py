"""Test token IDs against the reference tokenizer, and sequence packing invariants."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from playtally.llm.plans import TOKENIZER_FILE, packed_pieces, read_table
from playtally.llm.tokenizing import ID_TYPE, Encoder, get_merge_ranks, read_tokenizer
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
)

TRICKY_PARTS = [*" \n\t\r\x0b\x1c\x00\x85\xa0   　àÀé𝄞'sa1.²", "  ", "'ll", "the"]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return Encoder(
        tokenizer_json, get_merge_ranks(tokenizer_json)
    ), make_reference_encoder(tokenizer_json)


def make_reference_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(token_ids):
    return np.frombuffer(token_ids, ID_TYPE).tolist()


def sequence_lengths(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TRICKY_PARTS)).map("".join) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, reference_encode = both_encoders
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert list(map(unpacked, encoded)) == list(map(reference_encode, texts))


def test_best_fit_selects_tightest_window_and_emits_fullest():
    pieces = [Piece(None, 0, length, length, b"") for length in (6, 7, 2, 5, 4, 3)]
    windows = [
        ([p.length for p in window], is_leftover)
        for window, is_leftover in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([5, 3], True)]


def test_every_token_is_packed_exactly_once(cluster_like, definition):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, n % 50) for n in range(400)),
    ]
    docs = with_clashing_columns(documents(cluster_like, texts)).repartition(5)
    pieces = pack_documents(
        docs, definition, end_id=1, capacity=128, open_windows=8
    ).collect()
    tokens_by_doc = defaultdict(list)
    reference_encode = make_reference_encoder(definition)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpacked(piece.token_ids)
    assert tokens_by_doc == {
        n: [*reference_encode(text), 1] for n, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert np.mean(sequence_lengths(pieces, 128)) > 0.97 * 128


def test_packs_duplicate_rows_and_null_ids(spark, definition):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"
    )
    pieces = pack_documents(docs, definition, end_id=1, capacity=16)
    assert sequence_lengths(pieces.collect(), 16) == [6]
    [sequence] = assemble_sequences(pieces, pad_id=9, capacity=16).collect()
    assert unpacked(sequence.token_ids) == [64, 1] * 3 + [9] * 10
    assert sequence.piece_lengths == [2, 2, 2]
    [unpadded] = assemble_sequences(
        pieces.filter("offset < 4"), pad_id=9, capacity=16
    ).collect()
    assert unpacked(unpadded.token_ids) == [64, 1] * 2


def test_empty_input_returns_no_pieces(spark, definition):
    assert (
        collect_sorted_rows(pack_documents(documents(spark, []), definition, end_id=1))
        == []
    )


def test_documents_table_is_packed_with_little_padding(spark, medium_dir, definition):
    pieces = packed_pieces(spark, medium_dir).collect()
    reference_encode = make_reference_encoder(definition)
    docs = read_table(spark, medium_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*reference_encode(doc.text), 1], ID_TYPE) for doc in docs
    }
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces, 2048)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(lengths)
    )
