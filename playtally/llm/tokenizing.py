"""Encode text with a `tokenizers` file into little-endian unsigned 32-bit token ids.

Byte-level BPE never merges across the space that follows a word, and most words in a corpus repeat.
Texts are therefore split at those spaces, and each distinct word is encoded once using `tiktoken`'s
faster implementation of the same merges. Other tokenizer types encode whole texts. In both cases
the ids exactly match those of the original tokenizer.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from playtally.llm.arrays import lengths_to_offsets, sorted_unique
from playtally.llm.texts import to_utf8

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# `tiktoken` is quadratic in word length, so longer words fall back to the original tokenizer.
_LONG_WORD_BYTES = 500


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition. `folder` defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_text(encoding="utf-8")


def get_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = {
        token: model["vocab"].get(token) for token in [*map(chr, byte_decoder), *merged]
    }
    if None in ids.values() or any(
        ids[prev] >= ids[curr] for prev, curr in pairwise(merged)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ids.items()
    }


def _word_ends(data: bytes) -> np.ndarray:
    """Return the offsets of spaces that are guaranteed to follow a non-whitespace character."""
    codes = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(codes[2:] == ord(" ")) + 2
    prev = codes[spaces - 1]
    return spaces[
        (prev > ord(" "))
        & ~((prev >= 0x80) & _IS_MULTIBYTE_SPACE_BYTE[codes[spaces - 2]])
    ]


def _split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_with_offsets(parts: pa.Array) -> tuple[bytes, np.ndarray]:
    _, offset_buffer, data = parts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(parts) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


class Encoder:
    """Encode with a tokenizer definition and its merge ranks, treating special tokens as text."""

    def __init__(self, definition: str, ranks: dict[bytes, int] | None) -> None:
        self._definition, self._merges = definition, None
        if ranks:
            self._merges = tiktoken.Encoding(
                "merges",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _own_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text."""
        utf8_texts = to_utf8(texts)
        if not self._merges or not any(utf8_texts):
            return [
                np.array(self._own_ids(text.decode()), ID_TYPE).tobytes()
                for text in utf8_texts
            ]
        data = b"".join(utf8_texts)
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        word_offsets = sorted_unique(np.concatenate([text_offsets, _word_ends(data)]))
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        ids, offsets = _concat_with_offsets(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return [
            ids[start:stop]
            for start, stop in pairwise(
                offsets[word_offsets.searchsorted(text_offsets)]
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode runs of words that cannot merge, then split the ids per word by byte length."""
        data, offsets = _concat_with_offsets(words)
        is_long = np.diff(offsets, append=len(data)) > _LONG_WORD_BYTES
        breaks = np.flatnonzero(
            ~np.isin(offsets, _word_ends(data)) | is_long | np.roll(is_long, 1)
        )
        runs = []
        for start, stop in pairwise(breaks.tolist()):
            encode = self._own_ids if is_long[start] else self._merges.encode_ordinary
            runs.append(
                np.array(encode(data[offsets[start] : offsets[stop]].decode()), ID_TYPE)
            )
        ids = np.concatenate(runs)
        return _split_at_offsets(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
            * ids.itemsize,
        )
