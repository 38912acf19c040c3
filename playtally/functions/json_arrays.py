"""Split JSON arrays of any length into chunks that fit within the variant size limit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.json_values import (
    JSON_STRING_PATTERN,
    evaluate_once,
    strict_variant,
)

ELEMENTS_PER_CHUNK = 4096

_SMALL_BYTES = 2**20
_MAX_NESTING_DEPTH = 32

# A variant is limited to 128 MB and can be several times larger than its JSON text.
_SAFE_VARIANT_BYTES = 2**24


def _build_chunk_pattern() -> str:
    """Build a regex for `ELEMENTS_PER_CHUNK` elements and a comma if more follow, else the rest."""
    container = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        container = (
            rf'[\[{{](?:[^"\[\]{{}}]++|{JSON_STRING_PATTERN}|{container})*+[\]}}]'
        )
    element = rf'(?:[^",\[\]{{}}]++|{JSON_STRING_PATTERN}|{container})++'
    return rf"(?s)\G((?:{element},){{{ELEMENTS_PER_CHUNK - 1}}}+{element}(?=,\s*+\S)|.++),?"


def parse_json_array(text: Column) -> Column:
    """Parse text into an array of variants, or null unless it is exactly one strict JSON array."""
    return F.try_variant_get(strict_variant(text), "$", "array<variant>")


def _is_array(part: Column) -> Column:
    too_large = (F.octet_length(part) > _SAFE_VARIANT_BYTES) & F.isnotnull(
        F.json_array_length(part)
    )
    error = F.raise_error(
        "A JSON array has an element that is too large or too deep to read"
    )
    return (
        F.when(F.isnotnull(strict_variant(part)), True)
        .when(too_large, error)
        .eqNullSafe(True)
    )


def split_json_array(text: Column) -> Column:
    """Split a large array into ordered chunks of `ELEMENTS_PER_CHUNK` for `parse_json_array`.

    Returns null if any chunk of a large input is malformed. A valid chunk that can't be split small
    enough raises an error, so that hitting a limit is never mistaken for corrupt data.
    """
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    contents = F.substr(trimmed, F.lit(2), F.length(trimmed) - 2)
    matches = F.regexp_extract_all(contents, F.lit(_build_chunk_pattern()), 1)
    chunks = F.transform(matches, lambda chunk: F.concat(F.lit("["), chunk, F.lit("]")))
    validated = evaluate_once(
        chunks, lambda items: F.when(F.forall(items, _is_array), items)
    )
    is_bracketed = (
        trimmed.startswith("[") & trimmed.endswith("]") & F.is_valid_utf8(text)
    )
    return F.when(F.octet_length(text) <= _SMALL_BYTES, F.array(text)).when(
        is_bracketed, validated
    )
