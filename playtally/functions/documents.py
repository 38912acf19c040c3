"""Parse counters from a statistics document.

Both parsers return an array with one map from stat key to integer per requested member of `stats`.
The typed parser is the fast path for typical documents, whose counters are plain integers. The
variant parser accepts any document and converts each member individually.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from playtally.functions.json_values import json_type
from playtally.model import LONG, MAX_KEY_LENGTH, SECTIONS, TEXT, schema_of

# ASCII digits with an optional sign, surrounding whitespace and single underscores as separators.
_INTEGER_TEXT = r"(?U)\A\s*+[+-]?[0-9]++(?:_[0-9]++)*+\s*+\z"

# Sentinel for integers that overflow 64 bits. It fails the range check like any negative value.
_OVERFLOW = -1

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def section_member_names(namespace: str) -> tuple[str, ...]:
    """Return the namespaced `stats` member names of the nine sections."""
    return tuple(namespace + section for section in SECTIONS)


def in_range(counters: Column) -> Column:
    """Check that a map's keys and values are within the store's limits. A null map passes."""
    keys_valid = F.forall(
        F.map_keys(counters), lambda key: F.length(key) <= MAX_KEY_LENGTH
    )
    return F.isnull(counters) | (
        keys_valid & F.forall(F.map_values(counters), lambda n: n >= 0)
    )


def is_plain(counters: Column) -> Column:
    """Return true if a map from the typed parser can be stored as is, otherwise false or null.

    Key length is measured in bytes for speed; borderline cases fall back to the variant parser.
    """
    keys = F.map_keys(counters)
    return F.isnull(counters) | (
        F.forall(keys, lambda key: F.octet_length(key) <= MAX_KEY_LENGTH)
        & F.forall(F.map_values(counters), lambda number: number >= 0)
        & (F.size(F.array_distinct(keys)) == F.size(counters))
    )


def parse_typed_document(
    body: Column, body_hash: Column, members: Sequence[str]
) -> Column:
    """Parse `body` between two sentinels containing its hash, so trailing text can be detected."""
    stats_schema = schema_of(**dict.fromkeys(members, MapType(TEXT, LONG)))
    schema = schema_of(
        items=ArrayType(schema_of(stats=stats_schema, seal=LONG)), unread=TEXT
    )
    sentinel = F.concat(F.lit('{"seal":'), body_hash.cast("string"), F.lit("}"))
    comma = F.lit(",")
    wrapped = F.concat(
        F.lit('{"items":['), sentinel, comma, body, comma, sentinel, F.lit("]}")
    )
    return F.when(F.is_valid_utf8(body), F.from_json(wrapped, schema, _STRICT_JSON))


def extract_typed_counters(
    parsed: Column, body_hash: Column, members: Sequence[str]
) -> Column:
    """Extract sections from `parse_typed_document`, or null unless all text matched the schema."""
    head, document, tail = (F.get(parsed["items"], index) for index in range(3))
    valid = (
        F.isnull(parsed["unread"])
        & (head["seal"] == body_hash)
        & (tail["seal"] == body_hash)
    )
    stats = document["stats"]
    return F.when(
        valid & F.isnotnull(stats), F.array(*(stats[name] for name in members))
    )


def extract_section_members(document: Column, members: Sequence[str]) -> Column:
    """Extract each section of a variant as a map, or null where the section is not an object."""
    paths = (f"$.stats['{name}']" for name in members)
    return F.array(
        *(F.try_variant_get(document, path, "map<string,variant>") for path in paths)
    )


def to_counter_value(value: Column) -> Column:
    """Coerce a variant to an integer, or null if it is not convertible.

    Numbers are truncated toward zero, true is 1, false is 0, and strings must be integer literals.
    """
    text = F.try_variant_get(value, "$", "string")
    parsed_int = F.regexp_replace(text, "[^0-9-]", "").try_cast("bigint")
    number = F.try_variant_get(value, "$", "bigint")
    overflow = F.lit(_OVERFLOW)
    return F.coalesce(
        F.to_json(value).try_cast("bigint"),
        F.when(
            json_type(value).isin("number", "boolean"), F.coalesce(number, overflow)
        ),
        F.when(text.rlike(_INTEGER_TEXT), F.coalesce(parsed_int, overflow)),
    )


def convert_counters(sections: Column) -> Column:
    """Coerce values from `extract_section_members` to integers, dropping those that fail."""
    return F.transform(
        sections,
        lambda members: F.map_filter(
            F.transform_values(members, lambda _, value: to_counter_value(value)),
            lambda _, number: F.isnotnull(number),
        ),
    )
