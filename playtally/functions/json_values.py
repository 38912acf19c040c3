"""Strict JSON parsing and comparison, built on Spark's variant type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches up to and including the next unpaired surrogate escape.
_UP_TO_LONE_SURROGATE = r"\G((?:[^\\]++|\\u(?i:d[89ab])..\\u(?i:d[c-f])|\\(?!u(?i:d[89a-f])).)*+)\\u\p{XDigit}{4}"

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches a string and optional colon, an unsigned number, other text, or an unterminated string.
_TOKEN = rf'(?s){JSON_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[0-9][0-9.eE+-]*+|[^"0-9]++|".*+'
_EXPONENT_NUMBER = r"^([0-9]+)\.?([0-9]*)[eE]([+-]?0*[0-9]{1,3})$"
_NUMBER = r"^(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?$"
_BRACKET_OR_REST = rf'(?s)[\[\]{{}}]|(?:{JSON_STRING_PATTERN}|[^"\[\]{{}}]++)++|".*+'

# Spark's parser rejects 1,000 levels of nesting, numbers of 1,000 digits and keys of 50,000 bytes.
_SAFE_DEPTH = 500
_SAFE_TEXT_BYTES = 1000
_SAFE_NAME_BYTES = 40_000


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure variant parsing to keep the last value of a duplicate key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_with_sentinel(text: Column) -> Column:
    """Parse a single JSON value, returning null if there is trailing content.

    Spark's parsers ignore everything after the first value, so the text is wrapped in an array with
    its hash appended as a sentinel. The sentinel comes second only if the text was a single value.
    """
    sentinel = F.xxhash64(text)
    # Spark stores an unpaired surrogate as "?" anyway, but fails if that creates duplicate keys.
    replaced = F.regexp_replace(text, _UP_TO_LONE_SURROGATE, "$1?")
    sanitized = F.when(text.contains("\\u"), replaced).otherwise(text)
    wrapped = F.concat(
        F.lit("["), sanitized, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(is_single_value, F.try_variant_get(pair, "$[0]", "variant"))

    return evaluate_once(F.try_parse_json(wrapped), unwrap)


def _rewrite_tokens(text: Column, rewrite_token: Callable[[Column], Column]) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.array_join(F.transform(tokens, rewrite_token), "")


def _truncate_number(token: Column) -> Column:
    """Truncate a number toward zero and cap it at 20 digits. Other tokens are unchanged."""
    integer, fraction, exponent = (
        F.regexp_extract(token, _NUMBER, n) for n in (1, 2, 3)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    int_length = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    return (
        F.when(~token.rlike(_NUMBER), token)
        .when((digits == "") | (int_length < 1), "0")
        .otherwise(F.rpad(digits, F.least(int_length, F.lit(20)).cast("int"), "0"))
    )


def truncate_imprecise_numbers(text: Column) -> Column:
    """Truncate all numbers in the text to integers if any could lose precision in a variant."""
    is_inexact = text.rlike("[0-9][eE][0-9+-]|[0-9.]{38}") & F.is_valid_utf8(text)
    return F.when(is_inexact, _rewrite_tokens(text, _truncate_number)).otherwise(text)


def _shorten_token(token: Column) -> Column:
    """Replace an oversized object key with its 128-character digest, and truncate numbers."""
    key = F.try_parse_json(F.left(token, F.length(token) - 1)).cast("string")
    digest = F.concat(F.lit('"'), F.sha2(key, 512), F.lit('":'))
    is_too_long = (F.octet_length(token) > _SAFE_NAME_BYTES) & token.rlike(
        f"^{JSON_STRING_PATTERN}\\s*:$"
    )
    return F.coalesce(F.when(is_too_long, digest), _truncate_number(token))


def _limit_nesting_depth(text: Column) -> Column:
    """Replace the values at every `_SAFE_DEPTH`-th nesting level with digests, innermost first.

    Each value is parsed separately. Returns null if any of them is invalid JSON.
    """

    def state(depth: Column, buffer: Column, stack: Column) -> Column:
        return F.struct(depth.alias("depth"), buffer.alias("own"), stack.alias("outer"))

    def depth_delta(token: Column) -> Column:
        return token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")

    def consume(acc: Column, token: Column) -> Column:
        depth = acc.depth + depth_delta(token)
        buffer = F.concat(acc.own, token)
        level = F.floor(depth / _SAFE_DEPTH)
        stack = acc["outer"]
        digest = F.sha2(F.to_json(_parse_with_sentinel(buffer)), 256)
        collapsed = F.concat(F.get(stack, 0), F.lit('["'), digest, F.lit('"]'))
        return (
            F.when(
                level > F.size(stack),
                state(depth, token, F.array_prepend(stack, acc.own)),
            )
            .when(
                level < F.size(stack),
                state(depth, collapsed, F.slice(stack, 2, F.size(stack))),
            )
            .otherwise(state(depth, buffer, stack))
        )

    def track_depth(depth: Column, token: Column) -> Column:
        return F.when(depth < _SAFE_DEPTH, depth + depth_delta(token))

    tokens = F.regexp_extract_all(text, F.lit(_BRACKET_OR_REST), 0)
    initial = state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    flattened = F.aggregate(
        tokens, initial, consume, lambda acc: F.when(acc.depth == 0, acc.own)
    )
    return F.when(
        F.isnull(F.aggregate(tokens, F.lit(0), track_depth)), flattened
    ).otherwise(text)


def strict_variant(text: Column) -> Column:
    """Parse text as a variant, or null unless it is exactly one strict JSON value in valid UTF-8.

    Input that may have exceeded a parser limit is retried with oversized keys and deeply nested
    values replaced by digests, and with numbers truncated to integers.
    """
    reduced = evaluate_once(_rewrite_tokens(text, _shorten_token), _limit_nesting_depth)
    retry = F.when(
        F.octet_length(text) > _SAFE_TEXT_BYTES,
        evaluate_once(reduced, _parse_with_sentinel),
    )
    return F.when(F.is_valid_utf8(text), F.coalesce(_parse_with_sentinel(text), retry))


def json_type(value: Column) -> Column:
    """Return the JSON type (number, string, boolean, null, array, object), or NULL if missing."""
    first_char = F.substring(F.to_json(value), 1, 1)
    variant_schema = F.schema_of_variant(value)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(F.isnotnull(value), "number")
    )


def is_object(value: Column, path: str) -> Column:
    """Check whether a variant has an object at `path`, without reading the object's contents."""
    return F.isnotnull(F.try_variant_get(value, path, "struct<>"))


def has_member(value: Column, path: str) -> Column:
    """Check whether `path` exists in a variant, even if its value is a JSON null."""
    return F.isnotnull(F.try_variant_get(value, path, "variant"))


def json_string(value: Column, path: str) -> Column:
    """Return the value at a variant's `path` if it is a JSON string, otherwise null."""
    text = F.try_variant_get(value, path, "string")
    node = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", text)


def _expand_exponent(token: Column) -> Column:
    """Convert scientific notation such as 1.5e3 to plain decimal. Other tokens are unchanged."""
    integer, fraction, exponent = (
        F.regexp_extract(token, _EXPONENT_NUMBER, n) for n in (1, 2, 3)
    )
    shift = exponent.cast("int")
    zeros = F.repeat(F.lit("0"), F.abs(shift) + 1)
    digits = F.concat(zeros, integer, fraction, zeros)
    decimal_pos = F.length(zeros) + F.length(integer) + shift
    padded = F.concat(
        F.left(digits, decimal_pos), F.lit("."), F.substr(digits, decimal_pos + 1)
    )
    trimmed = F.regexp_replace(padded, r"^0+(?=[0-9])|(?<=[0-9])0+$", "")
    return F.when(token.rlike(_EXPONENT_NUMBER), trimmed).otherwise(token)


def json_fingerprint(text: Column) -> Column:
    """Hash the canonical form of well-formed JSON, so that equal values get the same digest.

    Key order, whitespace, escapes and number formatting are ignored. Variant parsing normalizes all
    of these except exponents, which are expanded first. Input that exceeds the parser's limits is
    hashed verbatim.
    """
    expanded = _rewrite_tokens(text, _expand_exponent)
    normalized = F.when(text.rlike("[0-9][eE][0-9+-]"), expanded).otherwise(text)
    return F.unhex(
        F.sha2(F.coalesce(F.to_json(F.try_parse_json(normalized)), text), 256)
    )
