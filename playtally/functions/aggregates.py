"""Column expressions for aggregating counters and files.

Frequently reused expressions are memoized, since building each subexpression requires a JVM call.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.model import FILE_ORDER

WIDE_DECIMAL_TYPE = "decimal(38,0)"


def is_stat(section: str, stat_key: str) -> Column:
    """Check whether a counter matches the given section and stat key."""
    return (F.col("section") == section) & (F.col("stat_key") == stat_key)


@cache
def value_in(section: str) -> Column:
    """Return the counter's value if it belongs to `section`, otherwise null."""
    return F.when(F.col("section") == section, F.col("stat_value"))


@cache
def keys_in(section: str) -> Column:
    """Count a player's stat keys in `section`. Keys are unique, so no distinct count is needed."""
    return F.count_if(F.col("section") == section)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def wide_sum(value: Column) -> Column:
    """Sum bigints into a `WIDE_DECIMAL_TYPE` result, which may exceed 64 bits.

    The high and low 32 bits are summed as bigints, which is much faster than summing decimals.
    """
    high_sum = F.sum(F.shiftright(value, 32)).cast(WIDE_DECIMAL_TYPE)
    return high_sum * 2**32 + F.sum(value.bitwiseAND(2**32 - 1))


@cache
def newest(column: str) -> Column:
    """Return `(sync_ts, file_id, value)` from the group's latest file with a non-null `column`."""
    return F.max_by(
        F.struct(*FILE_ORDER, F.col(column).alias("value")),
        F.when(F.isnotnull(column), F.struct(*FILE_ORDER)),
    )


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers using decimal arithmetic, rounding half away from zero to four places."""
    return (dividend.cast("decimal(20,0)") / divisor.cast("decimal(20,0)")).cast(
        "decimal(24,4)"
    )


def sum_map_values(counters: Column | str, result_type: str = "bigint") -> Column:
    """Sum the values of a counter map. Use `WIDE_DECIMAL_TYPE` for intermediate sums."""
    return F.aggregate(
        F.map_values(counters), F.lit(0).cast(result_type), lambda acc, x: acc + x
    )


def lookup(mapping: Mapping[str, str], key_col: str) -> Column:
    """Look up the value of `key_col` in `mapping`, returning null if it is missing."""
    return F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))[
        F.col(key_col)
    ]


def number_array(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array from one JSON string to avoid a JVM expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
