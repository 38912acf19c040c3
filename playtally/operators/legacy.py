"""Migrate legacy store tables to the current schemas and validation rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playtally.functions.time import timestamp_literal
from playtally.model import COUNTER_KEY, COUNTERS_SCHEMA, PLAYERS_SCHEMA, TIME
from playtally.operators.joins import (
    join_aggregate,
    union_with_labels,
    split_by_key_bitmap,
    union_all,
)
from playtally.operators.merge import build_section_tombstones
from playtally.operators.quality import get_row_rules


def add_missing_columns(
    df: DataFrame, schema: StructType, default_ts: datetime
) -> DataFrame:
    """Add the columns of `schema` missing from `df`, without dropping or casting existing ones.

    Timestamps default to `default_ts`, `stat_key` to the empty string and the rest to null.
    """

    def get_default_value(field: StructField) -> Column:
        if field.dataType == TIME:
            return timestamp_literal(default_ts)
        return F.lit("" if field.name == "stat_key" else None).cast(field.dataType)

    existing_cols = {name.lower() for name in df.columns}
    return df.withColumns(
        {f.name: get_default_value(f) for f in schema if f.name not in existing_cols}
    )


def _with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add `reason`: the first validation rule the row fails, or null if it is valid."""
    violations = (F.when(rule, name) for name, rule in get_row_rules(df).items())
    return df.withColumn("reason", F.coalesce(*violations))


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return _with_rejection_reason(df).filter(F.isnull("reason"))


def get_rejected_rows(dump_players: DataFrame, dump_counters: DataFrame) -> DataFrame:
    """Return the dump rows that fail validation, with `table_name` and `reason`.

    A counter with no valid player row in the dump is rejected as an `orphan`.
    """
    valid_uuids = (
        _filter_valid_rows(dump_players)
        .select("uuid")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    counters = (
        join_aggregate(
            _with_rejection_reason(dump_counters), valid_uuids, ["uuid"], "left"
        )
        .withColumn("reason", F.coalesce("reason", F.when(F.isnull("known"), "orphan")))
        .drop("known")
    )
    combined = union_with_labels(
        "table_name",
        {"players": _with_rejection_reason(dump_players), "counters": counters},
    )
    return combined.filter(F.isnotnull("reason"))


def get_importable_players(
    dump_players: DataFrame, players: DataFrame, import_ts: datetime
) -> DataFrame:
    """Return valid dump players missing from the store, with timestamps set to `import_ts`.

    Players are deduplicated by uuid, keeping the maximum name.
    """
    deduplicated = (
        _filter_valid_rows(dump_players)
        .groupBy("uuid")
        .agg(F.max("name").alias("name"))
    )
    return add_missing_columns(
        deduplicated.join(players, "uuid", "left_anti"), PLAYERS_SCHEMA, import_ts
    )


def build_counter_import_patch(
    dump_counters: DataFrame,
    imported_uuids: DataFrame,
    counters: DataFrame,
    import_ts: datetime,
) -> DataFrame:
    """Build a patch that replaces all counters of `imported_uuids` with their valid dump counters.

    Duplicate keys in the dump resolve to their maximum value.
    """
    deduplicated = (
        _filter_valid_rows(dump_counters)
        .join(imported_uuids, "uuid", "left_semi")
        .groupBy(*COUNTER_KEY)
        .agg(F.max("stat_value").alias("stat_value"))
    )
    candidates, _ = split_by_key_bitmap(counters, imported_uuids, "uuid")
    tombstones = build_section_tombstones(candidates, imported_uuids)
    return union_all(
        [add_missing_columns(deduplicated, COUNTERS_SCHEMA, import_ts), tombstones]
    )
