"""Validate fetched files and flatten their counters.

A *snapshot* is a fetched file together with its `uuid`, its `status` and one column per section,
which maps stat keys to integers and is null if the section has no counters. The status is the
first of these that applies:

- `ignored`: the file is in a subfolder or its name doesn't end in `.json`.
- `malformed`: the body is not exactly one strict JSON value.
- `bad_shape`: the root, or the `stats` member if present, is not an object.
- `out_of_range`: the uuid or a stat key is too long, or a value is negative or overflows 64 bits.
- `valid`: all other files, including those without counters.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import sum_map_values, sum_or_zero
from playtally.functions.documents import (
    convert_counters,
    to_counter_value,
    in_range,
    is_plain,
    section_member_names,
    extract_section_members,
    extract_typed_counters,
    parse_typed_document,
)
from playtally.functions.json_values import (
    evaluate_once,
    has_member,
    is_object,
    json_type,
    allow_duplicate_json_keys,
    strict_variant,
    truncate_imprecise_numbers,
)
from playtally.model import MAX_UUID_LENGTH, NAMESPACE, PLAY_TIME, SECTIONS

VALID = "valid"
IGNORED = "ignored"
MALFORMED = "malformed"
BAD_SHAPE = "bad_shape"
OUT_OF_RANGE = "out_of_range"
REJECTED_STATUSES = (MALFORMED, BAD_SHAPE, OUT_OF_RANGE)
RULE_VIOLATION_STATUSES = (BAD_SHAPE, OUT_OF_RANGE)

_SUFFIX = ".json"


@cache
def _parse_exact_variant() -> Column:
    return evaluate_once(truncate_imprecise_numbers(F.col("body")), strict_variant)


@cache
def _build_parsing_steps(
    sections: tuple[str, ...], members: tuple[str, ...]
) -> dict[str, Column]:
    """Build the columns that derive `_outcome` from `uuid` and `body`, in dependency order."""
    uuid = F.col("uuid")
    body = F.col("body")
    body_hash = F.col("_seal")
    plain = F.col("_plain")
    variant = F.col("_variant")
    maps = F.col("_maps")
    status = F.col("_status")
    has_valid_uuid = F.length(uuid) <= MAX_UUID_LENGTH
    has_bad_shape = ~is_object(variant, "$") | (
        ~is_object(variant, "$.stats") & has_member(variant, "$.stats")
    )
    section_cols = (
        F.when((status == VALID) & (F.size(maps[index]) > 0), maps[index]).alias(
            section
        )
        for index, section in enumerate(sections)
    )
    return {
        "_seal": F.xxhash64(body),
        "_parsed": parse_typed_document(body, body_hash, members),
        "_typed": extract_typed_counters(F.col("_parsed"), body_hash, members),
        "_plain": F.coalesce(
            has_valid_uuid & F.forall("_typed", is_plain), F.lit(False)
        ),
        "_variant": F.when(~plain, _parse_exact_variant()),
        "_maps": F.when(plain, F.col("_typed")).otherwise(
            convert_counters(extract_section_members(variant, members))
        ),
        "_status": F.when(plain, VALID)
        .when(F.isnull(uuid), IGNORED)
        .when(F.isnull(variant), MALFORMED)
        .when(has_bad_shape, BAD_SHAPE)
        .when(has_valid_uuid & F.forall(maps, in_range), VALID)
        .otherwise(OUT_OF_RANGE),
        "_outcome": F.struct(
            status.alias("status"), plain.alias("plain"), *section_cols
        ),
    }


def parse_documents(
    documents: DataFrame,
    namespace: str = NAMESPACE,
    extra_sections: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `status` and the section columns to rows of `uuid` and `body`, without a shuffle.

    Also adds `plain`, which is true if all section values were integers that needed no coercion.
    `extra_sections` maps sections beyond the nine built-in ones to their member names in `stats`.
    """
    allow_duplicate_json_keys(documents.sparkSession)
    df = documents
    extra_sections = extra_sections or {}
    steps = _build_parsing_steps(
        (*SECTIONS, *extra_sections),
        (*section_member_names(namespace), *extra_sections.values()),
    )
    for name, expr in steps.items():
        df = df.withColumn(name, expr)
    # Use a generator to block predicate pushdown. A filter on a projected column would be pushed
    # down with its own copy of the parsing expression.
    return df.select(*documents.columns, F.inline(F.array("_outcome")))


def parse_snapshots(
    files: DataFrame,
    namespace: str = NAMESPACE,
    extra_sections: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each row into a snapshot, keeping duplicate deliveries. Supports streaming input."""
    file_name = F.col("file_name")
    stem = F.left(file_name, F.length(file_name) - len(_SUFFIX))
    uuid = F.when(file_name.endswith(_SUFFIX) & ~file_name.contains("/"), stem)
    return parse_documents(files.withColumn("uuid", uuid), namespace, extra_sections)


def only_valid(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that passed validation and can be synced."""
    return snapshots.filter(F.col("status") == VALID)


def parse_valid_snapshots(files: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Parse `files` and return only the valid snapshots.

    Duplicate deliveries are kept. Most aggregations are unaffected by them, and the rest
    deduplicate after column pruning, which is cheaper than shuffling every body.
    """
    return only_valid(parse_snapshots(files, namespace))


def get_rejected_files(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated files to quarantine, with their body and status."""
    rejected = snapshots.filter(F.col("status").isin(*REJECTED_STATUSES))
    return rejected.select(
        "file_id", "run_id", "sync_ts", "file_name", "status", "body"
    ).distinct()


def play_ticks(namespace: str = NAMESPACE) -> Column:
    """Return a snapshot's lifetime play time in ticks, or null if missing."""
    return F.try_element_at("custom", F.lit(namespace + PLAY_TIME))


@cache
def per_section(value_col: str, sections: tuple[str, ...] = SECTIONS) -> Column:
    """Build a generator that unpivots the section columns into `section` and `value_col`."""
    structs = (
        F.struct(F.lit(s).alias("section"), F.col(s).alias(value_col)) for s in sections
    )
    return F.inline(F.array(*structs))


def extract_sections(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-empty section, with `columns`, `section` and the `counters` map."""
    return snapshots.select(*columns, per_section("counters")).filter(
        F.isnotnull("counters")
    )


def flatten_counters(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per counter, with `columns`, `section`, `stat_key` and `stat_value`."""
    return extract_sections(snapshots, *columns).select(
        *columns, "section", F.explode("counters").alias("stat_key", "stat_value")
    )


def section_census(snapshots: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Count valid files and players by `stats` member and sync outcome.

    The outcome is `unknown` if the name is not one of the nine sections, `not_object` if the value
    is not an object, `empty` if it yields no counters, and `kept` otherwise.
    """
    member_name = F.col("member_name")
    stats = F.try_variant_get(
        F.try_parse_json("body"), "$.stats", "map<string,struct<>>"
    )
    non_empty_sections = F.array(
        *(F.when(F.isnotnull(s), namespace + s) for s in SECTIONS)
    )
    outcome = (
        F.when(~member_name.isin([namespace + s for s in SECTIONS]), "unknown")
        .when(F.array_contains("kept", member_name), "kept")
        .when(F.isnotnull("as_object"), "empty")
        .otherwise("not_object")
    )
    return (
        snapshots.select("file_id", "uuid", "body", non_empty_sections.alias("kept"))
        .select(
            "file_id",
            "uuid",
            "kept",
            F.explode(stats).alias("member_name", "as_object"),
        )
        .groupBy("member_name", outcome.alias("outcome"), "uuid")
        .agg(F.count_distinct("file_id").alias("files"))
        .groupBy("member_name", "outcome")
        .agg(F.sum("files").alias("files"), F.count("*").alias("players"))
    )


def coercion_audit(snapshots: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Count kept and dropped values and sum the resulting counters, by section and JSON type.

    `snapshots` must contain each valid file exactly once. Only non-`plain` files are reparsed.
    """

    def build_summary(value_type: Column, count: Column, total: Column) -> Column:
        return F.struct(
            value_type.alias("json_type"), count.alias("members"), total.alias("total")
        )

    def summarize_plain(counters: Column) -> Column:
        section_summary = build_summary(
            F.lit("number"), F.size(counters), sum_map_values(counters)
        )
        return F.when(F.isnotnull(counters), F.array(section_summary))

    def summarize_coerced(members: Column) -> Column:
        values = F.map_values(members)
        return F.transform(
            values, lambda v: build_summary(json_type(v), F.lit(1), to_counter_value(v))
        )

    plain = F.col("plain")
    member_count = F.col("members")
    is_dropped = F.isnull("total")
    summaries = F.when(
        plain, F.transform(F.array(*SECTIONS), summarize_plain)
    ).otherwise(
        F.transform(
            extract_section_members(F.col("variant"), section_member_names(namespace)),
            summarize_coerced,
        )
    )
    return (
        snapshots.withColumn("variant", F.when(~plain, _parse_exact_variant()))
        .select(F.posexplode(summaries).alias("place", "tallies"))
        .select(
            F.lit(list(SECTIONS))[F.col("place")].alias("section"), F.inline("tallies")
        )
        .groupBy("section", "json_type")
        .agg(
            sum_or_zero(F.when(~is_dropped, member_count)).alias("kept"),
            sum_or_zero(F.when(is_dropped, member_count)).alias("dropped"),
            sum_or_zero("total").alias("value_total"),
        )
    )
