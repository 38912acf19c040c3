"""Data quality checks for the store and its sync runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import sum_or_zero
from playtally.model import (
    COUNTER_KEY,
    MAX_KEY_LENGTH,
    MAX_NAME_LENGTH,
    MAX_UUID_LENGTH,
    NAMESPACE,
    SECTIONS,
    Store,
)
from playtally.operators.joins import union_all
from playtally.operators.merge import diff_counters
from playtally.operators.names import RUN_PLAYER_KEY
from playtally.operators.snapshots import (
    IGNORED,
    REJECTED_STATUSES,
    VALID,
    flatten_counters,
    parse_documents,
)

MAX_LENGTHS = {
    "uuid": MAX_UUID_LENGTH,
    "name": MAX_NAME_LENGTH,
    "stat_key": MAX_KEY_LENGTH,
}


def _get_key_columns(df: DataFrame) -> list[str]:
    return [column for column in COUNTER_KEY if column in df.columns]


def get_row_rules(df: DataFrame) -> dict[str, Column]:
    """Return the table's row-level validation rules as predicates that are true on violation."""
    length_violations = (
        F.length(c) > limit for c, limit in MAX_LENGTHS.items() if c in df.columns
    )
    rules = {
        "null_key": reduce(or_, map(F.isnull, _get_key_columns(df))),
        "too_long": reduce(or_, length_violations),
    }
    if "section" in df.columns:
        rules["negative_value"] = F.col("stat_value") < 0
        rules["unknown_section"] = ~F.col("section").isin(*SECTIONS)
    return rules


def count_violations(
    table_name: str, df: DataFrame, parent: DataFrame | None = None
) -> DataFrame:
    """Return `(table_name, rule, violations)` for each applicable rule, in a single table scan.

    Checks the rules from `get_row_rules`, `duplicate_key` and, if `parent` is given, `orphan`.
    """
    rules = get_row_rules(df)
    counts = (
        df.groupBy(*_get_key_columns(df))
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(rule).alias(n) for n, rule in rules.items()),
        )
        .withColumn("duplicate_key", F.when(F.col("null_key") == 0, F.col("rows") - 1))
    )
    rule_names = [*rules, "duplicate_key"]
    if parent is not None:
        parent_keys = parent.select("uuid").distinct().withColumn("known", F.lit(True))
        counts = (
            counts.groupBy("uuid")
            .agg(*(F.sum(column).alias(column) for column in ("rows", *rule_names)))
            .join(parent_keys, "uuid", "left")
            .withColumn(
                "orphan", F.when(F.isnotnull("uuid") & F.isnull("known"), F.col("rows"))
            )
        )
        rule_names.append("orphan")
    totals = counts.agg(*(sum_or_zero(rule).alias(rule) for rule in rule_names))
    return totals.unpivot(
        F.lit(table_name).alias("table_name"), rule_names, "rule", "violations"
    )


def check_store(store: Store) -> DataFrame:
    """Run `count_violations` on all three store tables."""
    return union_all(
        [
            count_violations("players", store.players),
            count_violations("player_stats", store.raw, store.players),
            count_violations("counters", store.counters, store.players),
        ]
    )


def reconcile_counters(
    raw: DataFrame, counters: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Return mismatches between the counters table and the raw documents.

    `finding` is `missing` (only in the document), `stale` (only in the table) or `different`.
    """
    documents = raw.select("uuid", F.col("stats_json").alias("body"))
    expected_counters = flatten_counters(parse_documents(documents, namespace), "uuid")
    change = F.col("change")
    finding = F.when(change == "insert", "missing").when(change == "delete", "stale")
    return diff_counters(counters, expected_counters).select(
        *COUNTER_KEY,
        finding.otherwise("different").alias("finding"),
        F.col("new_value").alias("raw_value"),
        F.col("old_value").alias("stored_value"),
    )


def outcome_counts() -> list[Column]:
    """Build aggregates counting `processed`, `skipped` and `ignored` files in distinct snapshots."""
    status = F.col("status")
    return [
        F.count_if(status == VALID).alias("processed"),
        F.count_if(status.isin(*REJECTED_STATUSES)).alias("skipped"),
        F.count_if(status == IGNORED).alias("ignored"),
    ]


def run_report(snapshots: DataFrame, names: DataFrame) -> DataFrame:
    """Return each sync run's `outcome_counts`, unnamed valid file count and name cache size."""
    per_player = (
        snapshots.select("file_id", "run_id", "sync_ts", "uuid", "status")
        .distinct()
        .groupBy(*RUN_PLAYER_KEY)
        .agg(F.min("sync_ts").alias("sync_ts"), *outcome_counts())
    )
    return (
        per_player.join(names.withColumn("listed", F.lit(True)), RUN_PLAYER_KEY, "full")
        .groupBy("run_id")
        .agg(
            F.min("sync_ts").alias("sync_ts"),
            *(
                F.sum(outcome).alias(outcome)
                for outcome in ("processed", "skipped", "ignored")
            ),
            sum_or_zero(F.when(F.isnull("name"), F.col("processed"))).alias("unnamed"),
            F.count("listed").alias("names_loaded"),
        )
        .filter(F.isnotnull("sync_ts"))
    )


def summarize_store(store: Store, *group_cols: str) -> DataFrame:
    """Return each table's row count, the counter total and the latest `last_seen` per group."""
    row_marker = F.lit(1)
    combined = union_all(
        [
            store.players.select("uuid", row_marker.alias("player_rows"), "last_seen"),
            store.raw.select("uuid", row_marker.alias("raw_rows")),
            store.counters.select(
                "uuid", row_marker.alias("counter_rows"), "stat_value"
            ),
        ]
    )
    return combined.groupBy(*group_cols).agg(
        *(
            F.count(column).alias(column)
            for column in ("player_rows", "raw_rows", "counter_rows")
        ),
        sum_or_zero("stat_value").alias("counter_total"),
        F.max("last_seen").alias("latest_seen"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of profiling metrics per store table, for comparing copies of that table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        columns = df.columns
        text_col = next(c for c in ("name", "stats_json", "stat_key") if c in columns)
        total = (
            sum_or_zero("stat_value")
            if "stat_value" in columns
            else F.lit(None).cast("long")
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("uuid").alias("player_count"),
            total.alias("value_total"),
            F.max("last_seen" if "last_seen" in columns else "updated_at").alias(
                "latest"
            ),
            sum_or_zero(F.length(text_col)).alias("text_length"),
            sum(F.count_if(F.isnull(column)) for column in columns).alias("null_cells"),
        )

    return union_all(profile_table(name, df) for name, df in tables.items())
