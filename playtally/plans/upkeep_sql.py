"""DuckDB SQL equivalents of the plans in `plans.upkeep`."""

from __future__ import annotations

from playtally.plans.ingest_sql import (
    FILES_CTES,
    NAMES_CTES,
    SECTION_LITERALS,
    build_parse_ctes,
)
from playtally.plans.merges_sql import build_merge_ctes
from playtally.plans.reports_sql import NOW
from playtally.plans.syncs_sql import counter_metrics_sql

_ALL_SECTIONS = f"(SELECT unnest([{SECTION_LITERALS}]) AS section) LEFT JOIN counters USING (section)"
_RAW_ROWS = "(SELECT count(*) FROM player_stats r WHERE r.uuid = p.uuid) AS raw_rows"

LATEST_CHANGES = """
latest AS (
    SELECT old_uuid, last(new_uuid ORDER BY changed_at, change_id) AS new_uuid
    FROM uuid_changes WHERE old_uuid <> new_uuid GROUP BY old_uuid
)"""

STORE_TABLES_SQL = f"""
SELECT 'season1_' || section AS table_name, count(uuid) AS row_count,
    count(DISTINCT uuid) AS player_count, coalesce(sum(stat_value), 0)::BIGINT AS value_total,
    max(updated_at) AS latest
FROM {_ALL_SECTIONS} GROUP BY section
UNION ALL SELECT 'players', count(*), count(DISTINCT uuid), NULL, max(last_seen) FROM players
UNION ALL
SELECT 'season1_raw', count(*), count(DISTINCT uuid), NULL, max(updated_at) FROM player_stats
"""

ROUTE_SECTIONS_SQL = f"""
SELECT 'player_stats_' || section AS table_name, * EXCLUDE (section)
FROM counters WHERE section IN ({SECTION_LITERALS})
"""

EXPORT_DATABASE_SQL = f"""
SELECT 'player_stats_' || section AS table_name, count(uuid) AS row_count,
    coalesce(sum(stat_value), 0)::BIGINT AS value_total,
    coalesce(sum(length(stat_key)), 0)::BIGINT AS text_length,
    2 * count(uuid) - count(stat_value) - count(updated_at) AS null_cells
FROM {_ALL_SECTIONS} GROUP BY section
UNION ALL
SELECT 'players', count(*), NULL, coalesce(sum(length(name)), 0)::BIGINT,
    3 * count(*) - count(name) - count(first_seen) - count(last_seen)
FROM players
UNION ALL
SELECT 'player_stats', count(*), NULL, coalesce(sum(length(stats_json)), 0)::BIGINT,
    2 * count(*) - count(stats_json) - count(updated_at)
FROM player_stats
"""

EVOLVE_SCHEMA_SQL = f"""
SELECT 'players' AS table_name, *, {NOW} AS first_seen, {NOW} AS last_seen FROM legacy_players
UNION ALL BY NAME
SELECT 'counters' AS table_name, *, {NOW} AS updated_at FROM legacy_counters
"""

CASCADE_DELETE_SQL = f"""
SELECT uuid, (SELECT count(*) FROM players q WHERE q.uuid = p.uuid) AS player_rows,
    {_RAW_ROWS}, {counter_metrics_sql("counters")}
FROM (
    SELECT uuid FROM players UNION SELECT uuid FROM player_stats UNION SELECT uuid FROM counters
    EXCEPT SELECT uuid FROM player_removals
) p
"""

CASCADE_REKEY_SQL = f"""
WITH {LATEST_CHANGES},
kept AS (SELECT * FROM latest WHERE old_uuid IN (SELECT uuid FROM players)),
vetted AS (
    SELECT *, count(*) OVER (PARTITION BY new_uuid) = 1 AND new_uuid NOT IN (
        SELECT uuid FROM players UNION SELECT uuid FROM player_stats UNION SELECT uuid FROM counters
    ) AS moved
    FROM kept
)
SELECT if(moved, new_uuid, p.uuid) AS uuid, p.uuid AS previous_uuid,
    CASE moved WHEN true THEN 'moved' WHEN false THEN 'refused' ELSE 'untouched' END AS outcome,
    if(moved, TIMESTAMP '2024-03-01', last_seen) AS last_seen,
    {_RAW_ROWS}, {counter_metrics_sql("counters")}
FROM players p LEFT JOIN vetted ON old_uuid = p.uuid
"""

ARCHIVE_DORMANT_PLAYERS_SQL = f"""
SELECT uuid, if(last_seen >= {NOW} - INTERVAL 90 DAY, 'live', 'archive') AS location, last_seen,
    {_RAW_ROWS}, {counter_metrics_sql("counters")}
FROM players p
"""

# An archived player's last_seen is not used to filter out already synced files.
_LIVE_PLAYERS = f"(FROM players WHERE last_seen >= {NOW} - INTERVAL 90 DAY)"

RESTORE_ARCHIVED_PLAYERS_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}, {build_merge_ctes(synced=_LIVE_PLAYERS)}
SELECT uuid,
    if(uuid IN (SELECT uuid FROM fresh UNION SELECT uuid FROM {_LIVE_PLAYERS}), 'live', 'archive')
        AS location,
    name, first_seen, last_seen,
    (SELECT count(*) FROM merged_raw r WHERE r.uuid = p.uuid) AS raw_rows,
    {counter_metrics_sql("merged_counters")}
FROM merged_players p
"""

IMPORT_LEGACY_STORE_SQL = f"""
WITH added AS (
    SELECT uuid, max(name) AS name FROM legacy_players ANTI JOIN players USING (uuid)
    WHERE length(uuid) <= 36 AND (name IS NULL OR length(name) <= 32) GROUP BY uuid
),
cleaned AS (
    SELECT uuid, section, stat_key, max(stat_value) AS stat_value FROM legacy_counters
    WHERE section IN ({SECTION_LITERALS}) AND length(stat_key) <= 96 AND coalesce(stat_value, 0) >= 0
    GROUP BY ALL
)
SELECT p.*, false AS imported, {counter_metrics_sql("counters")} FROM players p
UNION ALL SELECT p.*, {NOW}, {NOW}, true, {counter_metrics_sql("cleaned")} FROM added p
"""


def _violations_sql(
    table: str, key: str, too_long_condition: str, **extra_rules: str
) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    rules = {
        "null_key": f"NOT ({key_not_null})",
        "duplicate_key": f"{key_not_null} AND copy > 1",
        "too_long": f"length(uuid) > 36 OR {too_long_condition}",
        **extra_rules,
    }
    numbered_rows = (
        f"(SELECT *, row_number() OVER (PARTITION BY {key}) AS copy FROM {table})"
    )
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations"
        f" FROM {numbered_rows} WHERE {violation_condition}"
        for rule, violation_condition in rules.items()
    )


def _orphan_condition(parent: str) -> str:
    return f"uuid IS NOT NULL AND uuid NOT IN (SELECT uuid FROM {parent} WHERE uuid IS NOT NULL)"


def _counter_violations_sql(table: str, parent: str) -> str:
    return _violations_sql(
        table,
        "uuid, section, stat_key",
        "length(stat_key) > 96",
        orphan=_orphan_condition(parent),
        negative_value="stat_value < 0",
        unknown_section=f"section NOT IN ({SECTION_LITERALS})",
    )


CHECK_CONSTRAINTS_SQL = f"""
{_violations_sql("players", "uuid", "length(name) > 32")}
UNION ALL {_violations_sql("legacy_players", "uuid", "length(name) > 32")}
UNION ALL {_violations_sql("player_stats", "uuid", "false", orphan=_orphan_condition("players"))}
UNION ALL {_counter_violations_sql("counters", "players")}
UNION ALL {_counter_violations_sql("legacy_counters", "legacy_players")}
"""

_STORED_DOCUMENTS = """stored_documents AS (
    SELECT uuid AS file_id, 0 AS run_id, updated_at AS sync_ts,
        replace(uuid, '/', '-') || '.json' AS file_name, stats_json AS body
    FROM player_stats
)"""

REBUILD_COUNTERS_SQL = f"""
WITH {_STORED_DOCUMENTS}, {build_parse_ctes("stored_documents", "addon_dodo:quests")}
SELECT file_id AS uuid, section, stat_key, stat_value, sync_ts AS updated_at FROM file_counters
UNION ALL SELECT * FROM counters WHERE uuid NOT IN (SELECT file_id FROM valid)
"""

RECONCILE_COUNTERS_SQL = f"""
WITH {_STORED_DOCUMENTS}, {build_parse_ctes("stored_documents")},
derived AS (SELECT file_id AS uuid, section, stat_key, stat_value FROM file_counters)
SELECT uuid, section, stat_key,
    CASE WHEN c.uuid IS NULL THEN 'missing' WHEN d.uuid IS NULL THEN 'stale' ELSE 'different' END
        AS finding,
    d.stat_value AS raw_value, c.stat_value AS stored_value
FROM derived d FULL JOIN counters c USING (uuid, section, stat_key)
WHERE d.uuid IS NULL OR d.stat_value IS DISTINCT FROM c.stat_value
"""
