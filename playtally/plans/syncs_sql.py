"""DuckDB SQL equivalents of the plans in `plans.syncs`."""

from __future__ import annotations

from playtally.plans.ingest_sql import FILES_CTES, NAMES_CTES
from playtally.plans.merges_sql import MERGED_CTES, build_merge_ctes
from playtally.plans.reports_sql import NOW, RELATIONS


def counter_metrics_sql(table: str, uuid_expr: str = "p.uuid") -> str:
    """Build subqueries for one player's `counter_rows` and `counter_total` in a counters table."""
    from_clause = f"FROM {table} held WHERE held.uuid = {uuid_expr}"
    return f"""(SELECT count(*) {from_clause}) AS counter_rows,
    (SELECT coalesce(sum(stat_value), 0)::BIGINT {from_clause}) AS counter_total"""


SYNC_BATCH_SQL = f"""
WITH {MERGED_CTES}
SELECT p.*, r.updated_at AS raw_updated_at, {counter_metrics_sql("merged_counters")}
FROM merged_players p LEFT JOIN merged_raw r USING (uuid)
"""

_VALID_RUN_FILTER = """
run_id NOT IN (SELECT run_id FROM vetted WHERE status IN ('bad_shape', 'out_of_range'))"""

SYNC_STRICT_RUNS_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}, {build_merge_ctes(_VALID_RUN_FILTER)}
SELECT p.*, {counter_metrics_sql("merged_counters")} FROM merged_players p
"""

SYNC_TO_LEADERBOARDS_SQL = f"""
WITH {MERGED_CTES},
boards (section, board) AS (
    VALUES ('mined', 'miners'), ('killed', 'warriors'), ('crafted', 'crafters')
),
totals AS (
    SELECT board, uuid, sum(stat_value)::BIGINT AS total, count(DISTINCT stat_key) AS unique_keys
    FROM merged_counters JOIN boards USING (section) GROUP BY ALL
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY total DESC, uuid) AS position,
    uuid, name, total, unique_keys, last_seen
FROM totals JOIN merged_players USING (uuid) QUALIFY position <= 100
ORDER BY board, position
"""

_STORE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM merged_players) AS player_rows,
    (SELECT count(*) FROM merged_raw) AS raw_rows,
    count(*) AS counter_rows, coalesce(sum(stat_value), 0)::BIGINT AS counter_total,
    (SELECT max(last_seen) FROM merged_players) AS latest_seen
FROM merged_counters"""

SYNC_RESTART_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}
SELECT unnest(['first', 'stopped']) AS attempt, *
FROM (WITH {build_merge_ctes("sync_ts < TIMESTAMP '2024-02-14'")} {_STORE_SUMMARY_SQL})
UNION ALL
SELECT unnest(['restarted', 'repeated']), * FROM (WITH {build_merge_ctes()} {_STORE_SUMMARY_SQL})
"""

STORE_LOOKUPS_SQL = f"""
WITH {MERGED_CTES},
named AS (
    SELECT uuid, name, c.* EXCLUDE (uuid) FROM merged_counters c JOIN merged_players USING (uuid)
)
SELECT 'uuid' AS lookup, * FROM named WHERE uuid = '7b0e51c4-92ad-4f36-8c17-5ea3d9604b7a'
UNION ALL SELECT 'name', * FROM named WHERE lower(strip_accents(name)) = 'pebblewisp'
UNION ALL SELECT 'stat', * FROM named WHERE section = 'mined' AND stat_key = 'game:diamond_ore'
"""

_TIMESTAMP_COLUMNS = "'first_seen', 'last_seen', 'updated_at', 'no_time'"
_STRING_COLUMNS = (
    "'uuid', 'name', 'stats_json', 'section', 'stat_key', 'cause_of_death'"
)
_NON_INTEGER_COLUMNS = f"{_TIMESTAMP_COLUMNS}, {_STRING_COLUMNS}, 'status', 'activity_status', 'avg_per_player'"


def _stage_metrics_sql(
    stage: str, tables: tuple[str, str, str], as_of: str, condition: str = "true"
) -> str:
    """Build SQL for every relation's metrics, using the three `tables` filtered by `condition`."""
    store_ctes = ", ".join(
        f"{name} AS (SELECT COLUMNS(lambda c: c <> 'file_id') FROM {table} WHERE {condition})"
        for name, table in zip(("players", "player_stats", "counters"), tables)
    )
    metrics_sql = " UNION ALL ".join(
        f"""
SELECT '{stage}' AS stage, '{name}' AS relation_name, count(*) AS row_count,
    coalesce(sum(list_sum([*COLUMNS(lambda c: c NOT IN ({_NON_INTEGER_COLUMNS}))])), 0)::DECIMAL(38, 0)
        AS number_total,
    max(greatest(*COLUMNS(lambda c: c IN ({_TIMESTAMP_COLUMNS})))) AS latest
FROM (SELECT *, 0 AS no_number, NULL::TIMESTAMP AS no_time FROM ({query.replace(NOW, as_of)}))"""
        for name, query in RELATIONS.items()
    )
    return f"FROM (WITH {store_ctes} {metrics_sql})"


_SYNCED = ("merged_players", "merged_raw", "merged_counters"), "TIMESTAMP '2024-03-01'"
_NOT_REMOVED = "uuid NOT IN (SELECT uuid FROM player_removals WHERE uuid IS NOT NULL)"

LIVE_VIEWS_SQL = f"""
WITH {MERGED_CTES}
{_stage_metrics_sql("given", ("main.players", "main.player_stats", "main.counters"), NOW)}
UNION ALL {_stage_metrics_sql("synced", *_SYNCED)}
UNION ALL {_stage_metrics_sql("deleted", *_SYNCED, _NOT_REMOVED)}
"""
