"""DuckDB SQL equivalents of the plans in `plans.merges`, and CTEs for the merged store."""

from __future__ import annotations

from playtally.plans.ingest_sql import FILES_CTES, NAMES_CTES


def build_merge_ctes(condition: str = "true", synced: str = "players") -> str:
    """Build CTEs for the store after syncing the valid files that match `condition`.

    A file must also be newer than its player's `last_seen` in the table named by `synced`.
    """
    return f"""
fresh AS (
    SELECT v.* FROM valid v LEFT JOIN {synced} p USING (uuid)
    WHERE (p.last_seen IS NULL OR sync_ts > p.last_seen) AND {condition}
),
last_files AS (
    SELECT * FROM fresh
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY sync_ts DESC, file_id DESC) = 1
),
new_counters AS (
    SELECT uuid, section, stat_key, stat_value, sync_ts AS updated_at
    FROM file_counters SEMI JOIN fresh USING (file_id)
    QUALIFY rank() OVER (PARTITION BY uuid, section ORDER BY sync_ts DESC, file_id DESC) = 1
),
seen AS (
    SELECT uuid, min(sync_ts) AS earliest, max(sync_ts) AS latest,
        last(name ORDER BY sync_ts, file_id) FILTER (name IS NOT NULL) AS cached
    FROM fresh LEFT JOIN names USING (run_id, uuid) GROUP BY uuid
),
merged_players AS (
    SELECT uuid, coalesce(cached, name) AS name,
        CASE WHEN p.uuid IS NULL THEN earliest ELSE first_seen END AS first_seen,
        coalesce(latest, last_seen) AS last_seen
    FROM players p FULL JOIN seen USING (uuid)
),
merged_raw AS (
    SELECT uuid, body AS stats_json, sync_ts AS updated_at, file_id FROM last_files
    UNION ALL SELECT *, NULL FROM player_stats ANTI JOIN last_files USING (uuid)
),
merged_counters AS (
    SELECT * FROM new_counters
    UNION ALL SELECT * FROM counters ANTI JOIN new_counters USING (uuid, section)
)"""


MERGED_CTES = f"{FILES_CTES}, {NAMES_CTES}, {build_merge_ctes()}"

UPSERT_PLAYERS_SQL = f"WITH {MERGED_CTES} SELECT * FROM merged_players"

UPSERT_RAW_SQL = f"WITH {MERGED_CTES} SELECT * FROM merged_raw"

REPLACE_SECTIONS_SQL = f"WITH {MERGED_CTES} SELECT * FROM merged_counters"

REPLACE_SECTIONS_PRUNED_SQL = f"""
WITH {MERGED_CTES}
SELECT * FROM counters ANTI JOIN last_files USING (uuid)
UNION ALL
SELECT uuid, section, stat_key, stat_value, sync_ts
FROM file_counters SEMI JOIN last_files USING (file_id)
"""

SYNC_CHANGE_FEED_SQL = f"""
WITH {MERGED_CTES},
replaced AS (SELECT DISTINCT uuid, section, updated_at AS changed_at FROM new_counters)
SELECT uuid, section, stat_key,
    CASE WHEN o.uuid IS NULL THEN 'insert' WHEN n.uuid IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    o.stat_value AS old_value, n.stat_value AS new_value, changed_at
FROM counters o FULL JOIN new_counters n USING (uuid, section, stat_key)
    JOIN replaced USING (uuid, section)
WHERE n.uuid IS NULL OR o.stat_value IS DISTINCT FROM n.stat_value
"""
