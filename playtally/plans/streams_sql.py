"""DuckDB batch queries that reproduce the final tables of `plans.streams`."""

from __future__ import annotations

from playtally.plans.ingest_sql import FILES_CTES, NAMES_CTES
from playtally.plans.insights_sql import PLAY_TIME_FILTER
from playtally.plans.merges_sql import MERGED_CTES
from playtally.plans.syncs_sql import counter_metrics_sql

_LATEST_COUNTERS_CTE = """
newest AS (
    FROM file_counters
    QUALIFY rank() OVER (PARTITION BY uuid, section ORDER BY sync_ts DESC, file_id DESC) = 1
)"""

SYNC_STREAM_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}, {_LATEST_COUNTERS_CTE}
SELECT p.*, (SELECT count(DISTINCT section) FROM newest n WHERE n.uuid = p.uuid) AS sections,
    {counter_metrics_sql("newest")}
FROM (
    SELECT uuid, last(name ORDER BY sync_ts, file_id) FILTER (name IS NOT NULL) AS name,
        min(sync_ts) AS first_seen, max(sync_ts) AS last_seen
    FROM valid LEFT JOIN names USING (run_id, uuid) GROUP BY uuid
) p
"""

STREAM_TOP_MINERS_SQL = f"""
WITH {FILES_CTES}, {_LATEST_COUNTERS_CTE}
SELECT row_number() OVER (ORDER BY sum(stat_value) DESC, uuid) AS position, uuid,
    sum(stat_value)::BIGINT AS total_blocks_mined, count(*) AS unique_blocks, sync_ts AS updated_at
FROM newest WHERE section = 'mined' GROUP BY uuid, sync_ts QUALIFY position <= 100
"""

STREAM_POPULAR_BLOCKS_SQL = f"""
WITH {MERGED_CTES}
SELECT stat_key, count(*) AS players_mined, sum(stat_value)::BIGINT AS total_mined,
    max(stat_value) AS highest_by_one_player
FROM merged_counters WHERE section = 'mined' GROUP BY ALL
"""

STREAM_SYNC_HEALTH_SQL = f"""
WITH {FILES_CTES}
SELECT date_trunc('hour', sync_ts) AS hour_start, count(*) AS deliveries,
    count(DISTINCT file_id) AS files,
    count(DISTINCT file_id) FILTER (status NOT IN ('valid', 'ignored')) AS bad_files,
    count(DISTINCT file_id) FILTER (arrived_at > sync_ts + INTERVAL 1 HOUR) AS late_files,
    max(date_sub('second', sync_ts, arrived_at)) AS max_delay_seconds
FROM stat_files JOIN (SELECT file_id, status FROM vetted) USING (file_id) GROUP BY ALL
"""

STREAM_RESOLVE_NAMES_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}
SELECT file_id, uuid, sync_ts, name FROM valid LEFT JOIN names USING (run_id, uuid)
"""

STREAM_PLAY_SESSIONS_SQL = f"""
WITH {FILES_CTES},
gaps AS (
    SELECT uuid, sync_ts, stat_value AS ticks,
        sync_ts > lag(sync_ts) OVER (PARTITION BY uuid ORDER BY sync_ts) + INTERVAL 90 MINUTE AS gap
    FROM valid
        LEFT JOIN (SELECT file_id, stat_value FROM file_counters WHERE {PLAY_TIME_FILTER}) USING (file_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY uuid ORDER BY sync_ts) AS number FROM gaps
)
SELECT uuid, min(sync_ts) AS session_start, max(sync_ts) AS session_end, count(*) AS files,
    max(ticks) - min(ticks) AS ticks_played
FROM numbered GROUP BY uuid, number
"""

STREAM_ROLLBACK_ALERTS_SQL = f"""
WITH {FILES_CTES}
SELECT file_id, uuid, sync_ts, stat_value AS ticks, lag(file_id) OVER in_order AS previous_file_id,
    lag(stat_value) OVER in_order AS previous_ticks
FROM file_counters WHERE {PLAY_TIME_FILTER}
WINDOW in_order AS (PARTITION BY uuid ORDER BY sync_ts, file_id) QUALIFY ticks < previous_ticks
"""
