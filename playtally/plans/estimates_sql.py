"""DuckDB reference queries for `plans.estimates`, including exact counts to validate sketches."""

from __future__ import annotations

from playtally.plans.ingest_sql import FILES_CTES
from playtally.plans.insights_sql import PLAY_TIME_FILTER
from playtally.plans.reports_sql import NOW

SUSPICIOUS_DIAMOND_MINERS_SQL = """
WITH population AS (
    SELECT uuid, name, sum(stat_value)::BIGINT AS blocks_mined,
        coalesce(max(stat_value) FILTER (stat_key = 'game:diamond_ore'), 0) AS diamonds_mined,
        diamonds_mined / blocks_mined AS diamond_share
    FROM players JOIN counters USING (uuid) WHERE section = 'mined' AND stat_value > 0
    GROUP BY uuid, name HAVING blocks_mined >= 1000
)
SELECT *, (diamond_share - avg(diamond_share) OVER ())
    / nullif(stddev_pop(diamond_share) OVER (), 0) AS z_score
FROM population QUALIFY z_score > 3
"""

EXACT_STAT_REACH_SQL = f"""
WITH {FILES_CTES}
SELECT stat_key, count(DISTINCT section) AS sections, count(DISTINCT uuid) AS players
FROM (FROM counters UNION ALL BY NAME FROM file_counters) WHERE stat_value > 0 GROUP BY ALL
"""

EXACT_ROLLING_PLAYERS_SQL = f"""
WITH {FILES_CTES}, days AS (SELECT DISTINCT sync_ts::DATE AS sync_date FROM valid)
SELECT sync_date, count(DISTINCT uuid) FILTER (sync_date = sync_ts::DATE) AS players_1d,
    count(DISTINCT uuid) FILTER (sync_date - sync_ts::DATE < 7) AS players_7d,
    count(DISTINCT uuid) AS players_30d
FROM days JOIN valid ON sync_date - sync_ts::DATE BETWEEN 0 AND 29 GROUP BY ALL
"""

RETURNED_PLAYERS_SQL = f"""
WITH {FILES_CTES}
SELECT uuid, right(uuid, 1) IN ('0', '1', '2') AS held_out, EXISTS (
    FROM file_counters f WHERE f.uuid = p.uuid AND {PLAY_TIME_FILTER} AND sync_ts > {NOW}
        AND stat_value > coalesce(ticks, 0)
) AS returned
FROM players p
    LEFT JOIN (SELECT uuid, stat_value AS ticks FROM counters WHERE {PLAY_TIME_FILTER}) USING (uuid)
"""
