"""DuckDB SQL equivalents of the plans in `plans.insights`."""

from __future__ import annotations

from playtally.plans.ingest_sql import FILES_CTES, NAMES_CTES
from playtally.plans.merges_sql import MERGED_CTES
from playtally.plans.reports_sql import NORMALIZED_NAME
from playtally.plans.upkeep_sql import LATEST_CHANGES

PLAY_TIME_FILTER = "section = 'custom' AND stat_key = 'game:play_time'"


def _section_sum_sql(section: str) -> str:
    return f"coalesce(sum(stat_value) FILTER (section = '{section}'), 0)::BIGINT"


SHARED_NAMES_SQL = f"""
SELECT uuid, name, min(uuid) OVER alike AS group_uuid, count(*) OVER alike AS namesakes,
    row_number() OVER (alike ORDER BY last_seen DESC, uuid) = 1 AS is_latest
FROM players WHERE name <> '' WINDOW alike AS (PARTITION BY {NORMALIZED_NAME}) QUALIFY namesakes > 1
"""

PLAYER_SECTION_RANKS_SQL = """
SELECT section, uuid, sum(stat_value)::BIGINT AS total,
    rank() OVER (rivals ORDER BY total DESC) AS section_rank,
    (rank() OVER (rivals ORDER BY total) - 1) / count(*) OVER rivals AS share_below
FROM counters WHERE stat_value IS NOT NULL GROUP BY section, uuid
WINDOW rivals AS (PARTITION BY section)
"""

STAT_LEADERBOARDS_SQL = """
SELECT section, stat_key, row_number() OVER (stat ORDER BY stat_value DESC, uuid) AS position,
    uuid, name, stat_value, stat_value / sum(stat_value) OVER stat AS share_of_total
FROM counters JOIN players USING (uuid) WHERE stat_value > 0
WINDOW stat AS (PARTITION BY section, stat_key) QUALIFY position <= 10
"""

DEADLIEST_MOBS_SQL = """
WITH lost AS (FROM counters WHERE section = 'killed_by' AND stat_value > 0),
won AS (FROM counters WHERE section = 'killed' AND stat_value > 0)
SELECT stat_key, coalesce(sum(lost.stat_value), 0)::BIGINT AS deaths, count(lost.uuid) AS victims,
    coalesce(sum(won.stat_value), 0)::BIGINT AS kills, count(won.uuid) AS hunters,
    count(*) FILTER (lost.stat_value > coalesce(won.stat_value, 0)) AS outmatched,
    deaths / nullif(kills, 0) AS deaths_per_kill
FROM lost FULL JOIN won USING (uuid, stat_key) GROUP BY stat_key
"""

ITEM_FLOW_SQL = f"""
SELECT stat_key, {_section_sum_sql("mined")} AS mined, {_section_sum_sql("crafted")} AS crafted,
    {_section_sum_sql("picked_up")} AS picked_up, {_section_sum_sql("used")} AS used,
    {_section_sum_sql("dropped")} AS dropped, {_section_sum_sql("broken")} AS broken,
    crafted + picked_up - used - dropped - broken AS net_gain, count(DISTINCT uuid) AS players
FROM counters WHERE stat_value IS NOT NULL
    AND section IN ('mined', 'crafted', 'picked_up', 'used', 'dropped', 'broken')
GROUP BY stat_key
"""

PLAYER_RATES_SQL = f"""
SELECT uuid, name, max(stat_value) FILTER ({PLAY_TIME_FILTER}) / 72000 AS hours_played,
    {_section_sum_sql("mined")} / hours_played AS mined_per_hour,
    {_section_sum_sql("killed")} / hours_played AS kills_per_hour,
    {_section_sum_sql("crafted")} / hours_played AS crafted_per_hour,
    {_section_sum_sql("killed")} / nullif({_section_sum_sql("killed_by")}, 0) AS kills_per_death,
    first(stat_key ORDER BY stat_value DESC, stat_key) FILTER (section = 'mined') AS favourite_block
FROM players JOIN counters USING (uuid) WHERE stat_value > 0
GROUP BY uuid, name HAVING hours_played IS NOT NULL
"""

COHORT_RETENTION_SQL = """
SELECT date_trunc('month', first_seen)::DATE AS cohort_month, count(*) AS players,
    count(*) FILTER (stay >= 1) AS stayed_1, count(*) FILTER (stay >= 7) AS stayed_7,
    count(*) FILTER (stay >= 30) AS stayed_30, count(*) FILTER (stay >= 90) AS stayed_90,
    count(*) FILTER (last_seen >= TIMESTAMP '2024-01-24') AS still_active,
    median(stay) AS median_stay
FROM (SELECT *, date_sub('day', first_seen, last_seen) AS stay FROM players)
WHERE stay IS NOT NULL GROUP BY ALL
"""

LEADERBOARD_MOVEMENT_SQL = f"""
WITH {MERGED_CTES},
old_board AS (
    SELECT uuid, sum(stat_value)::BIGINT AS old_total,
        row_number() OVER (ORDER BY old_total DESC, uuid) AS old_position
    FROM counters WHERE section = 'mined' AND stat_value IS NOT NULL GROUP BY uuid
),
new_board AS (
    SELECT uuid, sum(stat_value)::BIGINT AS new_total,
        row_number() OVER (ORDER BY new_total DESC, uuid) AS new_position
    FROM merged_counters WHERE section = 'mined' AND stat_value IS NOT NULL GROUP BY uuid
)
SELECT uuid, old_total, new_total, old_position, new_position,
    old_position - new_position AS places_gained
FROM old_board FULL JOIN new_board USING (uuid) WHERE old_position <= 100 OR new_position <= 100
"""

WEEKLY_TOP_MINERS_SQL = f"""
WITH {FILES_CTES},
gains AS (
    SELECT uuid, date_trunc('week', sync_ts)::DATE AS week_start, sum(stat_value) AS total,
        total - lag(total) OVER (PARTITION BY uuid ORDER BY sync_ts, file_id) AS gain
    FROM file_counters WHERE section = 'mined' GROUP BY uuid, sync_ts, file_id
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY sum(gain) DESC, uuid) AS position,
    uuid, sum(gain)::BIGINT AS blocks_gained
FROM gains WHERE gain > 0 GROUP BY week_start, uuid QUALIFY position <= 100
"""

DAILY_PLAY_TIME_SQL = f"""
WITH {FILES_CTES},
gains AS (
    SELECT file_id,
        stat_value - lag(stat_value) OVER (PARTITION BY uuid ORDER BY sync_ts, file_id) AS gain
    FROM file_counters WHERE {PLAY_TIME_FILTER}
),
dated AS (SELECT *, sync_ts = min(sync_ts) OVER (PARTITION BY uuid) AS is_first FROM valid)
SELECT sync_ts::DATE AS play_date, count(DISTINCT uuid) AS players_synced,
    count(DISTINCT uuid) FILTER (is_first) AS players_first_synced,
    count(DISTINCT uuid) FILTER (gain > 0) AS players_played,
    coalesce(sum(gain) FILTER (gain > 0), 0) / 72000 AS hours_played
FROM dated LEFT JOIN gains USING (file_id) GROUP BY ALL
"""

NAME_HISTORY_SQL = f"""
WITH {NAMES_CTES},
sightings AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY uuid) AS places,
        name IS DISTINCT FROM lag(name) OVER in_order AS opens
    FROM names JOIN (SELECT DISTINCT run_id, sync_ts FROM name_caches) USING (run_id)
    WHERE name IS NOT NULL WINDOW in_order AS (PARTITION BY uuid ORDER BY sync_ts, run_id)
)
SELECT uuid, row_number() OVER in_order AS version, name, sync_ts AS valid_from,
    lead(sync_ts) OVER in_order AS valid_to,
    coalesce(lead(place) OVER in_order, places + 1) - place AS sightings
FROM sightings WHERE opens WINDOW in_order AS (PARTITION BY uuid ORDER BY place)
"""

COUNTER_HISTORY_SQL = f"""
WITH {FILES_CTES},
followed AS (
    SELECT file_id, section, row_number() OVER in_order AS place,
        lead(sync_ts) OVER in_order AS next_ts
    FROM (SELECT DISTINCT uuid, section, sync_ts, file_id FROM file_counters)
    WINDOW in_order AS (PARTITION BY uuid, section ORDER BY sync_ts, file_id)
),
islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY uuid, section, stat_key, stat_value ORDER BY place
    ) AS island
    FROM file_counters JOIN followed USING (file_id, section)
)
SELECT uuid, section, stat_key, stat_value, min_by(file_id, place) AS file_id,
    min(sync_ts) AS valid_from, arg_max_null(next_ts, place) AS valid_to
FROM islands GROUP BY uuid, section, stat_key, stat_value, island
"""

RESOLVE_UUID_CHAINS_SQL = f"""
WITH RECURSIVE {LATEST_CHANGES},
ending AS (
    SELECT old_uuid, new_uuid AS final_uuid, 1::BIGINT AS hops
    FROM latest WHERE new_uuid NOT IN (SELECT old_uuid FROM latest)
    UNION ALL
    SELECT l.old_uuid, final_uuid, hops + 1 FROM latest l JOIN ending e ON l.new_uuid = e.old_uuid
)
SELECT old_uuid, final_uuid, hops, hops IS NULL AS cyclic
FROM latest LEFT JOIN ending USING (old_uuid)
"""

# Map each account to its smallest reachable uuid. Requires `links (a, b)` and `accounts (uuid)`.
_ACCOUNT_GROUP_CTES = """
reached AS (
    SELECT uuid, uuid AS other FROM accounts
    UNION
    SELECT uuid, b FROM reached
        JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = other
),
grouped AS (SELECT uuid, min(other) AS group_uuid FROM reached GROUP BY uuid)"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE named AS (SELECT uuid, {NORMALIZED_NAME} AS loose FROM players WHERE name <> ''),
links (a, b) AS (
    SELECT old_uuid, new_uuid FROM uuid_changes
    UNION SELECT x.uuid, y.uuid FROM named x JOIN named y USING (loose)
),
accounts AS (
    FROM (SELECT uuid FROM players UNION SELECT unnest([old_uuid, new_uuid]) FROM uuid_changes)
    WHERE uuid IS NOT NULL
), {_ACCOUNT_GROUP_CTES},
mined AS (SELECT uuid, {_section_sum_sql("mined")} AS blocks FROM counters GROUP BY uuid)
SELECT uuid, group_uuid, count(*) OVER together AS group_size,
    coalesce(sum(blocks) OVER together, 0)::BIGINT AS group_blocks_mined
FROM grouped LEFT JOIN mined USING (uuid) WINDOW together AS (PARTITION BY group_uuid)
"""

CLONED_ACCOUNTS_SQL = """
WITH triples AS (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS size FROM counters
    WHERE stat_value > 0 QUALIFY size >= 20
)
SELECT a.uuid AS uuid_a, b.uuid AS uuid_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM triples a JOIN triples b USING (section, stat_key, stat_value) WHERE a.uuid < b.uuid
GROUP BY a.uuid, b.uuid, a.size, b.size HAVING similarity >= 0.8
"""

CLONED_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (SELECT uuid_a AS a, uuid_b AS b FROM ({CLONED_ACCOUNTS_SQL})),
accounts AS (SELECT DISTINCT unnest([a, b]) AS uuid FROM links), {_ACCOUNT_GROUP_CTES}
SELECT *, count(*) OVER (PARTITION BY group_uuid) AS group_size FROM grouped
"""
