"""DuckDB SQL equivalents of the plans in `plans.reports`. DuckDB sorts nulls last by default."""

from __future__ import annotations

from playtally.model import SECTIONS
from playtally.operators.totals import (
    SECTION_LABELS,
    TOTALLED_SECTIONS,
    VARIETY_SECTIONS,
)

NOW = "TIMESTAMP '2024-01-31'"
NORMALIZED_NAME = "lower(strip_accents(name))"


def _player_aggregate_sql(agg_expr: str, section: str) -> str:
    return f"(SELECT {agg_expr} FROM counters c WHERE c.uuid = p.uuid AND section = '{section}')"


def _key_count_sql(section: str) -> str:
    return _player_aggregate_sql("count(DISTINCT stat_key)", section)


def _player_total_sql(section: str) -> str:
    return _player_aggregate_sql("coalesce(sum(stat_value), 0)", section)


PLAYER_SUMMARY_SQL = f"""
SELECT *, date_sub('day', first_seen, last_seen) AS days_active,
    date_sub('day', last_seen, {NOW}) AS days_since_active,
    ['Dormant', 'Inactive', 'Recent', 'Active'][
        1 + len([days FOR days IN [7, 30, 90] IF last_seen + to_days(days) >= {NOW}])
    ] AS activity_status
FROM players
"""

ACTIVE_PLAYERS_SQL = f"FROM ({PLAYER_SUMMARY_SQL}) WHERE activity_status = 'Active'"

LAPSED_PLAYERS_SQL = f"""
FROM ({PLAYER_SUMMARY_SQL}) WHERE days_since_active > 60 ORDER BY last_seen DESC, uuid
"""

MOST_ACTIVE_SQL = f"""
SELECT uuid, name, last_seen, date_sub('hour', last_seen, {NOW}) AS hours_since_active, days_active
FROM ({PLAYER_SUMMARY_SQL}) WHERE activity_status IN ('Active', 'Recent')
ORDER BY last_seen DESC, uuid
"""

_RECENTLY_JOINED_QUERY = f"""
SELECT uuid, name, first_seen, date_sub('day', first_seen, {NOW}) AS days_since_joined, last_seen,
    if(activity_status = 'Active', 'Active', 'Inactive') AS status
FROM ({PLAYER_SUMMARY_SQL}) WHERE first_seen + to_days(30) >= {NOW}"""

NEW_PLAYERS_SQL = f"{_RECENTLY_JOINED_QUERY} ORDER BY first_seen DESC, uuid"

ACTIVE_NEW_PLAYERS_SQL = (
    f"{_RECENTLY_JOINED_QUERY} AND status = 'Active' ORDER BY first_seen DESC, uuid"
)

PLAYER_STATS_COUNT_SQL = f"""
SELECT uuid, name, {", ".join(f"{_key_count_sql(s)} AS {label}" for s, label in SECTION_LABELS.items())}
FROM players p
"""

STATS_COUNT_RANKED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY blocks_mined DESC, uuid) AS position
FROM ({PLAYER_STATS_COUNT_SQL}) ORDER BY position
"""


def _section_totals_sql(section: str, label: str) -> str:
    return f"""
SELECT uuid, name, {_player_total_sql(section)}::BIGINT AS total_{label}, {_key_count_sql(section)} AS unique_{label}
FROM players p
"""


PLAYER_MINING_TOTALS_SQL = _section_totals_sql("mined", "blocks_mined")
PLAYER_KILL_TOTALS_SQL = _section_totals_sql("killed", "mobs_killed")


def _comprehensive_totals_sql(multiplied: bool) -> str:
    def section_agg_sql(agg_expr: str, section: str) -> str:
        return f"coalesce({agg_expr} FILTER (section = '{section}'), 0)"

    def total_sql(section: str) -> str:
        other_sections = [s for s in TOTALLED_SECTIONS if multiplied and s != section]
        fanout_factors = "".join(
            f" * greatest({section_agg_sql('count(*)', s)}, 1)" for s in other_sections
        )
        sql_type = "DECIMAL(38, 0)" if multiplied else "BIGINT"
        return f"({section_agg_sql('sum(stat_value)', section)}{fanout_factors})::{sql_type}"

    key_count_expr = "count(DISTINCT stat_key)"
    agg_exprs = [
        f"{total_sql(s)} AS total_{SECTION_LABELS[s]}" for s in TOTALLED_SECTIONS
    ]
    agg_exprs += [
        f"{section_agg_sql(key_count_expr, s)} AS unique_{SECTION_LABELS[s]}"
        for s in VARIETY_SECTIONS
    ]
    return f"""FROM (
    SELECT p.*, {", ".join(agg_exprs)} FROM players p LEFT JOIN counters USING (uuid) GROUP BY ALL
)"""


PLAYER_COMPREHENSIVE_SQL = _comprehensive_totals_sql(multiplied=True)
PLAYER_COMPREHENSIVE_TRUE_SQL = _comprehensive_totals_sql(multiplied=False)
PLAYER_PROFILE_SQL = f"{PLAYER_COMPREHENSIVE_SQL} WHERE {NORMALIZED_NAME} = 'mossgrub'"
COMPARE_PLAYERS_SQL = (
    f"{PLAYER_COMPREHENSIVE_SQL} WHERE {NORMALIZED_NAME} IN ('mossgrub', 'pebblewisp')"
)


def _leaderboard_sql(
    section: str, total_alias: str, key_count_alias: str, size: int
) -> str:
    return f"""
SELECT name, {_player_aggregate_sql("sum(stat_value)::BIGINT", section)} AS {total_alias},
    {_key_count_sql(section)} AS {key_count_alias}, last_seen
FROM players p WHERE {_key_count_sql(section)} > 0 ORDER BY 2 DESC, uuid LIMIT {size}
"""


TOP_MINERS_SQL = _leaderboard_sql("mined", "total_blocks_mined", "unique_blocks", 100)
TOP_TEN_MINERS_SQL = _leaderboard_sql(
    "mined", "total_blocks_mined", "unique_blocks", 10
)
TOP_WARRIORS_SQL = _leaderboard_sql("killed", "total_mobs_killed", "unique_mobs", 100)
TOP_CRAFTERS_SQL = _leaderboard_sql(
    "crafted", "total_items_crafted", "unique_items", 100
)


def _detail_sql(columns: str, condition: str, order_by_prefix: str = "") -> str:
    return f"""
SELECT {columns} FROM counters JOIN players USING (uuid) WHERE {condition}
ORDER BY {order_by_prefix} stat_value DESC, uuid, stat_key
"""


def _rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a non-negative quotient exactly, avoiding DuckDB's DOUBLE division."""
    scaled_quotient = f"(20000::HUGEINT * {dividend} + {divisor}) // (2 * {divisor})"
    return f"(({scaled_quotient})::DECIMAL(24, 0) * 0.0001)::DECIMAL(24, 4)"


_DEATH_COLUMNS = (
    "name, stat_key AS cause_of_death, stat_value AS death_count, last_seen"
)

DIAMOND_MINERS_SQL = _detail_sql(
    "name, stat_value AS diamonds_mined, last_seen",
    "section = 'mined' AND stat_key = 'game:diamond_ore'",
)
PLAYTIME_HOURS_SQL = _detail_sql(
    f"name, {_rounded_quotient_sql('stat_value', '72000')} AS hours_played",
    "section = 'custom' AND stat_key = 'game:play_time'",
)
PLAYER_DEATHS_SQL = _detail_sql(
    _DEATH_COLUMNS, "section = 'killed_by'", f"{NORMALIZED_NAME} NULLS FIRST,"
)
DEATHS_OF_PLAYER_SQL = _detail_sql(
    _DEATH_COLUMNS, f"section = 'killed_by' AND {NORMALIZED_NAME} = 'mossgrub'"
)
PLAYER_MINED_DETAIL_SQL = _detail_sql(
    "name, stat_key, stat_value",
    f"section = 'mined' AND {NORMALIZED_NAME} = 'mossgrub'",
)


def _popularity_sql(section: str) -> str:
    return f"""
SELECT stat_key, count(DISTINCT uuid) AS players_{section},
    sum(stat_value)::BIGINT AS total_{section},
    {_rounded_quotient_sql("sum(stat_value)", "count(stat_value)")} AS avg_per_player,
    max(stat_value) AS highest_by_one_player
FROM counters WHERE section = '{section}' GROUP BY ALL ORDER BY 3 DESC, 1
"""


POPULAR_ITEMS_MINED_SQL = _popularity_sql("mined")
POPULAR_MOBS_KILLED_SQL = _popularity_sql("killed")
TOP_TWENTY_BLOCKS_SQL = f"{POPULAR_ITEMS_MINED_SQL} LIMIT 20"
TOP_TEN_MOBS_SQL = f"{POPULAR_MOBS_KILLED_SQL} LIMIT 10"
MOST_KILLED_MOB_SQL = f"""
SELECT stat_key, total_killed AS total_kills FROM ({POPULAR_MOBS_KILLED_SQL} LIMIT 1)
"""

RELATIONS = {
    "players": "FROM players",
    "player_stats": "FROM player_stats",
    **{f"player_stats_{s}": f"FROM counters WHERE section = '{s}'" for s in SECTIONS},
    "v_player_summary": PLAYER_SUMMARY_SQL,
    "v_player_stats_count": PLAYER_STATS_COUNT_SQL,
    "v_player_mining_totals": PLAYER_MINING_TOTALS_SQL,
    "v_player_kill_totals": PLAYER_KILL_TOTALS_SQL,
    "v_top_miners": TOP_MINERS_SQL,
    "v_top_warriors": TOP_WARRIORS_SQL,
    "v_top_crafters": TOP_CRAFTERS_SQL,
    "v_diamond_miners": DIAMOND_MINERS_SQL,
    "v_most_active": MOST_ACTIVE_SQL,
    "v_player_comprehensive": PLAYER_COMPREHENSIVE_SQL,
    "v_popular_items_mined": POPULAR_ITEMS_MINED_SQL,
    "v_popular_mobs_killed": POPULAR_MOBS_KILLED_SQL,
    "v_player_deaths": PLAYER_DEATHS_SQL,
    "v_new_players": NEW_PLAYERS_SQL,
}

REGISTER_VIEWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS relation_name, '{'view' if name.startswith('v_') else 'table'}' AS kind,"
    f" count(*) AS row_count FROM ({query})"
    for name, query in RELATIONS.items()
)
