"""DuckDB reference queries for `plans.ingest`, and shared CTEs for parsing JSON."""

from __future__ import annotations

from playtally.model import SECTIONS

SECTION_LITERALS = ", ".join(f"'{section}'" for section in SECTIONS)
_SECTION_MEMBER_LITERALS = ", ".join(f"'game:{section}'" for section in SECTIONS)

# DuckDB accepts NaN, Infinity and trailing commas, so reject them outside string literals.
_STRICT_BODY = r"""CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN body END"""


def build_parse_ctes(source: str, *extra_members: str) -> str:
    """Build the CTEs that parse a table of files into `vetted`, `valid` and `file_counters`."""
    member_literals = ", ".join(
        [_SECTION_MEMBER_LITERALS, *(f"'{name}'" for name in extra_members)]
    )
    return rf"""
documents AS MATERIALIZED (
    SELECT DISTINCT *, {_STRICT_BODY} AS doc,
        CASE WHEN ends_with(file_name, '.json') AND NOT contains(file_name, '/')
            THEN left(file_name, -5) END AS uuid
    FROM {source}
),
stats AS MATERIALIZED (
    SELECT file_id, e.type, e.value FROM documents, json_each(doc) e WHERE e.key = 'stats'
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY e.id DESC) = 1
),
members AS MATERIALIZED (
    SELECT file_id, e.key AS member_name, e.type, e.value
    FROM stats s, json_each(s.value) e WHERE s.type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_id, e.key ORDER BY e.id DESC) = 1
),
cells AS MATERIALIZED (
    SELECT file_id, split_part(member_name, ':', 2) AS section, e.key AS stat_key, e.type,
        CASE WHEN e.type IN ('BIGINT', 'UBIGINT') THEN (e.value ->> '$')::HUGEINT
            WHEN e.type = 'DOUBLE'
                THEN trunc(least(greatest((e.value ->> '$')::DOUBLE, -1), 1e19))::HUGEINT
            WHEN e.type = 'BOOLEAN' THEN ((e.value ->> '$') = 'true')::INT
            WHEN e.type = 'VARCHAR'
                AND regexp_full_match(e.value ->> '$', '\s*[+-]?[0-9]+(_[0-9]+)*\s*')
                THEN regexp_replace(e.value ->> '$', '[^0-9-]', '', 'g')::HUGEINT
        END AS number
    FROM members m, json_each(m.value) e
    WHERE m.type = 'OBJECT' AND member_name IN ({member_literals})
    QUALIFY row_number() OVER (PARTITION BY file_id, member_name, e.key ORDER BY e.id DESC) = 1
),
vetted AS MATERIALIZED (
    SELECT d.*, CASE
        WHEN uuid IS NULL THEN 'ignored'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' OR s.type <> 'OBJECT' THEN 'bad_shape'
        WHEN length(uuid) > 36 OR file_id IN (
            SELECT file_id FROM cells WHERE number IS NOT NULL
                AND (length(stat_key) > 96 OR number NOT BETWEEN 0 AND 9223372036854775807)
        ) THEN 'out_of_range'
        ELSE 'valid' END AS status
    FROM documents d LEFT JOIN stats s USING (file_id)
),
valid AS (SELECT * FROM vetted WHERE status = 'valid'),
file_counters AS (
    SELECT file_id, run_id, sync_ts, uuid, section, stat_key,
        TRY_CAST(number AS BIGINT) AS stat_value
    FROM valid JOIN cells USING (file_id) WHERE number IS NOT NULL
)"""


FILES_CTES = build_parse_ctes("stat_files")

# CTEs that parse the name caches into `entries` and deduplicate them into `names`.
NAMES_CTES = f"""
elements AS (
    SELECT run_id, sync_ts, e.key::INT AS pos, e.value
    FROM (SELECT DISTINCT run_id, sync_ts, {_STRICT_BODY} AS doc FROM name_caches),
        json_each(CASE WHEN json_type(doc) = 'ARRAY' THEN doc END) e
    WHERE e.type = 'OBJECT'
),
element_members AS (
    SELECT run_id, sync_ts, pos, m.key,
        CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS text
    FROM elements e, json_each(e.value) m
    QUALIFY row_number() OVER (PARTITION BY run_id, pos, m.key ORDER BY m.id DESC) = 1
),
entries AS (
    SELECT run_id, u.sync_ts, pos, u.text AS uuid,
        CASE WHEN length(n.text) <= 32 THEN n.text END AS name
    FROM element_members u JOIN element_members n USING (run_id, pos)
    WHERE u.key = 'uuid' AND u.text IS NOT NULL AND n.key = 'name'
),
names AS (SELECT run_id, uuid, last(name ORDER BY pos) AS name FROM entries GROUP BY ALL)"""

PARSE_SNAPSHOTS_SQL = f"WITH {FILES_CTES} SELECT file_id, uuid, status FROM vetted"

SECTION_CENSUS_SQL = f"""
WITH {FILES_CTES},
kept AS (SELECT DISTINCT file_id, 'game:' || section AS member_name, 1 AS hit FROM file_counters)
SELECT member_name,
    CASE WHEN member_name NOT IN ({_SECTION_MEMBER_LITERALS}) THEN 'unknown'
        WHEN type <> 'OBJECT' THEN 'not_object'
        WHEN hit IS NULL THEN 'empty' ELSE 'kept' END AS outcome,
    count(*) AS files, count(DISTINCT uuid) AS players
FROM valid JOIN members USING (file_id) LEFT JOIN kept USING (file_id, member_name)
GROUP BY ALL
"""

EXTRACT_SECTIONS_SQL = f"""
WITH {FILES_CTES}
SELECT file_id, uuid, section, count(*) AS counter_rows, sum(stat_value)::BIGINT AS counter_total
FROM file_counters GROUP BY ALL
"""

FLATTEN_COUNTERS_SQL = f"""
WITH {FILES_CTES} SELECT file_id, uuid, section, stat_key, stat_value FROM file_counters
"""

COERCE_COUNTERS_SQL = f"""
WITH {FILES_CTES}
SELECT section,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
    count(number) AS kept, count(*) - count(number) AS dropped,
    coalesce(sum(number), 0)::BIGINT AS value_total
FROM valid JOIN cells USING (file_id) GROUP BY ALL
"""

SCAN_NAME_CACHE_SQL = f"WITH {NAMES_CTES} SELECT run_id, pos, uuid, name FROM entries"

DEDUPE_NAMES_SQL = f"WITH {NAMES_CTES} SELECT * FROM names"

RESOLVE_NAMES_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}
SELECT file_id, run_id, uuid, name FROM valid LEFT JOIN names USING (run_id, uuid)
"""

SYNC_REPORT_SQL = f"""
WITH {FILES_CTES}, {NAMES_CTES}
SELECT run_id, min(sync_ts) AS sync_ts,
    count(*) FILTER (status = 'valid') AS processed,
    count(*) FILTER (status NOT IN ('valid', 'ignored')) AS skipped,
    count(*) FILTER (status = 'ignored') AS ignored,
    count(*) FILTER (status = 'valid' AND name IS NULL) AS unnamed,
    (SELECT count(*) FROM names n WHERE n.run_id = j.run_id) AS names_loaded
FROM vetted j LEFT JOIN names USING (run_id, uuid) GROUP BY run_id
"""
