"""Builders for small test tables. All players, names and malformed files are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.model import SECTIONS, Store
from playtally.sources.tables import SCHEMAS

NOW = datetime(2024, 1, 31)


def hours_after_now(hours: float) -> datetime:
    """Return `NOW` plus the given number of hours."""
    return NOW + timedelta(hours=hours)


def make_stats_json(**sections) -> str:
    """Build a JSON statistics document with the given sections."""
    return json.dumps(
        {"stats": {f"game:{name}": value for name, value in sections.items()}}
    )


def make_stat_file(
    file_id: int, uuid: str, hour: float, body: str | None, run_id: int | None = None
):
    """Build a `stat_files` row fetched `hour` hours after `NOW`. `run_id` defaults to `file_id`."""
    return (
        file_id,
        file_id if run_id is None else run_id,
        hours_after_now(hour),
        hours_after_now(hour),
        f"{uuid}.json",
        body,
    )


def make_name_cache(run_id: int, **names):
    """Build a `name_caches` row from the given uuid-to-name mapping."""
    return (
        run_id,
        hours_after_now(run_id),
        json.dumps([{"uuid": u, "name": n} for u, n in names.items()]),
    )


def _to_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows=()) -> DataFrame:
    """Build a DataFrame with the given input table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def make_store(spark: SparkSession, players=(), raw=(), counters=()) -> Store:
    """Build a store from the given rows."""
    tables = {"players": players, "player_stats": raw, "counters": counters}
    return Store(
        *(make_df(spark, table_name, rows) for table_name, rows in tables.items())
    )


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write rows of the given input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


_KEYS = [
    "game:rubble",
    "game:diamond_ore",
    "game:Diamond_Ore",
    "game:play_time",
    'a"b\\',
    "💎",
    "",
]
_NAMES = [
    "Mossgrub",
    "MÓSSGRUB",
    "Mossgrub ",
    "pébblewisp",
    "Жора",
    "жора",
    "Kit",
    "",
    None,
]
_EDGE_CASE_VALUES = [None, True, 2.9, -0.5, "1_0", " +7 ", "3.9", "true", [1], {"n": 1}]
_INVALID_BODIES = [
    None,
    "",
    '{"stats":{"game:mined":{"a":1}',
    '{"stats":{}} {}',
    '\N{BYTE ORDER MARK}{"stats":{}}',
    '{"stats":{},"x":NaN}',
    "[]",
    '{"stats":null}',
    make_stats_json(mined={"a": -1}),
    make_stats_json(mined={"a": 2**63}),
    make_stats_json(used={"k" * 97: 1}),
]


def _make_edge_case_body(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_BODIES)
    sections = {}
    for name in [*SECTIONS, "Mined", "tamed"]:
        if rng.random() < (0.85 if name in ("mined", "custom") else 0.3):
            keys = rng.sample(_KEYS, rng.randrange(len(_KEYS)))
            values = (
                rng.choice(_EDGE_CASE_VALUES if rng.random() < 0.05 else [0, 1, 900])
                for _ in keys
            )
            is_well_formed = rng.random() < 0.95
            sections[name] = (
                dict(zip(keys, values)) if is_well_formed else rng.choice([None, 3])
            )
    return make_stats_json(**sections)


def _make_edge_case_feed(rng: random.Random, uuids: list[str]) -> dict[str, list]:
    """Generate stat files and name caches. A third of the files share a hot key (uuid), and a third arrive late."""
    burst_start_hours = [-24, 0, 120, 336, 1000]
    run_times = {
        n: hours_after_now(rng.choice(burst_start_hours) + rng.randrange(24) / 2)
        for n in range(60)
    }
    files, latest_bodies = [], {}
    for file_id in range(450):
        uuid = "busy" if file_id % 3 == 0 else rng.choice(uuids)
        run_id = rng.randrange(len(run_times))
        if uuid not in latest_bodies or rng.random() < 0.7:
            latest_bodies[uuid] = _make_edge_case_body(rng)
        file_name = rng.choice(
            [f"{uuid}.json"] * 30 + [f"old/{uuid}.json", f"{uuid}.JSON"]
        )
        delay = timedelta(seconds=rng.choice([-5, 60, 60, 3600, 3601, 3_000_000]))
        files.append(
            (
                file_id,
                run_id,
                run_times[run_id],
                run_times[run_id] + delay,
                file_name,
                latest_bodies[uuid],
            )
        )
    caches = []
    for run_id in range(3, len(run_times) + 2):
        cached_uuids = rng.choices([*uuids, *["busy"] * 6], k=25)
        entries = [
            {"uuid": u, "name": rng.choice([*_NAMES, "Kit", 7, "n" * 33])}
            for u in cached_uuids
        ]
        entries += [
            {"uuid": "busy"},
            {"name": "x"},
            {"uuid": 1, "name": "x"},
            None,
            ["uuid"],
        ]
        body = rng.choice([json.dumps(entries)] * 20 + [None, "{}", "[] x", "[{"])
        caches.append((run_id, run_times.get(run_id, NOW), body))
    return {
        "stat_files": files + rng.sample(files, 20) + [files[3]] * 40,
        "name_caches": caches + rng.sample(caches, 5),
    }


def _make_edge_case_store(rng: random.Random, uuids: list[str]) -> dict[str, list]:
    """Generate store rows with nulls, ties, orphans, unknown sections, cloned profiles and boundary timestamps."""
    boundary_times = [
        NOW - timedelta(days, seconds)
        for days in (7, 30, 61, 90)
        for seconds in (-1, 0, 1)
    ]
    timestamps = [*boundary_times, None, NOW, hours_after_now(5), hours_after_now(30)]
    counters = [
        (
            uuid,
            section,
            key,
            rng.choice([None, 0, 1, 1, 2, 700, 2**40]),
            rng.choice(timestamps),
        )
        for uuid in uuids[3:-2]
        for section in [*SECTIONS, "", "other", "Mined"]
        for key in rng.sample(_KEYS, rng.randrange(4))
    ]
    for index, uuid in enumerate(["twin1", "twin2", "twin3", "near1", "near2", "far"]):
        num_changed = {3: 2, 4: 2, 5: 9}.get(index, 0)
        values = [1 + num_changed] * num_changed + [1] * (24 - num_changed)
        counters += [
            (uuid, "crafted", f"i{n}", value, NOW) for n, value in enumerate(values)
        ]
    return {
        "players": [
            (u, rng.choice(_NAMES), *rng.choices(timestamps, k=2)) for u in uuids[:-8]
        ],
        "player_stats": [
            (u, _make_edge_case_body(rng), rng.choice(timestamps)) for u in uuids[2:-5]
        ],
        "counters": counters,
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate small versions of all input tables, with dirty data that still satisfies their key constraints."""
    rng = random.Random(seed)
    uuids = ["busy", "", "P1", "u" * 37, "ü +%41", *(f"p{n}" for n in range(40))]
    candidate_uuids = [*uuids, None, "stranger", "newcomer"]
    changes = [
        (n, *rng.choices(candidate_uuids, k=2), hours_after_now(rng.randrange(3)))
        for n in range(14)
    ]
    changes += [
        (20 + n, f"p{n}", f"fresh{n // 2 if n < 4 else n}", hours_after_now(9))
        for n in range(9)
    ]
    changes += [
        (40 + n, f"chain{n}", f"chain{n + 1}", hours_after_now(n % 2))
        for n in range(20)
    ]
    changes += [(70 + n, f"loop{n}", f"loop{n % 3 + 1}", NOW) for n in range(4)]
    legacy_counters = [
        (
            rng.choice(candidate_uuids[-14:]),
            rng.choice(["mined", "mined", "used", "", "tamed", None]),
            rng.choice(["a", "b", "", "k" * 97, None]),
            rng.choice([None, -1, 0, 5, 6]),
        )
        for _ in range(200)
    ]
    return {
        **_make_edge_case_feed(rng, uuids),
        **_make_edge_case_store(rng, uuids),
        "player_removals": [(n, rng.choice(candidate_uuids), NOW) for n in range(9)] * 2
        + [(9, None, NOW)],
        "uuid_changes": changes + changes[:4],
        "legacy_players": [
            (u, rng.choice([*_NAMES, "n" * 33]))
            for u in candidate_uuids + candidate_uuids[-9:]
        ],
        "legacy_counters": legacy_counters,
    }
