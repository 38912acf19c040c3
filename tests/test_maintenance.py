"""Tests for the upgrade, delete, rekey, archive, rebuild and import jobs."""

from __future__ import annotations

import pytest

from playtally.jobs import maintenance
from playtally.jobs.sync import sync_files
from playtally.model import COUNTERS_SCHEMA, PLAYERS_SCHEMA
from playtally.plans.common import open_working_store
from playtally.sources.commits import Draft, TableFolder
from playtally.sources.store import (
    init_store_from_parquet,
    frames_by_table,
    read_store,
    read_tables,
    save_store,
)
from tests.compare import in_any_order, rows_of
from tests.samples import (
    NOW,
    make_stats_json,
    make_df,
    hours_after_now,
    make_stat_file,
    make_store,
)

STORE_INPUTS = ("players", "player_stats", "counters")


def contents(commit):
    return [rows_of(df) for df in frames_by_table(read_store(commit)).values()]


@pytest.fixture
def old_store(spark, tmp_path, folder):
    players_path = str(tmp_path / "players")
    counters_path = str(tmp_path / "counters")
    spark.createDataFrame([("a", "Ann", 7)], ["uuid", "name", "clan"]).write.parquet(
        players_path
    )
    spark.createDataFrame([("a", "used")], "uuid string, section string").write.parquet(
        counters_path
    )
    init_store_from_parquet(folder, players_path, counters=counters_path)
    return folder


def test_upgrade_adds_missing_columns_idempotently_and_preserves_data(old_store):
    first_commit = maintenance.upgrade_store(old_store, NOW)
    assert contents(first_commit) == [
        [("a", "Ann", 7, NOW, NOW)],
        [],
        [("a", "used", "", None, NOW)],
    ]
    assert (
        maintenance.upgrade_store(old_store, hours_after_now(9)).version
        == first_commit.version
    )


def test_sync_upgrades_old_schema_and_preserves_custom_columns(spark, old_store):
    far_future = 10**6
    files = make_df(
        spark,
        "stat_files",
        [make_stat_file(1, "a", far_future, make_stats_json(used={"x": 1}))],
    )
    store = read_store(
        sync_files(files, make_df(spark, "name_caches"), old_store).commit
    )
    assert rows_of(store.players.drop("first_seen")) == [
        ("a", "Ann", 7, hours_after_now(far_future))
    ]
    assert rows_of(store.counters) == [
        ("a", "used", "x", 1, hours_after_now(far_future))
    ]


def test_delete_removes_only_requested_players(spark, awkward, awkward_dir):
    folder = open_working_store(spark, awkward_dir, None)
    requests = make_df(
        spark, "player_removals", [(1, "p1"), (1, "p1"), (2, None), (3, "P2")]
    )
    expected = [
        in_any_order(row for row in awkward[table] if row[0] != "p1")
        for table in STORE_INPUTS
    ]
    for _ in range(2):
        assert contents(maintenance.delete_players(folder, requests)) == expected


def test_rekey_cascades_to_child_rows_and_records_rejection_reasons(spark, folder):
    players = [(uuid, uuid.upper(), NOW, NOW) for uuid in "abcde"]
    counters = [
        ("a", "mined", "x", 1, NOW),
        ("a", "tamed", "y", 2, None),
        ("orphan", "used", "x"),
    ]
    save_store(folder, make_store(spark, players, [("a", "{}", NOW)], counters))
    requests = [
        ("a", "b"),
        ("a", "new"),
        ("b", "a"),
        ("c", "z"),
        ("d", "z"),
        ("e", "orphan"),
    ]
    changes = make_df(
        spark, "uuid_changes", [(n, *pair, NOW) for n, pair in enumerate(requests)]
    )
    commit = maintenance.rekey_players(folder, changes, hours_after_now(5))
    assert contents(commit) == [
        [*players[1:], ("new", "A", NOW, hours_after_now(5))],
        [("new", "{}", NOW)],
        [("new", *row[1:]) for row in counters[:2]]
        + [("orphan", "used", "x", None, None)],
    ]
    assert rows_of(commit.read(maintenance.UUID_CHANGES)) == [
        ("a", "new", None),
        ("b", "a", "target_taken"),
        ("c", "z", "target_contested"),
        ("d", "z", "target_contested"),
        ("e", "orphan", "target_taken"),
    ]


def test_archive_loses_no_rows_on_failure_and_is_idempotent_on_retry(
    spark, awkward, awkward_dir, folder, monkeypatch
):
    live_folder = open_working_store(spark, awkward_dir, None)
    original_commit = Draft.commit
    original_rows = [in_any_order(awkward[table]) for table in STORE_INPUTS]

    def fail_live_commit(txn):
        if txn.folder is live_folder:
            raise OSError("stopped")
        return original_commit(txn)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(Draft, "commit", fail_live_commit)
        maintenance.archive_inactive_players(live_folder, folder, NOW)
    assert contents(live_folder.open()) == original_rows

    for _ in range(2):
        retained, archived = map(
            contents, maintenance.archive_inactive_players(live_folder, folder, NOW)
        )
        assert [
            in_any_order(a + b) for a, b in zip(retained, archived)
        ] == original_rows
        assert all(retained) and all(archived)
    with pytest.raises(ValueError):
        maintenance.archive_inactive_players(
            live_folder, TableFolder(spark, live_folder.location), NOW
        )


def test_rearchiving_returning_player_preserves_archived_data(spark, tmp_path, folder):
    archive = TableFolder(spark, str(tmp_path / "archive"))
    stale_ts = hours_after_now(-24 * 900)
    used_counter = ("a", "used", "x", 1, stale_ts)
    save_store(
        folder,
        make_store(spark, [("a", "Ann", stale_ts, stale_ts)], counters=[used_counter]),
    )
    maintenance.archive_inactive_players(folder, archive, NOW)
    files = make_df(
        spark,
        "stat_files",
        [make_stat_file(1, "a", 0, make_stats_json(mined={"y": 2}))],
    )
    sync_files(files, make_df(spark, "name_caches"), folder)
    players, _, counters = contents(
        maintenance.archive_inactive_players(
            folder, archive, hours_after_now(24 * 200)
        )[1]
    )
    assert players == [("a", "Ann", stale_ts, NOW)]
    assert counters == [("a", "mined", "y", 2, NOW), used_counter]


def test_rebuild_backfills_new_section_and_later_syncs_update_it(spark, folder):
    def make_quests_json(count):
        return '{"stats":{"mod:quests":{"q":%d}}}' % count

    stale_counters = [("a", "mined", "x", 1, None), ("b", "mined", "x", 2, None)]
    raw = [("a", make_quests_json(3), NOW), ("b", make_quests_json(-1))]
    save_store(folder, make_store(spark, raw=raw, counters=stale_counters))
    for new_sections in ({"quests": "mod:quests"}, None):
        commit = maintenance.rebuild_counters(folder, new_sections)
        assert contents(commit)[2] == [("a", "quests", "q", 3, NOW), stale_counters[1]]
    assert rows_of(commit.read(maintenance.UNUSABLE_DOCUMENTS)) == [
        ("b", "out_of_range")
    ]
    files = make_df(
        spark, "stat_files", [make_stat_file(1, "a", 1, make_quests_json(4))]
    )
    commit = sync_files(files, make_df(spark, "name_caches"), folder).commit
    assert rows_of(read_tables(commit)["player_stats_quests"]) == [
        ("a", "q", 4, hours_after_now(1))
    ]
    for reserved_name in ("status", "origin", "last_sync"):
        with pytest.raises(ValueError):
            maintenance.rebuild_counters(
                folder, {reserved_name: f"mod:{reserved_name}"}
            )


def test_import_quarantines_invalid_rows_and_skips_existing_players(spark, folder):
    existing_counters = [
        ("old", "mined", "x", 1, None),
        ("new", "used", "leftover", 9, None),
    ]
    save_store(folder, make_store(spark, [("old", "Olga")], counters=existing_counters))
    players = [
        ("old", "Other"),
        ("new", "Ann"),
        ("new", "Bea"),
        (None, "X"),
        ("long", "n" * 33),
    ]
    counters = [
        ("old", "mined", "x", 5),
        ("new", "mined", "x", 2),
        ("new", "mined", "x", 3),
    ]
    counters += [
        ("new", "mined", "x", -1),
        ("new", "tamed", "x", 1),
        ("long", "mined", "x", 1),
    ]
    dump = make_df(spark, "legacy_players", players), make_df(
        spark, "legacy_counters", counters
    )
    commit = maintenance.import_dump(folder, *dump, NOW)
    assert contents(commit) == [
        [("new", "Bea", NOW, NOW), ("old", "Olga", None, None)],
        [],
        [("new", "mined", "x", 3, NOW), existing_counters[0]],
    ]
    assert rows_of(
        commit.read(maintenance.REJECTED_IMPORTS).select("table_name", "reason")
    ) == [
        ("counters", "negative_value"),
        ("counters", "orphan"),
        ("counters", "unknown_section"),
        ("players", "null_key"),
        ("players", "too_long"),
    ]


@pytest.fixture
def adopted(cluster_like, tmp_path):
    """Initialize a store from existing Parquet tables of 5,000 players with one counter each."""
    players = cluster_like.range(5000).selectExpr(
        "string(id) AS uuid", "md5(string(id)) AS name"
    )
    counters = players.selectExpr("uuid", "'mined' AS section", "name AS stat_key")
    players.to(PLAYERS_SCHEMA).write.parquet(str(tmp_path / "players"))
    counters.to(COUNTERS_SCHEMA).write.parquet(str(tmp_path / "counters"))
    folder = TableFolder(cluster_like, str(tmp_path / "store"))
    return init_store_from_parquet(
        folder, str(tmp_path / "players"), counters=str(tmp_path / "counters")
    )


@pytest.mark.usefixtures("large_tables")
def test_small_rekey_does_not_rewrite_large_external_tables(adopted):
    changes = make_df(adopted.spark, "uuid_changes", [(1, "7", "new", NOW)])
    commit = maintenance.rekey_players(adopted.folder, changes, NOW)
    assert adopted.paths() < commit.paths()
    store = read_store(commit)
    expected_uuids = sorted(("new" if n == 7 else str(n),) for n in range(5000))
    assert (
        rows_of(store.players.select("uuid"))
        == rows_of(store.counters.select("uuid"))
        == expected_uuids
    )


@pytest.mark.usefixtures("large_tables")
def test_small_import_does_not_rewrite_large_external_tables(adopted):
    players = make_df(adopted.spark, "legacy_players", [("new", "N"), ("7", "Stored")])
    counters = make_df(
        adopted.spark,
        "legacy_counters",
        [(uuid, "used", "x", 3) for uuid in ("new", "7")],
    )
    commit = maintenance.import_dump(adopted.folder, players, counters, NOW)
    assert adopted.paths() < commit.paths()
    store = read_store(commit)
    assert (store.players.count(), store.counters.count()) == (5001, 5001)
    assert rows_of(store.section("used")) == [("new", "x", 3, NOW)]
