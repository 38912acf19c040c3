"""Tests for syncing directly from game directories. The corrupt files are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from playtally.jobs.sync import FileCounts, SyncOptions, sync_run_folders, sync_world
from playtally.model import TableNames
from playtally.sources.commits import TableFolder
from playtally.sources.store import QUARANTINE, read_store, read_tables
from tests.compare import rows_of
from tests.samples import NOW, make_stats_json, hours_after_now


def write_file_tree(root: Path, files: dict[str, str | bytes]) -> Path:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return root


def test_sync_world_uses_file_stem_as_uuid_and_does_not_recurse(tmp_path, folder):
    game_dir = write_file_tree(
        tmp_path / "my game [1] é",
        {
            "usercache.json": '[{"uuid":"a","name":"Ann"}]',
            "earth/stats/a.json": make_stats_json(mined={"x": 1}).replace(" ", "\r\n"),
            "earth/stats/b +%41{ü}.json": make_stats_json(mined={"x": 2}),
            "earth/stats/marked.json": "\N{BYTE ORDER MARK}{}",
            "earth/stats/latin.json": b'{"note":"\xe9"}',
            "earth/stats/c.JSON": "{}",
            "earth/stats/d.json.tmp": "{}",
            "earth/stats/day=1/e.json": "{}",
        },
    )
    options = SyncOptions(table_names=TableNames(sections={"mined": "dug"}))
    result = sync_world(f"file://{game_dir}/earth", folder, options, sync_ts=NOW)
    tables = read_tables(folder.open())
    assert rows_of(tables["players"]) == [
        ("a", "Ann", NOW, NOW),
        ("b +%41{ü}", None, NOW, NOW),
    ]
    assert rows_of(tables["dug"]) == [("a", "x", 1, NOW), ("b +%41{ü}", "x", 2, NOW)]
    quarantined = rows_of(result.commit.read(QUARANTINE).select("file_name", "status"))
    assert quarantined == [("latin.json", "malformed"), ("marked.json", "malformed")]
    assert (result.files.processed, result.files.skipped) == (2, 2)


def test_run_folders_are_applied_in_timestamp_then_run_id_order(tmp_path, folder):
    runs_dir = write_file_tree(
        tmp_path / "runs",
        {
            "20240130T000000_99/world/stats/a.json": make_stats_json(
                mined={"x": 1}, used={"y": 1}
            ),
            "20240130T000000_99/usercache.json": '[{"uuid":"a","name":"Ann"}]',
            "20240131T010000_9/world/stats/a.json": make_stats_json(mined={"x": 2}),
            "20240131T010000_9/usercache.json": '[{"uuid":"a","name":"Torn"',
            "20240131T010000_10/world/stats/a.json": make_stats_json(mined={"x": 3}),
            "notes/world/stats/b.json": "{}",
        },
    )
    store = read_store(sync_run_folders(str(runs_dir), folder).commit)
    first_run_ts = datetime(2024, 1, 30)
    assert rows_of(store.players) == [("a", "Ann", first_run_ts, hours_after_now(1))]
    assert rows_of(store.counters) == [
        ("a", "mined", "x", 3, hours_after_now(1)),
        ("a", "used", "y", 1, first_run_ts),
    ]


def test_empty_stats_folder_without_name_cache_produces_empty_store(tmp_path, folder):
    (tmp_path / "world/stats").mkdir(parents=True)
    result = sync_world(str(tmp_path / "world"), folder)
    assert result.files.processed == 0
    assert read_store(result.commit).counters.count() == 0


def test_missing_stats_folder_raises_file_not_found(tmp_path, folder):
    files = {
        "20240131T000000_1/world/stats/a.json": "{}",
        "20240131T010000_2/usercache.json": "[]",
    }
    runs_dir = write_file_tree(tmp_path / "runs", files)
    with pytest.raises(FileNotFoundError, match="20240131T010000_2"):
        sync_run_folders(str(runs_dir), folder)
    for job in (sync_world, sync_run_folders):
        with pytest.raises(FileNotFoundError):
            job(str(tmp_path / "nowhere"), folder)
    assert folder.open().version == 0


@pytest.mark.parametrize("is_remote", [False, True])
def test_every_file_is_applied_quarantined_or_ignored(
    spark, tmp_path, remote_path, is_remote
):
    contents = {
        "a.json": "{}",
        "b.json": "",
        "_c.json": "{}",
        ".d.json": "{}",
        "notes.txt": "hi",
    }
    contents |= {"x:y.json": "{}", "e +%41.json": "{}"}
    run_dir = tmp_path / "runs/20240131T000000_1"
    write_file_tree(run_dir / "world/stats", contents)
    write_file_tree(run_dir, {"usercache.json": '[{"uuid":"_c","name":"Cy"}]'})
    root = remote_path if is_remote else tmp_path.as_uri()
    runs_result = sync_run_folders(
        f"{root}/runs", TableFolder(spark, f"{root}/store [1]")
    )
    world_result = sync_world(
        f"{root}/runs/{run_dir.name}/world", TableFolder(spark, f"{root}/other")
    )

    # Hadoop can't open files whose names contain a colon.
    unreadable_files = ["b.json", "x:y.json"] if is_remote else ["b.json"]
    expected_uuids = sorted(
        name[:-5] for name in contents if name not in ["notes.txt", *unreadable_files]
    )
    for result in (runs_result, world_result):
        players = rows_of(read_store(result.commit).players.select("uuid", "name"))
        assert players == [
            (uuid, "Cy" if uuid == "_c" else None) for uuid in expected_uuids
        ]
        quarantined = rows_of(
            result.commit.read(QUARANTINE).select("file_name", "status")
        )
        assert quarantined == [(name, "malformed") for name in unreadable_files]
        assert result.files == FileCounts(
            len(expected_uuids), len(unreadable_files), ignored=1, withheld=0
        )
