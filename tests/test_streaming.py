"""Tests for streaming jobs with late-arriving files, duplicates, crashes and restarts."""

from __future__ import annotations

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from playtally.jobs.maintenance import delete_players, rebuild_counters
from playtally.jobs.sync import sync_files
from playtally.plans import streams
from playtally.sources.commits import Draft
from playtally.sources.store import QUARANTINE, read_store
from playtally.sources.tables import SCHEMAS
from playtally.streaming import boards, health, names, play
from playtally.streaming.batches import read_landing_stream
from playtally.streaming.sync import sync_stream
from tests.by_hand import InMemoryStore
from tests.compare import rows_of
from tests.samples import (
    make_stats_json,
    make_df,
    hours_after_now,
    make_name_cache,
    make_stat_file,
    make_store,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Provide a function that lands rows, resumes a job until caught up, and returns the latest commit."""
    file_counter = count()

    def write_and_stream(table, rows):
        write_rows(tmp_path / table / f"{next(file_counter)}.parquet", table, rows)
        return read_landing_stream(spark, str(tmp_path / table), SCHEMAS[table])

    def run_job(job, files, caches=None):
        job_kwargs = (
            {}
            if caches is None
            else {"caches": write_and_stream("name_caches", caches)}
        )
        job(
            write_and_stream("stat_files", files), folder=folder, **job_kwargs
        ).awaitTermination()
        return folder.open()

    return run_job


def make_play_time_file(file_id, hour_offset, ticks):
    return make_stat_file(
        file_id, "a", hour_offset, make_stats_json(custom={"game:play_time": ticks})
    )


def mined(file_id, uuid, hour_offset, **counters):
    return make_stat_file(file_id, uuid, hour_offset, make_stats_json(mined=counters))


@pytest.mark.usefixtures("large_tables")
def test_late_files_fill_gaps_without_overwriting_newer_data(spark, deliver):
    caches = [make_name_cache(1, a="Oldest"), make_name_cache(2, a="Middle")]
    job = partial(
        sync_stream, read_caches=lambda: make_df(spark, "name_caches", caches)
    )
    oldest = make_stat_file(
        1, "a", 0, make_stats_json(mined={"x": 1}, used={"x": 1}, killed={"x": 1})
    )
    middle = make_stat_file(2, "a", 1, make_stats_json(mined={"y": 2}, used={"y": 2}))
    newest = mined(3, "a", 1, z=3)
    malformed = make_stat_file(4, "a", 2, "{")
    ingested_files = []
    for batch in ([newest, malformed], [middle, malformed], [oldest, newest]):
        commit = deliver(job, batch)
        ingested_files += batch
        InMemoryStore().sync(ingested_files, caches).assert_equals(read_store(commit))
    assert rows_of(commit.read(QUARANTINE).select("file_id", "status")) == [
        (4, "malformed")
    ]


def test_stream_preserves_changes_from_batch_jobs(spark, deliver, folder):
    empty_caches = make_df(spark, "name_caches")
    job = partial(sync_stream, read_caches=lambda: empty_caches)
    initial_files = [mined(1, "a", 0, x=1), mined(2, "b", 9, x=1)]
    batch_files = [mined(3, "a", 5, x=5)]
    late_files = [
        make_stat_file(4, "a", 3, make_stats_json(mined={"x": 3}, used={"x": 3})),
        mined(5, "b", 1, y=1),
    ]
    deliver(job, initial_files)
    sync_files(make_df(spark, "stat_files", batch_files), empty_caches, folder)
    delete_players(folder, make_df(spark, "player_removals", [(1, "b")]))
    InMemoryStore().sync(
        [initial_files[0], *batch_files, *late_files], []
    ).assert_equals(read_store(deliver(job, late_files)))


@pytest.mark.parametrize("restarted", [False, True])
def test_stream_updates_section_added_by_rebuild(spark, folder, tmp_path, restarted):
    def ingest_file(file_id, hour_offset):
        quests_file = make_stat_file(
            file_id, "a", hour_offset, make_stats_json(quests={"q": hour_offset})
        )
        write_rows(tmp_path / "written.parquet", "stat_files", [quests_file])
        (tmp_path / "written.parquet").rename(landing_dir / f"{file_id}.parquet")
        query.processAllAvailable()
        return rows_of(read_store(folder.open()).section("quests"))

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = read_landing_stream(spark, str(landing_dir), SCHEMAS["stat_files"])
    start_query = partial(
        sync_stream, files, lambda: make_df(spark, "name_caches"), folder
    )
    query = start_query(every="0 seconds")
    try:
        assert ingest_file(1, hour_offset=2) == []
        rebuild_counters(folder, {"quests": "game:quests"})
        if restarted:
            query.stop()
            query = start_query(every="0 seconds")
        assert ingest_file(2, hour_offset=1) == [("a", "q", 2, hours_after_now(2))]
        assert ingest_file(3, hour_offset=3) == [("a", "q", 3, hours_after_now(3))]
    finally:
        query.stop()


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    deliver, monkeypatch, after_commit
):
    original_commit = Draft.commit

    def crash_on_commit(txn):
        if after_commit:
            original_commit(txn)
        raise OSError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="power"
    ):
        patcher.setattr(Draft, "commit", crash_on_commit)
        deliver(health.feed_health, [make_stat_file(1, "a", 0, "{}")] * 2)
    commit = deliver(
        health.feed_health,
        [make_stat_file(1, "a", 0, "{}"), make_stat_file(2, "a", 0.5, "[]")],
    )
    assert rows_of(commit.read(health.HOURLY_HEALTH)) == [
        (hours_after_now(0), 4, 2, 1, 0, 0)
    ]
    query_id, batch_id = commit.notes["last_batch"]
    assert query_id is not None and batch_id == 1


def test_leaderboard_promotes_next_player_when_leader_total_decreases(deliver):
    job = partial(boards.live_leaderboard, size=1)
    leaderboard = deliver(
        job, [mined(1, "a", 1, x=9), mined(2, "b", 1, x=2, y=3)]
    ).read(boards.LEADERBOARD)
    assert rows_of(leaderboard) == [(1, "a", 9, 1, hours_after_now(1))]
    leaderboard = deliver(job, [mined(3, "a", 2, x=1), mined(4, "a", 0, x=99)]).read(
        boards.LEADERBOARD
    )
    assert rows_of(leaderboard) == [(1, "b", 5, 2, hours_after_now(1))]


@pytest.mark.usefixtures("large_tables")
def test_leaderboard_is_recomputed_when_all_candidate_totals_decrease(
    deliver, monkeypatch
):
    def update_leaderboard(files):
        return rows_of(
            deliver(partial(boards.live_leaderboard, size=1), files).read(
                boards.LEADERBOARD
            )
        )

    monkeypatch.setattr(boards, "CONTENDERS_PER_PLACE", 2)
    assert update_leaderboard(
        [mined(n, uuid, 0, x=9 - n) for n, uuid in enumerate("abcd")]
    )[0][1:3] == ("a", 9)
    assert update_leaderboard([mined(5, "a", 1, x=1), mined(6, "b", 1, x=1)])[0][
        1:3
    ] == ("c", 7)
    assert update_leaderboard([mined(7, "c", 2, x=0)])[0][1:3] == ("d", 6)


@pytest.mark.usefixtures("large_tables")
def test_popularity_retracts_superseded_values(spark, deliver):
    counters = [
        ("a", "mined", "x", 9),
        ("a", "mined", "y", 1),
        ("b", "mined", "x", None),
    ]
    job = partial(boards.live_popularity, store=make_store(spark, counters=counters))
    summary = deliver(job, [mined(1, "a", 1, x=4)]).read(boards.POPULARITY)
    assert rows_of(summary) == [("x", 2, 4, 4)]
    summary = deliver(job, [mined(2, "a", 2, z=1), mined(3, "a", 0, x=7)]).read(
        boards.POPULARITY
    )
    assert rows_of(summary) == [("x", 1, None, None), ("z", 1, 1, 1)]


def test_name_enrichment_handles_early_late_and_missing_caches(deliver):
    def enrich_files(file_ids, caches):
        commit = deliver(
            names.name_files,
            [make_stat_file(n, "a", 0, "{}") for n in file_ids],
            caches,
        )
        return rows_of(commit.read(names.NAMED_FILES).select("file_id", "name"))

    early_cache = make_name_cache(2, a="Early")
    late_cache = make_name_cache(1, a="Late")
    assert enrich_files([1, 3], [early_cache]) == [(1, None), (3, None)]
    assert enrich_files([2], [late_cache]) == [(1, "Late"), (2, "Early"), (3, None)]
    assert enrich_files([1, 2, 2, 3], [early_cache, early_cache]) == [
        (1, "Late"),
        (2, "Early"),
        (3, None),
    ]


def test_late_file_merges_two_sessions(deliver):
    def update_sessions(files):
        return rows_of(deliver(play.play_sessions, files).read(play.SESSIONS))

    assert (
        len(
            update_sessions(
                [
                    make_play_time_file(1, 0, 10),
                    make_play_time_file(2, 3, 50),
                    make_play_time_file(3, 4.51, None),
                ]
            )
        )
        == 3
    )
    assert update_sessions(
        [
            make_play_time_file(4, 1.5, 20),
            make_play_time_file(5, -1, 5),
            make_play_time_file(1, 0, 10),
        ]
    ) == [
        ("a", hours_after_now(-1), hours_after_now(3), 4, 5, 50, 45),
        ("a", hours_after_now(4.51), hours_after_now(4.51), 1, None, None, None),
    ]


def test_late_file_reassigns_rollback_alert_to_correct_snapshot(deliver):
    def update_alerts(files):
        return rows_of(deliver(play.rollback_alerts, files).read(play.ALERTS))

    assert update_alerts(
        [make_play_time_file(1, 1, 100), make_play_time_file(2, 4, 60)]
    ) == [(2, "a", hours_after_now(4), 60, 1, 100)]
    assert update_alerts(
        [make_play_time_file(3, 2, 120), make_play_time_file(4, 0, 1)]
    ) == [(2, "a", hours_after_now(4), 60, 3, 120)]
    assert update_alerts(
        [make_play_time_file(5, 3, 50), make_play_time_file(2, 4, 60)]
    ) == [(5, "a", hours_after_now(3), 50, 3, 120)]


def test_backfill_rejects_folder_with_existing_commits(spark, empty_dir, folder):
    folder.begin().commit()
    with pytest.raises(FileExistsError):
        streams.stream_sync_health(spark, empty_dir, folder.location)
