"""Tests for the batch sync, compared with a reference that applies files sequentially."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playtally.jobs.sync import FAILED_RUNS, FileCounts, SyncOptions, sync_files
from playtally.operators import merge
from playtally.operators.quality import check_store
from playtally.plans.common import open_working_store
from playtally.session import new_temp_path
from playtally.sources.commits import Draft, TableFolder
from playtally.sources.store import COUNTERS, QUARANTINE, read_store
from tests.by_hand import InMemoryStore, parse_stat_file
from tests.compare import rows_of
from tests.samples import (
    make_stats_json,
    make_df,
    hours_after_now,
    make_name_cache,
    make_stat_file,
)


def sync(folder, files, caches=(), **options):
    input_dfs = make_df(folder.spark, "stat_files", files), make_df(
        folder.spark, "name_caches", caches
    )
    return sync_files(*input_dfs, folder, SyncOptions(**options))


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    "options", [{}, {"prune_missing": True, "seen_on_change": True}], ids=str
)
def test_sync_matches_sequential_reference_and_is_idempotent(
    cluster_like, awkward, awkward_dir, options
):
    folder = open_working_store(cluster_like, awkward_dir, None)
    inputs = awkward["stat_files"], awkward["name_caches"]
    expected = InMemoryStore.of(awkward).sync(*inputs, **options)
    status_counts = Counter(
        parse_stat_file(*row[4:])[0] for row in set(awkward["stat_files"])
    )
    valid_count = status_counts.pop("valid")
    ignored_count = status_counts.pop("ignored")
    for _ in range(2):
        result = sync(folder, *inputs, **options)
        expected.assert_equals(read_store(result.commit))
        assert result.files == FileCounts(
            valid_count, status_counts.total(), ignored_count, withheld=0
        )
        assert (
            Counter(row.status for row in result.commit.read(QUARANTINE).collect())
            == status_counts
        )


@pytest.mark.parametrize("still_on", [True, False])
def test_late_file_does_not_overwrite_newer_data_with_seen_on_change(folder, still_on):
    body = make_stats_json(mined={"x": 1})
    caches = [make_name_cache(3, a="Old"), make_name_cache(5, a="New")]
    sync(
        folder,
        [make_stat_file(n, "a", n, body) for n in (1, 5)],
        caches,
        seen_on_change=True,
    )
    late_files = [make_stat_file(3, "a", 3, make_stats_json(mined={"x": 9}))]
    store = read_store(sync(folder, late_files, caches, seen_on_change=still_on).commit)
    assert rows_of(store.players) == [
        ("a", "New", hours_after_now(1), hours_after_now(1))
    ]
    assert rows_of(store.raw) == [("a", body, hours_after_now(5))]
    assert rows_of(store.counters) == [("a", "mined", "x", 1, hours_after_now(5))]


_COUNTERS = st.dictionaries(st.sampled_from("xy"), st.none() | st.integers(0, 2))
_SECTIONS = st.dictionaries(st.sampled_from(["mined", "used"]), _COUNTERS)
_NAMES = st.none() | st.text("mn")
_FETCHES = st.tuples(st.sampled_from("abc"), st.integers(0, 3), _SECTIONS, _NAMES)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_FETCHES, min_size=12, max_size=20))
def test_incremental_sync_matches_full_sync_and_satisfies_constraints(spark, fetches):
    files = [
        make_stat_file(n, uuid, hour, make_stats_json(**sections))
        for n, (uuid, hour, sections, _) in enumerate(fetches)
    ]
    caches = [
        make_name_cache(n, **{uuid: name})
        for n, (uuid, _, _, name) in enumerate(fetches)
    ]
    folder = TableFolder(spark, new_temp_path(spark, "store"))
    sync(folder, [row for row in files if row[2] < hours_after_now(2)], caches)
    store = read_store(sync(folder, files, caches).commit)
    InMemoryStore().sync(files, caches).assert_equals(store)
    assert check_store(store).filter("violations > 0").collect() == []


def test_strict_sync_withholds_failed_runs_and_reports_their_invalid_files(folder):
    files = [
        make_stat_file(1, "kept", 0, "{}", run_id=1),
        make_stat_file(2, "torn", 0, "{", run_id=1),
        make_stat_file(3, "withheld", 1, "{}", run_id=2),
        make_stat_file(4, "cheat", 1, make_stats_json(mined={"a": -1}), run_id=2),
    ]
    result = sync(folder, files + files, strict=True)
    assert result.files == FileCounts(processed=1, skipped=2, ignored=0, withheld=1)
    assert rows_of(read_store(result.commit).players) == [
        ("kept", None, hours_after_now(0), hours_after_now(0))
    ]
    assert rows_of(result.commit.read(FAILED_RUNS)) == [
        (2, 4, "cheat.json", "out_of_range")
    ]


def test_failed_sync_leaves_store_unchanged(folder, monkeypatch):
    first_batch = [
        make_stat_file(
            1, "a", 0, make_stats_json(mined={"x": 5, "y": 2}, used={"x": 1})
        )
    ]
    second_batch = [
        make_stat_file(2, "a", 1, make_stats_json(mined={"x": 1})),
        make_stat_file(3, "b", 1, "{}"),
    ]
    caches = [make_name_cache(1, a="Ann", ghost="Nobody")]
    sync(folder, first_batch, caches)
    original_patch = Draft.patch

    def fail_on_counters(txn, table, df):
        if table is COUNTERS:
            raise OSError("disk full")
        original_patch(txn, table, df)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(Draft, "patch", fail_on_counters)
        sync(folder, second_batch, caches)
    InMemoryStore().sync(first_batch, caches).assert_equals(read_store(folder.open()))

    store = read_store(sync(folder, second_batch, caches).commit)
    assert rows_of(store.players) == [
        ("a", "Ann", hours_after_now(0), hours_after_now(1)),
        ("b", None, hours_after_now(1), hours_after_now(1)),
    ]
    assert rows_of(store.counters) == [
        ("a", "mined", "x", 1, hours_after_now(1)),
        ("a", "used", "x", 1, hours_after_now(0)),
    ]
