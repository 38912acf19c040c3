"""Tests for refreshing views after store commits and for name matching."""

from __future__ import annotations

import pytest

from playtally.jobs.serving import get_counters_by_name, refresh_views
from playtally.sources.commits import TableFolder
from playtally.sources.store import PLAYERS, save_store
from tests.compare import rows_of
from tests.samples import NOW, make_df, make_store


def test_refresh_exposes_only_committed_changes_from_other_sessions(spark, folder):
    def get_visible_uuids():
        return rows_of(reader.sql("SELECT uuid FROM v_player_summary"))

    reader = spark.newSession()
    with pytest.raises(FileNotFoundError):
        refresh_views(reader, folder.location)
    save_store(folder, make_store(spark, [("a", "Ann", NOW, NOW)]))
    assert len(refresh_views(reader, folder.location)) == 25
    txn = TableFolder(spark, folder.location).begin()
    txn.patch(PLAYERS, make_df(spark, "players", [("b",)]))
    refresh_views(reader, folder.location)
    txn.commit()
    assert get_visible_uuids() == [("a",)]
    refresh_views(reader, folder.location, NOW)
    assert get_visible_uuids() == [("a",), ("b",)]


def test_name_lookup_uses_primary_strength_unicode_collation(spark, folder):
    matching_names = [
        "x2 y",
        "X2 Ý",
        "x² y",
        "x2\N{NO-BREAK SPACE}y",
        "x2 y\N{ZERO WIDTH SPACE}",
    ]
    names = [*matching_names, "x2y", "x2  y", "x2 y ", "x2\ty"]
    counters = [(name, "mined", "x", 1) for name in names]
    save_store(
        folder, make_store(spark, [(name, name) for name in names], counters=counters)
    )
    actual = get_counters_by_name(spark, folder.location, "x2 y").collect()
    assert sorted(row.name for row in actual) == sorted(matching_names)
