"""Test atomic multi-table commits."""

from __future__ import annotations

import random

import pytest

from playtally.model import SECTIONS, TableNames
from playtally.operators.joins import TOMBSTONE_COLUMN
from playtally.sources.commits import Table, TableFolder
from playtally.sources.store import frames_by_table, read_store, read_tables, save_store
from playtally.sources.tables import InputTables
from tests.by_hand import InMemoryStore
from tests.compare import rows_of

PAIRS = Table("pairs", "k long, v long", key=("k",))
LOG = Table("log", "k long, v long")


def test_missing_store_is_empty_with_declared_schemas(folder):
    for table, df in frames_by_table(read_store(folder.open())).items():
        assert (df.schema, df.count()) == (table.schema, 0)


def test_store_is_unchanged_after_repeated_saves(spark, awkward, awkward_dir, folder):
    names = TableNames(
        raw="documents", section_prefix="s_", sections={"killed_by": "deaths"}
    )
    save_store(folder, InputTables(spark, awkward_dir).store(), names)
    save_store(folder, read_store(folder.open()))
    commit = TableFolder(spark, folder.location).open()
    InMemoryStore.of(awkward).assert_equals(read_store(commit))
    prefixed_tables = {f"s_{section}" for section in SECTIONS if section != "killed_by"}
    assert set(read_tables(commit)) == {
        "players",
        "documents",
        "deaths",
        *prefixed_tables,
    }


@pytest.mark.parametrize("names", [{"raw": "Players"}, {"sections": {"tamed": "pets"}}])
def test_rejects_invalid_table_names(names):
    with pytest.raises(ValueError):
        TableNames(**names)


@pytest.mark.parametrize(
    "max_patches, base_rows, layers", [(0, 8, 1), (2, 8, 1), (2, 20_000, 3)]
)
def test_patches_read_the_same_before_and_after_compaction(
    spark, tmp_path, max_patches, base_rows, layers
):
    folder = TableFolder(spark, str(tmp_path), max_patches)
    rng = random.Random(0)
    base_df = spark.range(base_rows, numPartitions=1).selectExpr(
        "id AS k", "xxhash64(id) AS v"
    )
    expected_pairs, expected_log = rows_of(base_df), rows_of(base_df)
    draft = folder.begin()
    draft.write(replace={PAIRS: base_df, LOG: base_df})
    draft.commit()
    for patch_index in range(6):
        deleted_key, *upserted_keys = rng.sample(range(8), 3)
        new_rows = [
            (key, patch_index + offset) for key in upserted_keys for offset in range(2)
        ]
        patch_rows = [(deleted_key, None, True), *((*row, None) for row in new_rows)]
        patch_df = spark.createDataFrame(
            patch_rows, f"k long, v long, {TOMBSTONE_COLUMN} boolean"
        ).coalesce(1)
        draft = folder.begin()
        draft.write(
            patch={
                PAIRS: patch_df,
                LOG: patch_df.dropna(subset="v").drop(TOMBSTONE_COLUMN),
            }
        )
        commit = draft.commit()
        expected_pairs = [
            row for row in expected_pairs if row[0] not in (deleted_key, *upserted_keys)
        ] + new_rows
        expected_log += new_rows
        assert rows_of(commit.read(PAIRS)) == sorted(expected_pairs)
    assert rows_of(commit.read(LOG)) == sorted(expected_log)
    assert len(commit.paths()) == 2 * layers


def test_drafts_are_isolated_and_conflicting_commit_fails(spark, folder):
    def make_draft(value):
        draft = folder.begin()
        draft.replace(PAIRS, spark.createDataFrame([(1, value)], PAIRS.schema))
        return draft

    base_commit = make_draft(1).commit()
    first_draft = make_draft(2)
    conflicting_draft = make_draft(3)
    assert rows_of(folder.open().read(PAIRS)) == [(1, 1)]
    first_draft.commit()
    with pytest.raises(FileExistsError):
        conflicting_draft.commit()
    assert rows_of(folder.open().read(PAIRS)) == [(1, 2)]
    assert rows_of(folder.open(base_commit.version).read(PAIRS)) == [(1, 1)]
    assert set(folder.unused_paths()) == base_commit.paths() | conflicting_draft.paths()
    assert set(folder.unused_paths(keep_versions=2)) == conflicting_draft.paths()
