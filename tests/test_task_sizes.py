"""More input makes more tasks, not larger ones."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from playtally.functions.time import timestamp_literal
from playtally.jobs.maintenance import (
    archive_inactive_players,
    restore_returning_players,
)
from playtally.jobs.sync import (
    LEADERBOARDS,
    SyncOptions,
    publish_leaderboards,
    sync_files,
)
from playtally.model import FILES_SCHEMA
from playtally.operators.joins import sized_for_join
from playtally.operators.names import last_entries
from playtally.operators.ranking import top_per_group
from playtally.operators.snapshots import only_valid
from playtally.session import materialize
from playtally.sources.commits import Draft, TableFolder
from playtally.sources.store import (
    COUNTERS,
    PLAYERS,
    init_store_from_parquet,
    read_store,
)
from playtally.streaming.batches import read_landing_stream
from playtally.streaming.sync import sync_stream
from tests.compare import rows_of
from tests.samples import NOW, make_stats_json, make_df, make_stat_file, write_rows

PARTITION_BYTES = 2000
STORED = 30_000
FILES = [
    make_stat_file(n, f"p{n}", 1, make_stats_json(mined={"x": n})) for n in range(600)
]


@pytest.fixture
def landing(tmp_path, monkeypatch):
    """A folder with one row group of files, whose text makes a dozen pieces."""
    monkeypatch.setattr(
        "playtally.sources.tables.PIECE_TEXT_BYTES", PARTITION_BYTES, raising=False
    )
    write_rows(tmp_path / "landing" / "files.parquet", "stat_files", FILES)
    return str(tmp_path / "landing")


@pytest.fixture
def narrow(spark):
    """A session with two shuffle partitions, to which no data is small enough to merge or send."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session


@pytest.fixture
def narrow_folder(narrow, tmp_path):
    return TableFolder(narrow, str(tmp_path / "tables"))


@pytest.fixture
def adopted(narrow, narrow_folder, tmp_path, monkeypatch):
    """A store worth several buckets. Player n has mined n blocks and was seen n days ago."""
    monkeypatch.setattr("playtally.sources.commits._BUCKET_BYTES", 40_000)
    number = F.col("id")
    seen = timestamp_literal(NOW) - F.make_dt_interval(F.col("id").cast("int"))
    values = {
        "uuid": F.concat(F.lit("p"), number),
        "name": F.lit("someone"),
        "first_seen": timestamp_literal(NOW) - F.make_dt_interval(F.lit(STORED)),
        "last_seen": seen,
        "section": F.lit("mined"),
        "stat_key": F.lit("x"),
        "stat_value": number,
        "updated_at": timestamp_literal(NOW),
    }
    rows = narrow.range(STORED, numPartitions=1).withColumns(values)
    paths = {}
    for table in (PLAYERS, COUNTERS):
        paths[table.name] = str(tmp_path / table.name)
        rows.select(*table.schema.names).write.parquet(paths[table.name])
    init_store_from_parquet(narrow_folder, **paths)
    return narrow_folder


def count_rows_per_partition(rows) -> list[int]:
    return [
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    ]


def spy_on_partition_rows(monkeypatch, module: str, step) -> list[int]:
    """A list that receives the rows in each partition that the module hands to `step`."""
    sizes = []

    def measuring(rows, *arguments):
        sizes.extend(count_rows_per_partition(rows))
        return step(rows, *arguments)

    monkeypatch.setattr(f"{module}.{step.__name__}", measuring)
    return sizes


def spy_on_partition_text_bytes(monkeypatch, module: str) -> list[int]:
    """A list that receives the bytes of text in each partition that the module's sync parses."""
    sizes = []

    def measuring(snapshots):
        tasks = snapshots.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("body"))
        )
        sizes.extend(size for _, size in tasks.collect())
        return only_valid(snapshots)

    monkeypatch.setattr(f"{module}.only_valid", measuring)
    return sizes


def assert_all_synced(folder):
    counters = read_store(folder.open()).counters.select("uuid", "stat_value")
    assert rows_of(counters) == sorted((f"p{n}", n) for n in range(len(FILES)))


def test_a_large_micro_batch_is_parsed_in_pieces(spark, folder, landing, monkeypatch):
    sizes = spy_on_partition_text_bytes(monkeypatch, "playtally.streaming.sync")
    files = read_landing_stream(spark, landing, FILES_SCHEMA)
    sync_stream(files, lambda: make_df(spark, "name_caches"), folder).awaitTermination()
    assert max(sizes) <= 2 * PARTITION_BYTES
    assert_all_synced(folder)


def test_a_large_table_of_files_is_parsed_in_pieces(
    spark, folder, landing, monkeypatch
):
    sizes = spy_on_partition_text_bytes(monkeypatch, "playtally.jobs.sync")
    sync_files(spark.read.parquet(landing), make_df(spark, "name_caches"), folder)
    assert max(sizes) <= 2 * PARTITION_BYTES
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    assert_all_synced(folder)


def test_a_new_table_gets_buckets_by_its_size(spark, folder, monkeypatch):
    monkeypatch.setattr(
        "playtally.sources.commits._BUCKET_VALUE_BYTES", 4800, raising=False
    )
    players = spark.range(800).selectExpr("md5(string(id)) AS uuid").to(PLAYERS.schema)
    draft = folder.begin()
    draft.replace(PLAYERS, players)
    stored = draft.commit().read(PLAYERS)
    assert len(stored.inputFiles()) == 8
    assert rows_of(stored) == rows_of(players)


def test_many_files_are_merged_in_many_tasks(
    narrow, narrow_folder, landing, monkeypatch
):
    sizes = spy_on_partition_rows(monkeypatch, "playtally.operators.merge", materialize)
    sync_files(
        narrow.read.parquet(landing), make_df(narrow, "name_caches"), narrow_folder
    )
    assert max(sizes) <= len(FILES) // 5
    assert narrow.range(100).repartition("id").rdd.getNumPartitions() == 2
    assert_all_synced(narrow_folder)


def test_a_strict_sync_of_many_runs_names_and_merges_them_in_many_tasks(
    narrow, narrow_folder, landing, tmp_path, monkeypatch
):
    # Made up for the test: each file is a run of its own, and the first has a misshapen body.
    body = F.when(F.col("file_id") == 0, "[]").otherwise(F.col("body"))
    files = narrow.read.parquet(landing).withColumns(
        {"run_id": F.col("file_id"), "body": body}
    )
    cache = F.format_string('[{"uuid":"p%1$d","name":"n%1$d"}]', "file_id").alias(
        "body"
    )
    files.select("run_id", "sync_ts", cache).write.parquet(str(tmp_path / "caches"))
    caches = narrow.read.parquet(str(tmp_path / "caches"))
    named = spy_on_partition_rows(
        monkeypatch, "playtally.operators.names", last_entries
    )
    merged = spy_on_partition_rows(
        monkeypatch, "playtally.operators.merge", materialize
    )
    result = sync_files(files, caches, narrow_folder, SyncOptions(strict=True))
    assert max(named) <= len(FILES) // 5
    assert max(merged) <= len(FILES) // 5
    players = result.commit.read(PLAYERS).select("uuid", "name")
    assert rows_of(players) == sorted((f"p{n}", f"n{n}") for n in range(1, len(FILES)))


def test_a_large_store_is_totalled_for_its_boards_in_many_tasks(adopted, monkeypatch):
    sizes = spy_on_partition_rows(
        monkeypatch, "playtally.operators.leaderboards", top_per_group
    )
    boards = publish_leaderboards(adopted.open(), adopted, size=2).read(LEADERBOARDS)
    assert max(sizes) <= STORED // 5
    assert rows_of(boards.select("position", "uuid")) == [(1, "p29999"), (2, "p29998")]


def test_repeated_patches_are_laid_over_an_adopted_table_in_many_tasks(
    adopted, large_tables
):
    draft = adopted.begin()
    touched = STORED // 10
    value = F.col("stat_value")
    used = (
        draft.read(COUNTERS)
        .filter(value < touched)
        .withColumn("section", F.lit("used"))
    )
    for newest in (1, 2):
        draft.patch(COUNTERS, used.withColumn("stat_value", F.lit(newest)))
    counters = draft.commit().read(COUNTERS).select("uuid", "section", "stat_value")
    tasks = counters.groupBy(F.spark_partition_id()).agg(F.count_if(value < touched))
    assert max(count for _, count in tasks.collect()) <= touched // 5
    expected = [(f"p{n}", "mined", n) for n in range(STORED)]
    assert rows_of(counters) == sorted(
        expected + [(f"p{n}", "used", 2) for n in range(touched)]
    )


def test_players_too_many_to_broadcast_are_archived_and_restored_in_many_tasks(
    narrow, adopted, tmp_path, monkeypatch
):
    sizes = []
    patch = Draft.patch
    archive = TableFolder(narrow, str(tmp_path / "archive"))
    given = read_store(adopted.open())

    def measuring(draft, table, rows):
        if table is COUNTERS:
            sizes.extend(count_rows_per_partition(rows))
        patch(draft, table, rows)

    never_broadcast = partial(sized_for_join, max_bytes=0)
    monkeypatch.setattr("playtally.jobs.maintenance.sized_for_join", never_broadcast)
    monkeypatch.setattr(Draft, "patch", measuring)
    _, archived = archive_inactive_players(adopted, archive, NOW, days=9)
    assert archived.read(COUNTERS).count() == STORED - 10
    returning = adopted.begin()
    returning.patch(PLAYERS, given.players)
    returning.commit()
    live, archived = restore_returning_players(adopted, archive)
    assert max(sizes) <= STORED // 5
    assert rows_of(live.read(COUNTERS)) == rows_of(given.counters)
    assert archived.read(COUNTERS).isEmpty()
