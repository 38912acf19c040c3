"""Parse name caches, resolve player names for files, and find duplicate names."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.json_arrays import (
    ELEMENTS_PER_CHUNK,
    parse_json_array,
    split_json_array,
)
from playtally.functions.json_values import (
    has_member,
    json_string,
    allow_duplicate_json_keys,
)
from playtally.functions.names import collate_name
from playtally.functions.time import EPOCH, timestamp_literal
from playtally.model import MAX_NAME_LENGTH
from playtally.operators.joins import join_aggregate
from playtally.operators.sequences import stretches

RUN_PLAYER_KEY = ["run_id", "uuid"]


@cache
def _build_explode_columns() -> tuple[Column, Column]:
    """Build generators that explode `body` into chunks and each chunk into array elements."""
    return (
        F.posexplode(split_json_array(F.col("body"))).alias("number", "part"),
        F.posexplode(parse_json_array(F.col("part"))).alias("place", "element"),
    )


def parse_cache_entries(caches: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Parse name caches into one `(run_id, sync_ts, pos, uuid, name)` row per entry.

    An entry is an array element that is an object with a string `uuid` and a `name` member. The
    name is null unless it is a string within `MAX_NAME_LENGTH`. `pos` is the zero-based array
    index, counting skipped elements. Malformed caches produce no rows. Large caches are parsed in
    chunks, using one partition per core and at least `min_partitions`. Supports streaming input.
    """
    allow_duplicate_json_keys(caches.sparkSession)
    parallelism = caches.sparkSession.sparkContext.defaultParallelism
    (chunks, elements), element = _build_explode_columns(), F.col("element")
    pos = (F.col("number") * ELEMENTS_PER_CHUNK + F.col("place")).alias("pos")
    uuid, name = (
        json_string(element, f"$.{member}").alias(member) for member in ("uuid", "name")
    )
    return (
        caches.select("run_id", "sync_ts", chunks)
        .repartition(max(parallelism, min_partitions), "run_id", "number")
        .select("run_id", "sync_ts", "number", elements)
        .filter(has_member(element, "$.name"))
        .select("run_id", "sync_ts", pos, F.inline(F.array(F.struct(uuid, name))))
        .filter(F.isnotnull("uuid"))
        .withColumn("name", F.when(F.length("name") <= MAX_NAME_LENGTH, F.col("name")))
    )


def last_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by run and uuid, keeping the last one even if its name is null.

    Returns `(run_id, uuid, sync_ts, name)`.
    """
    return entries.groupBy(*RUN_PLAYER_KEY).agg(
        F.max("sync_ts").alias("sync_ts"), F.max_by("name", "pos").alias("name")
    )


def get_cached_names(caches: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Return one `(run_id, uuid, name)` row per player in each run's name cache."""
    return last_entries(parse_cache_entries(caches, min_partitions)).drop("sync_ts")


def resolve_names(files: DataFrame, names: DataFrame) -> DataFrame:
    """Add `name` by left-joining the output of `get_cached_names` on `run_id` and `uuid`."""
    return join_aggregate(
        files, names.filter(F.isnotnull("name")), RUN_PLAYER_KEY, "left"
    )


def name_history(caches: DataFrame) -> DataFrame:
    """Return each uuid's name history, with one numbered row per period of an unchanged name."""
    observations = last_entries(parse_cache_entries(caches)).filter(F.isnotnull("name"))
    periods = stretches(
        observations, key="uuid", order=("sync_ts", "run_id"), value="name"
    )
    return periods.withColumnRenamed("rows", "sightings")


def shared_names(players: DataFrame) -> DataFrame:
    """Return players who share a name with another player, ignoring case and accents.

    `group_uuid` is the smallest uuid with that name and `namesakes` is the group's player count.
    `is_latest` flags the most recently seen player, with ties broken by the smallest uuid.
    """
    named_players = players.filter(F.col("name") != "").withColumn(
        "loose_name", collate_name("name")
    )
    recency_key = timestamp_literal(EPOCH) - F.col("last_seen")
    duplicate_names = (
        named_players.groupBy("loose_name")
        .agg(
            F.min("uuid").alias("group_uuid"),
            F.count("*").alias("namesakes"),
            F.min_by(
                "uuid", F.struct(F.isnull("last_seen"), recency_key, "uuid")
            ).alias("latest"),
        )
        .filter(F.col("namesakes") > 1)
    )
    is_latest = (F.col("uuid") == F.col("latest")).alias("is_latest")
    return join_aggregate(named_players, duplicate_names, ["loose_name"]).select(
        "uuid", "name", "group_uuid", "namesakes", is_latest
    )
