"""The data model: sections, limits, table schemas and the store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default prefix for section names and stat keys. Jobs can override it.
NAMESPACE = "game:"

# The sections of a statistics document that hold counters.
SECTIONS = (
    "used",
    "mined",
    "broken",
    "custom",
    "killed",
    "crafted",
    "dropped",
    "killed_by",
    "picked_up",
)

# Stat keys referenced by reports (without the namespace) and the play time conversion factor.
PLAY_TIME = "play_time"
DIAMOND_ORE = "diamond_ore"
TICKS_PER_HOUR = 72000

# Maximum string lengths accepted by the store, in code points.
MAX_UUID_LENGTH = 36
MAX_NAME_LENGTH = 32
MAX_KEY_LENGTH = 96

TEXT = StringType()
LONG = LongType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLAYERS_SCHEMA = schema_of(uuid=TEXT, name=TEXT, first_seen=TIME, last_seen=TIME)
RAW_SCHEMA = schema_of(uuid=TEXT, stats_json=TEXT, updated_at=TIME)
COUNTERS_SCHEMA = schema_of(
    uuid=TEXT, section=TEXT, stat_key=TEXT, stat_value=LONG, updated_at=TIME
)
FILES_SCHEMA = schema_of(
    file_id=LONG, run_id=LONG, sync_ts=TIME, arrived_at=TIME, file_name=TEXT, body=TEXT
)
CACHES_SCHEMA = schema_of(run_id=LONG, sync_ts=TIME, body=TEXT)

COUNTER_KEY = ("uuid", "section", "stat_key")

# Sort key that orders a player's files from oldest to newest.
FILE_ORDER = ("sync_ts", "file_id")


@dataclass(frozen=True)
class TableNames:
    """Table names that a store exposes to readers. `players` is not configurable.

    A section's table name is `section_prefix` plus the section, unless overridden in `sections`.
    """

    raw: str = "player_stats"
    section_prefix: str = "player_stats_"
    sections: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.sections) - set(SECTIONS))
        if unknown:
            raise ValueError(f"Unknown sections: {unknown}")
        names = ["players", self.raw, *map(self.of_section, SECTIONS)]
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"Table names must differ from each other: {names}")

    def of_section(self, section: str) -> str:
        """Return the table name for a section."""
        return self.sections.get(section, self.section_prefix + section)


@dataclass(frozen=True)
class Store:
    """The latest known state of all players.

    `players` and `raw` have one row per uuid; `counters` has one per uuid, section and stat key.
    `sections` lists the sections exposed as separate tables.
    """

    players: DataFrame
    raw: DataFrame
    counters: DataFrame
    sections: tuple[str, ...] = SECTIONS

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Store:
        """Apply one transform to all three tables."""
        return Store(
            *map(transform, (self.players, self.raw, self.counters)), self.sections
        )

    def of_players(self, players: DataFrame) -> Store:
        """Filter all tables to the uuids in `players`."""
        return self.map(lambda table: table.join(players, "uuid", "left_semi"))

    def section(self, section: str) -> DataFrame:
        """Return a section's counters without the section column."""
        return self.counters.filter(F.col("section") == section).drop("section")

    def tables(self, names: TableNames = TableNames()) -> dict[str, DataFrame]:
        """Return the players, raw document and per-section tables, keyed by name."""
        section_tables = {
            names.of_section(section): self.section(section)
            for section in self.sections
        }
        return {"players": self.players, names.raw: self.raw, **section_tables}
