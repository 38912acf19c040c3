"""Sequential pure-Python reference implementation of the sync, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from decimal import Decimal

from playtally.model import SECTIONS, Store
from tests.compare import assert_same_rows

MALFORMED = object()


def parse_strict_json(text: str | None):
    """Parse JSON with numbers as exact decimals, returning `MALFORMED` for invalid input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return MALFORMED


def _tag_types(value):
    """Recursively tag scalars with their type so that true does not compare equal to 1."""
    if isinstance(value, dict):
        return {name: _tag_types(member) for name, member in value.items()}
    return (
        [*map(_tag_types, value)] if isinstance(value, list) else (type(value), value)
    )


def json_equal(left: str | None, right: str | None) -> bool:
    """Return whether two strings represent the same JSON value."""
    return _tag_types(parse_strict_json(left)) == _tag_types(parse_strict_json(right))


def _coerce_integer(value) -> int | None:
    is_int_string = isinstance(value, str) and re.fullmatch(
        r"\s*[+-]?[0-9]+(_[0-9]+)*\s*", value
    )
    return int(value) if is_int_string or isinstance(value, (bool, Decimal)) else None


def parse_stat_file(
    file_name: str, body: str | None
) -> tuple[str, dict[str, dict[str, int]]]:
    """Return a file's status and, if it is valid, its counters by section."""
    root = parse_strict_json(body)
    if "/" in file_name or not file_name.endswith(".json"):
        return "ignored", {}
    if root is MALFORMED:
        return "malformed", {}
    if not isinstance(root, dict) or not isinstance(root.get("stats", {}), dict):
        return "bad_shape", {}
    sections = {}
    in_range = len(file_name) <= 36 + len(".json")
    for section in SECTIONS:
        members = root.get("stats", {}).get(f"game:{section}")
        for key, value in members.items() if isinstance(members, dict) else ():
            if (number := _coerce_integer(value)) is not None:
                sections.setdefault(section, {})[key] = number
                in_range &= len(key) <= 96 and 0 <= number < 2**63
    return ("valid", sections) if in_range else ("out_of_range", {})


def _parse_name_caches(caches) -> dict[tuple[int, str], str | None]:
    names = {}
    for run_id, _, body in caches:
        entries = parse_strict_json(body)
        for entry in entries if isinstance(entries, list) else ():
            if (
                isinstance(entry, dict)
                and isinstance(entry.get("uuid"), str)
                and "name" in entry
            ):
                is_valid_name = (
                    isinstance(entry["name"], str) and len(entry["name"]) <= 32
                )
                names[run_id, entry["uuid"]] = entry["name"] if is_valid_name else None
    return names


@dataclass
class InMemoryStore:
    """A reference store backed by dictionaries."""

    players: dict = field(default_factory=dict)
    raw: dict = field(default_factory=dict)
    sections: dict = field(default_factory=dict)

    @classmethod
    def of(cls, tables: dict[str, list]) -> InMemoryStore:
        """Build a store from the input tables."""
        store = cls(
            *({row[0]: row for row in tables[t]} for t in ("players", "player_stats"))
        )
        for row in tables["counters"]:
            store.sections.setdefault(row[:2], []).append(row)
        return store

    def sync(
        self,
        files,
        caches,
        prune_missing=False,
        seen_on_change=False,
        guard_documents=True,
    ) -> InMemoryStore:
        """Apply the files that are newer than their player's `last_seen`, oldest first.

        With `seen_on_change` and `guard_documents`, they must also be newer than the player's
        stored document.
        """
        names = _parse_name_caches(caches)
        watermarks = {uuid: row[3] for uuid, row in self.players.items()}
        for uuid in (
            watermarks.keys() & self.raw.keys()
            if seen_on_change and guard_documents
            else ()
        ):
            watermarks[uuid] = max(
                filter(None, [watermarks[uuid], self.raw[uuid][2]]), default=None
            )
        for _, run_id, sync_ts, _, file_name, body in sorted(
            set(files), key=lambda f: (f[2], f[0])
        ):
            uuid, (status, sections) = file_name[:-5], parse_stat_file(file_name, body)
            if status != "valid" or (
                watermarks.get(uuid) and sync_ts <= watermarks[uuid]
            ):
                continue
            _, name, first_seen, last_seen = self.players.get(
                uuid, (uuid, None, sync_ts, sync_ts)
            )
            if not (
                seen_on_change
                and uuid in self.raw
                and json_equal(self.raw[uuid][1], body)
            ):
                last_seen = sync_ts
            cached_name = names.get((run_id, uuid))
            self.players[uuid] = (
                uuid,
                name if cached_name is None else cached_name,
                first_seen,
                last_seen,
            )
            self.raw[uuid] = (uuid, body, sync_ts)
            if prune_missing:
                self.sections = {
                    key: rows for key, rows in self.sections.items() if key[0] != uuid
                }
            for section, counters in sections.items():
                self.sections[uuid, section] = [
                    (uuid, section, *c, sync_ts) for c in counters.items()
                ]
        return self

    def assert_equals(self, store: Store) -> None:
        """Assert that the Spark store contains exactly the same rows as this one."""
        assert_same_rows(store.players.collect(), self.players.values())
        assert_same_rows(store.raw.collect(), self.raw.values())
        assert_same_rows(store.counters.collect(), sum(self.sections.values(), []))
