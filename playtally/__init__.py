"""Sync, store and analyse game players' statistics on Apache Spark."""

from playtally.model import NAMESPACE, SECTIONS, Store, TableNames

__all__ = ["NAMESPACE", "SECTIONS", "Store", "TableNames"]
