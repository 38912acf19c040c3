"""Case- and accent-insensitive comparison of player names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI"


def collate_name(name: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation to a name. Whitespace is significant."""
    return F.collate(name, NAME_COLLATION)
