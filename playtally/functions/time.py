"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current time in the store's format: naive UTC, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def timestamp_literal(ts: datetime) -> Column:
    """Build a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def elapsed(unit: str, start: Column, end: Column) -> Column:
    """Return the days, hours or seconds from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, F.expr(f"INTERVAL 1 {unit}"))


def within_days(ts: Column, days: int, as_of: datetime) -> Column:
    """Check that `ts` is at most `days` before `as_of`. Supports predicate pushdown."""
    return ts >= timestamp_literal(as_of - timedelta(days=days))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def week_start(ts: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))
