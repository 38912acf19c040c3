"""Player activity reports. `as_of` is the report timestamp, in UTC.

Elapsed days and hours are truncated toward zero. Thresholds compare timestamps rather than day
counts, so seven days and one second ago falls outside a seven-day window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.aggregates import sum_or_zero
from playtally.functions.time import elapsed, timestamp_literal, within_days

# Maximum days since last seen for Active, Recent and Inactive. All other players are Dormant.
ACTIVE_DAYS = 7
RECENT_DAYS = 30
INACTIVE_DAYS = 90


def _seen_within(days: int, as_of: datetime) -> Column:
    return within_days(F.col("last_seen"), days, as_of)


def _days_active() -> Column:
    return elapsed("DAY", F.col("first_seen"), F.col("last_seen")).alias("days_active")


def is_dormant(as_of: datetime, days: int = INACTIVE_DAYS) -> Column:
    """Return a predicate for players never seen or last seen more than `days` days ago."""
    return F.isnull("last_seen") | ~_seen_within(days, as_of)


def player_summary(players: DataFrame, as_of: datetime) -> DataFrame:
    """Return each player's tenure in days, days since last seen and activity status."""
    return players.select(
        "uuid",
        "name",
        "first_seen",
        "last_seen",
        _days_active(),
        elapsed("DAY", F.col("last_seen"), timestamp_literal(as_of)).alias(
            "days_since_active"
        ),
        F.when(_seen_within(ACTIVE_DAYS, as_of), "Active")
        .when(_seen_within(RECENT_DAYS, as_of), "Recent")
        .when(_seen_within(INACTIVE_DAYS, as_of), "Inactive")
        .otherwise("Dormant")
        .alias("activity_status"),
    )


def active_players(players: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize players whose status is Active."""
    return player_summary(players.filter(_seen_within(ACTIVE_DAYS, as_of)), as_of)


def lapsed_players(players: DataFrame, as_of: datetime, days: int = 60) -> DataFrame:
    """Summarize players not seen for more than `days` full days, most recently seen first."""
    lapsed = players.filter(
        F.col("last_seen") <= timestamp_literal(as_of - timedelta(days=days + 1))
    )
    return player_summary(lapsed, as_of).orderBy(F.desc("last_seen"), "uuid")


def most_active(players: DataFrame, as_of: datetime) -> DataFrame:
    """Return players seen in the last 30 days, most recently seen first."""
    hours = elapsed("HOUR", F.col("last_seen"), timestamp_literal(as_of)).alias(
        "hours_since_active"
    )
    return (
        players.filter(_seen_within(RECENT_DAYS, as_of))
        .select("uuid", "name", "last_seen", hours, _days_active())
        .orderBy(F.desc("last_seen"), "uuid")
    )


def new_players(players: DataFrame, as_of: datetime) -> DataFrame:
    """Return players first seen in the last 30 days with their activity status, newest first."""
    days = elapsed("DAY", F.col("first_seen"), timestamp_literal(as_of)).alias(
        "days_since_joined"
    )
    status = F.when(_seen_within(ACTIVE_DAYS, as_of), "Active").otherwise("Inactive")
    return (
        players.filter(within_days(F.col("first_seen"), RECENT_DAYS, as_of))
        .select("uuid", "name", "first_seen", days, "last_seen", status.alias("status"))
        .orderBy(F.desc("first_seen"), "uuid")
    )


def active_new_players(players: DataFrame, as_of: datetime) -> DataFrame:
    """Return new players who were also seen in the last seven days."""
    return new_players(players.filter(_seen_within(ACTIVE_DAYS, as_of)), as_of)


def cohort_retention(
    players: DataFrame, as_of: datetime, milestones: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Compute retention counts at each milestone and exact median tenure per monthly cohort.

    The median comes from a histogram of tenure in days, whose size is bounded by the date range.
    """
    month = F.date_sub(F.to_date("first_seen"), F.dayofmonth("first_seen") - 1)
    histogram = (
        players.dropna(subset=["first_seen", "last_seen"])
        .groupBy(month.alias("cohort_month"), _days_active())
        .agg(
            F.count("*").alias("n"),
            F.count_if(_seen_within(ACTIVE_DAYS, as_of)).alias("active"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    tenure, n = F.col("days_active"), F.col("n")
    # Players at or below this tenure minus those above it. The median is where this turns positive.
    count_diff = 2 * F.sum(n).over(cohort_window.orderBy(tenure)) - F.sum(n).over(
        cohort_window
    )
    lower = F.min(F.when(F.col("lead") >= 0, tenure))
    upper = F.min(F.when(F.col("lead") > 0, tenure))
    return (
        histogram.withColumn("lead", count_diff)
        .groupBy("cohort_month")
        .agg(
            F.sum(n).alias("players"),
            *(
                sum_or_zero(F.when(tenure >= days, n)).alias(f"stayed_{days}")
                for days in milestones
            ),
            F.sum("active").alias("still_active"),
            ((lower + upper) / 2).alias("median_stay"),
        )
    )
