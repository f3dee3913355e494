"""Date expressions for the weekly grid. Weeks run from Sunday to Saturday and are identified by their end date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 7
SECONDS_PER_DAY = 86_400


def is_saturday(day: Column | str) -> Column:
    """Check whether a date is a Saturday, and therefore aligned with the weekly grid."""
    return F.dayofweek(day) == SATURDAY


def saturday_on_or_after(day: Column | str) -> Column:
    """Return the week-ending Saturday for a date."""
    return F.next_day(F.date_sub(day, 1), "SAT")


def saturday_on_or_before(day: Column | str) -> Column:
    """Return the latest Saturday on or before a date."""
    return F.next_day(F.date_sub(day, 7), "SAT")


def add_weeks(day: Column | str, weeks: Column | int) -> Column:
    """Add the given number of weeks to a date."""
    return F.date_add(day, weeks * 7)


def saturdays_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of Saturdays from `start` to `end`, inclusive. `start` must be a Saturday."""
    return F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole weeks from `start` to `end`."""
    return (F.datediff(end, start) / 7).cast("int")


def midnight_utc(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC, regardless of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)
