"""Date and time expressions. Calendar fields use the session time zone, which the readers set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Labels for day-of-week numbers 1 to 7.
WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def hours(count: int | Column) -> Column:
    """Return an interval of `count` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def instant(micros: int | None) -> Column:
    """Return a timestamp literal from microseconds since the Unix epoch.

    Timestamps pass through Python as epoch microseconds so that the system time zone cannot shift them.
    """
    return F.timestamp_micros(F.lit(micros).cast("long"))


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour. This runs once per trip, and arithmetic is cheaper than `date_trunc`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00)."""
    return F.date_trunc("week", timestamp)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from `start` to `end`, after flooring both to whole seconds."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / 60.0


def weekday_label(dow: Column | str) -> Column:
    """Map day-of-week numbers 1 to 7 to the labels Sun to Sat."""
    return F.try_element_at(F.lit(list(WEEKDAY_LABELS)), dow)
