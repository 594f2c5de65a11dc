"""Calendar arithmetic on wall-clock timestamps.

All times are ``timestamp_ntz``. Spark's ``date_trunc`` and ``timestamp_diff`` convert such values
through the session time zone, which shifts times that fall in a daylight-saving gap. These helpers
use dates and intervals instead, so their results are the same in every time zone.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def wall_clock(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the date of the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp's month as ``yyyy-MM``."""
    return F.date_format(month_start(timestamp), "yyyy-MM")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return _to_column(day).cast("timestamp_ntz")


def full_periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Count the complete periods from ``start`` to ``end``. Assumes ``end >= start``."""
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(period))


def time_slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket. Indices increase with time."""
    return full_periods_between(wall_clock(datetime.min), timestamp, width)


def first_full_week(timestamp: Column | str) -> Column:
    """Return the date of the first Monday 00:00 at or after a timestamp."""
    return F.next_day(
        day_of(_to_column(timestamp) - F.lit(timedelta(microseconds=1))), "Mon"
    )


def weeks_between(start_monday: Column | str, end_monday: Column | str) -> Column:
    """Return the signed number of weeks from one Monday to another."""
    return (F.datediff(end_monday, start_monday) / 7).cast("int")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of month boundaries from ``start`` to ``end``, ignoring days."""
    start_day, end_day = day_of(start), day_of(end)
    return (
        (F.year(end_day) - F.year(start_day)) * 12
        + F.month(end_day)
        - F.month(start_day)
    )


@dataclass(frozen=True)
class TimeWindow:
    """A lookback window of ``days`` days ending at ``end``. Both bounds are inclusive."""

    end: datetime
    days: int = 30

    @property
    def start(self) -> datetime:
        return self.end - timedelta(days=self.days)

    def contains(self, timestamp: Column | str) -> Column:
        """Return whether a timestamp is within the window, or null for a null timestamp."""
        return _to_column(timestamp).between(
            wall_clock(self.start), wall_clock(self.end)
        )

    def earlier(self, days: int) -> "TimeWindow":
        """Return a window of the same length shifted back by ``days`` days."""
        return TimeWindow(self.end - timedelta(days=days), self.days)
