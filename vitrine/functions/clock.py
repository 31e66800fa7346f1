"""Clock values and time-of-day handling.

Source timestamps are local wall time without a zone, so every clock a load
receives is a naive local ``datetime`` in the publisher's zone and literals are
built as ``timestamp_ntz`` (never through the session time zone).
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHER_ZONE = "America/Sao_Paulo"
# The longest span Spark's intervals hold; it reaches from year 1 past the last timestamp.
MAX_INTERVAL_DAYS = 106_751_990


def local_now(zone: str = PUBLISHER_ZONE) -> dt.datetime:
    """The current wall-clock time in ``zone``, without zone information."""
    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(value.isoformat()).cast("date")


def time_of_day_seconds(col: str | Column) -> Column:
    """Seconds since midnight of an ``H:mm:ss`` text; NULL for any other text and for times that no day has."""
    def seconds(parts: Column) -> Column:
        hour, minute = (F.get(parts, F.lit(place)).try_cast("int") for place in (0, 1))
        second = F.get(parts, F.lit(2)).try_cast("double")
        possible = (F.size(parts) == 3) & hour.between(0, 23) & minute.between(0, 59) & (second >= 0) & (second < 60)
        return F.when(possible, hour * 3600 + minute * 60 + second)

    # Inside the transform the parts have a name, so the text is split once and not at each mention.
    parts = F.split(F.trim(F.col(col) if isinstance(col, str) else col), ":")
    return F.get(F.transform(F.array(parts), seconds), F.lit(0))


def shifted(start: Column, days: Column, seconds: Column) -> Column:
    """``start`` plus whole days and seconds; NULL only where no timestamp can hold the result."""
    carry = F.floor(seconds / 86400)
    whole = days + carry
    return F.try_add(start, F.make_dt_interval(
        F.when(whole.between(-MAX_INTERVAL_DAYS, MAX_INTERVAL_DAYS), whole).cast("int"),
        F.lit(0), F.lit(0), seconds - carry * 86400))


def instant(date_col: str, time_col: str) -> Column:
    """Combine a date and an ``H:mm:ss`` text into a ``timestamp_ntz``.

    A time of day needs no carry into days, so its text, which is costly to read, stands here once.
    """
    time = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), time_of_day_seconds(time_col))
    return F.try_add(F.col(date_col).cast("timestamp_ntz"), time)


def epoch_micros(col: str | Column) -> Column:
    """Microseconds of a ``timestamp_ntz`` since 1970-01-01 00:00, zone free."""
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))


def epoch_seconds(col: str | Column) -> Column:
    """Seconds of a ``timestamp_ntz`` since 1970-01-01 00:00, zone free."""
    return epoch_micros(col) / 1e6


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (zone free)."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / 3600.0
