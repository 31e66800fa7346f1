"""Which rows are due: closed days, marks, windows and blackout dates.

Every filter compares the bare column with a typed literal, so Catalyst pushes
it into the parquet scan, and rows whose date is NULL drop out by ordinary
three-valued logic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.clock import date_lit, time_of_day_seconds


def filter_closed_days(df: DataFrame, col: str, today: dt.date) -> DataFrame:
    """Rows of days that have ended: ``col < today``."""
    return df.where(F.col(col) < date_lit(today))


def filter_after(df: DataFrame, col: str, mark: dt.date | None) -> DataFrame:
    """Exclusive lower bound ``col > mark``; no mark means no bound."""
    return df if mark is None else df.where(F.col(col) > date_lit(mark))


def filter_since(df: DataFrame, col: str, mark: dt.date | None) -> DataFrame:
    """Inclusive lower bound ``col >= mark``; the boundary day is read again."""
    return df if mark is None else df.where(F.col(col) >= date_lit(mark))


def filter_until(df: DataFrame, col: str, end: dt.date) -> DataFrame:
    """Inclusive upper bound ``col <= end``."""
    return df.where(F.col(col) <= date_lit(end))


def filter_blackout(df: DataFrame, col: str,
                    ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Remove days inside any ``(first, last)`` range, both ends included."""
    for first, last in ranges:
        df = df.where(~F.col(col).between(date_lit(first), date_lit(last)))
    return df


def filter_date_and_hour(df: DataFrame, date_col: str, time_col: str,
                         mark: dt.datetime | None, continuous: bool = False) -> DataFrame:
    """Rows at or after a datetime mark.

    By default the date and the time of day are two independent tests, as the
    original satellite loads do: ``date >= mark.date`` and
    ``time >= mark.hour:00:00`` on every date. ``continuous=True`` compares
    date and time together instead. Rows whose time can't be read are left out.
    """
    if mark is None:
        return df
    in_time = time_of_day_seconds(time_col) >= mark.hour * 3600
    if continuous:
        later_day = F.col(date_col) > date_lit(mark.date())
        same_day = (F.col(date_col) == date_lit(mark.date())) & in_time
        return df.where(later_day | same_day)
    return df.where((F.col(date_col) >= date_lit(mark.date())) & in_time)


def seen_by(df: DataFrame, arrival_col: str, clock: dt.datetime, strict: bool = False) -> DataFrame:
    """The rows that had arrived by ``clock`` (``<``, when ``strict``)."""
    from vitrine.functions.clock import ntz
    c = F.col(arrival_col)
    return df.where(c < ntz(clock) if strict else c <= ntz(clock))
