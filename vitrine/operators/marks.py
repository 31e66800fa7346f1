"""High-water marks and checkpoints.

A mark is an ungrouped ``MAX`` with a ceiling, ``IF(max > cap, cap, max)``;
an empty input gives no mark. ``least`` is not used because it skips NULL
and would turn "no rows" into the cap.

On a partitioned target the mark is found in two small jobs: the greatest
partition value first (it only lists partition directories and footers), then
the greatest date inside that one partition, so the scan stays pruned to a
single bucket however large the table grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.clock import date_lit, ntz


def capped_max(df: DataFrame, col: str, cap, floor=None):
    """``min(max(col), cap)`` over rows with ``col >= floor``; None if empty."""
    c = F.col(col)
    if floor is not None:
        df = df.where(c >= _lit(floor))
    m = F.max(c)
    row = df.agg(F.when(m > _lit(cap), _lit(cap)).otherwise(m).alias("mark")).first()
    return None if row is None else row["mark"]


def _lit(value):
    if isinstance(value, dt.datetime):
        return ntz(value)
    if isinstance(value, dt.date):
        return date_lit(value)
    return F.lit(value)


def bucketed_capped_max(df: DataFrame, col: str, bucket_col: str, cap, floor=None,
                        floor_bucket=None):
    """``capped_max`` on a table partitioned by ``bucket_col`` (a date bucket of ``col``)."""
    scoped = df
    if floor_bucket is not None:
        scoped = scoped.where(F.col(bucket_col) >= _lit(floor_bucket))
    top = scoped.agg(F.max(bucket_col).alias("b")).first()
    if top is None or top["b"] is None:
        return None
    inside = df.where(F.col(bucket_col) == _lit(top["b"]))
    mark = capped_max(inside, col, cap, floor)
    if mark is None and floor is not None:
        # Every row of the top bucket lies below the floor: fall back to a full scan.
        return capped_max(df, col, cap, floor)
    return mark


def read_checkpoint(df: DataFrame, col: str, cap):
    """A stored checkpoint value, at most ``cap``; None when the table is empty."""
    return capped_max(df, col, cap)


def mark_capped_today(target: DataFrame, col: str, today: dt.date):
    """Latest published date, at most today."""
    return capped_max(target, col, today)


def mark_capped_end(target: DataFrame, col: str, end: dt.date):
    """Latest published date, at most the window end."""
    return capped_max(target, col, end)


def mark_with_floor(target: DataFrame, col: str, end: dt.date, floor: dt.date):
    """Latest published date on or after ``floor``, at most the window end."""
    return capped_max(target, col, end, floor)


def checkpoint_date(checkpoint: DataFrame, today: dt.date, col: str = "checkpoint"):
    """Stored checkpoint as a date, at most today."""
    value = read_checkpoint(checkpoint, col, today)
    return value.date() if isinstance(value, dt.datetime) else value


def checkpoint_datetime(checkpoint: DataFrame, now: dt.datetime, col: str = "checkpoint"):
    """Stored checkpoint as a local datetime, at most now."""
    return read_checkpoint(checkpoint, col, now)
