"""End-to-end incremental loads.

Each load decides which rows are due, then lands them with one write mode.
A first run (no target yet) or ``full_refresh`` skips the incremental filter
and replaces the target. Marks and checkpoints are read once per run and
pasted into the plan as typed literals, so they reach the parquet scan as
pushed filters; on month or year buckets the same bound is also applied to the
bucket column of the target so that partition pruning happens there too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import filters, marks
from vitrine.operators.columns import drop_columns
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import BUCKET, Target


def _mark(spark: SparkSession, target: Target, schema, cap, floor=None):
    """Latest published date (capped), or None for an empty target."""
    df = target.read_bucketed(spark, schema)
    return marks.bucketed_capped_max(df, target.date_col, BUCKET, cap, floor,
                                     floor_bucket=target.bucket_value(floor))


def _first_run(spark: SparkSession, target: Target, full_refresh: bool) -> bool:
    return full_refresh or not target.exists(spark)


def _changed_since(spark: SparkSession, target: Target, batch: DataFrame, since) -> DataFrame:
    """Batch rows that are new or differ from the published rows dated ``since`` or later.

    Only the buckets from ``since`` on are read, so a rerun with nothing new
    rewrites nothing.
    """
    if since is None:
        return batch
    lower = since.date() if isinstance(since, dt.datetime) else since
    published = (target.read_bucketed(spark, batch.schema)
                 .where(F.col(BUCKET) >= F.lit(target.bucket_value(lower)))
                 .where(F.col(target.date_col) >= F.lit(lower)).drop(BUCKET))
    return batch.exceptAll(published)


def as_published(spark: SparkSession, target: Target, batch: DataFrame) -> DataFrame:
    """``batch`` with the columns the target publishes, and no others.

    A column that the source gained stays out until someone publishes it; one that it lost, or
    whose type changed, stops the load.
    """
    from vitrine.analytics.quality import require_published_columns
    try:
        published = spark.read.parquet(target.path).drop(BUCKET).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return batch  # the target has no rows and no files yet
    require_published_columns(batch.schema, published, target.path)
    return batch.select(*published.names)


def load_closed_day_append(spark: SparkSession, source: DataFrame, target: Target,
                           today: dt.date, full_refresh: bool = False) -> DataFrame:
    """Append rows of closed days past the target's own mark.

    First run: ``d < today``. Later runs: ``mark < d < today`` with ``mark`` the
    latest published date capped at today (no mark: no lower bound). Late rows
    of published days are never loaded.
    """
    col = target.date_col
    batch = filters.filter_closed_days(source, col, today)
    if _first_run(spark, target, full_refresh):
        sinks.replace(target, batch)
        return batch
    batch = as_published(spark, target, batch)
    mark = _mark(spark, target, batch.schema, today)
    batch = filters.filter_after(batch, col, mark)
    sinks.append(target, batch)
    return batch


def load_closed_day_upsert(spark: SparkSession, source: DataFrame, target: Target,
                           today: dt.date, full_refresh: bool = False) -> DataFrame:
    """The rows of ``load_closed_day_append``, merged on the target's key."""
    col = target.date_col
    batch = filters.filter_closed_days(source, col, today)
    if _first_run(spark, target, full_refresh):
        sinks.replace(target, batch)
        return batch
    batch = as_published(spark, target, batch)
    mark = _mark(spark, target, batch.schema, today)
    batch = filters.filter_after(batch, col, mark)
    sinks.upsert(spark, target, batch)
    return batch


def load_full_upsert(spark: SparkSession, source: DataFrame, target: Target,
                     drop: Sequence[str] = (), full_refresh: bool = False) -> DataFrame:
    """Merge the whole source on the key each run; rows deleted upstream stay.

    Source rows identical to their published version are dropped before the
    merge (a multiset difference, so repeated new rows are all kept), so only
    the buckets with new or changed rows are rewritten instead of the whole
    table on every run.
    """
    batch = drop_columns(source, drop) if drop else source
    if _first_run(spark, target, full_refresh):
        sinks.replace(target, batch)
        return batch
    batch = as_published(spark, target, batch)
    changed = batch.exceptAll(target.read(spark, batch.schema))
    sinks.upsert(spark, target, changed)
    return changed


def load_date_checkpoint(spark: SparkSession, source: DataFrame, target: Target,
                         checkpoint_path: str, today: dt.date,
                         full_refresh: bool = False, store_checkpoint: bool = True) -> DataFrame:
    """Upsert rows dated on or after a stored checkpoint date, then store today.

    First run: everything. The checkpoint is the run's clock, not the newest
    row, and it is written only after the target write succeeded, so a run
    stopped in between is rerun with the same batch. ``store_checkpoint=False``
    leaves the checkpoint alone (a dry merge, or a run that must be resumed).
    """
    col = target.date_col
    if _first_run(spark, target, full_refresh):
        batch = source
        sinks.replace(target, batch)
    else:
        stored = sinks.read_checkpoint_table(spark, checkpoint_path)
        mark = None if stored is None else marks.read_checkpoint(stored, "checkpoint", today)
        batch = filters.filter_since(source, col, mark)
        batch = as_published(spark, target, batch)
        batch = _changed_since(spark, target, batch, mark)
        sinks.upsert(spark, target, batch)
    if store_checkpoint:
        sinks.write_checkpoint(spark, checkpoint_path, today)
    return batch


def load_hour_checkpoint(spark: SparkSession, source: DataFrame, target: Target,
                         checkpoint_path: str, time_col: str, now: dt.datetime,
                         continuous: bool = False, full_refresh: bool = False) -> DataFrame:
    """Upsert from a stored datetime checkpoint with the date-and-hour filter.

    Later runs take rows with ``date >= checkpoint's date`` and
    ``time >= checkpoint's hour:00:00`` as two separate tests on every date
    (``continuous=True`` compares them together). The checkpoint becomes
    ``now`` after the write.
    """
    col = target.date_col
    if _first_run(spark, target, full_refresh):
        batch = source
        sinks.replace(target, batch)
    else:
        stored = sinks.read_checkpoint_table(spark, checkpoint_path)
        mark = None if stored is None else marks.read_checkpoint(stored, "checkpoint", now)
        batch = filters.filter_date_and_hour(source, col, time_col, mark, continuous)
        batch = as_published(spark, target, batch)
        batch = _changed_since(spark, target, batch, mark)
        sinks.upsert(spark, target, batch)
    sinks.write_checkpoint(spark, checkpoint_path, now)
    return batch


def load_window_exclusive(spark: SparkSession, source: DataFrame, target: Target,
                          end: dt.date, start: dt.date | None = None,
                          blackout: Iterable[tuple[dt.date, dt.date]] = (),
                          floor: dt.date | None = None, full_refresh: bool = False) -> DataFrame:
    """Overwrite the days in ``(mark, end]`` (first run: ``d <= end``).

    ``start`` (a backfill) replaces the mark; ``floor`` limits the mark search
    to recent days. Blackout days are never loaded. Only the days present in
    the batch are replaced; a day absent from it keeps its rows.
    """
    col = target.date_col
    batch = filters.filter_blackout(filters.filter_until(source, col, end), col, blackout)
    if _first_run(spark, target, full_refresh):
        sinks.replace(target, batch)
        return batch
    batch = as_published(spark, target, batch)
    lower = start if start is not None else _mark(spark, target, batch.schema, end, floor)
    batch = filters.filter_after(batch, col, lower)
    sinks.overwrite_buckets(target, batch)
    return batch


def load_window_inclusive(spark: SparkSession, source: DataFrame, target: Target,
                          end: dt.date, start: dt.date | None = None,
                          full_refresh: bool = False) -> DataFrame:
    """Overwrite the days in ``[mark, end]``: the last published day is restated."""
    col = target.date_col
    batch = filters.filter_until(source, col, end)
    if _first_run(spark, target, full_refresh):
        sinks.replace(target, batch)
        return batch
    batch = as_published(spark, target, batch)
    lower = start if start is not None else _mark(spark, target, batch.schema, end)
    batch = filters.filter_since(batch, col, lower)
    sinks.overwrite_buckets(target, batch)
    return batch


def load_closed_day_rebuild(spark: SparkSession, source: DataFrame, target: Target,
                            today: dt.date, drop: Sequence[str] = ()) -> DataFrame:
    """Rebuild the whole target from all closed days on every run."""
    batch = filters.filter_closed_days(source, target.date_col, today)
    if drop:
        batch = drop_columns(batch, drop)
    sinks.replace(target, batch)
    return batch


def publish_snapshot(spark: SparkSession, source: DataFrame, target: Target) -> DataFrame:
    """Replace the whole target with the source as it is."""
    sinks.replace(target, source)
    return source
