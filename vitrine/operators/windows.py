"""Time-ordered window work on entities that may be very large.

A window partitioned by a station or a vehicle alone would send all of a
busy entity's history to one task. These helpers split each entity's rows
into fixed time blocks and copy into every block the rows of the previous
block that its windows look back to (a halo). Windows then run per
``(entity, block)``, each row is reported from its own block only, and the
result equals the unsplit window. With a look-back much shorter than the
block, the copies add little (``1 + lookback / block`` rows per row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros

US = 1_000_000
BLOCK_COL = "_blk"
OWN_COL = "_own"
EPOCH_COL = "_us"


def with_halo_blocks(df: DataFrame, ts_col: str, lookback_seconds: float,
                     block_seconds: float = 8 * 86400) -> DataFrame:
    """Add ``_us`` (epoch microseconds), ``_blk`` and ``_own``; copy halo rows forward.

    A row at time ``e`` is needed by windows ending in ``[e, e + lookback]``,
    so it is emitted into every block that interval touches; ``_own`` marks the
    copy in the row's own block.
    """
    block_us = int(block_seconds * US)
    look_us = int(lookback_seconds * US)
    with_e = df.withColumn(EPOCH_COL, epoch_micros(ts_col))
    first = F.floor(F.col(EPOCH_COL) / block_us)
    last = F.floor((F.col(EPOCH_COL) + look_us) / block_us)
    return (with_e
            .withColumn(BLOCK_COL, F.explode(F.sequence(first, last)))
            .withColumn(OWN_COL, F.col(BLOCK_COL) == first))


def block_window(entity: Sequence[str]) -> Window:
    """Window over one entity's block, ordered by time."""
    return Window.partitionBy(*entity, BLOCK_COL).orderBy(EPOCH_COL)


def rolling_sums(df: DataFrame, entity: Sequence[str], ts_col: str, value_col: str,
                 spans: dict[str, float], block_seconds: float = 8 * 86400) -> DataFrame:
    """Add, per span name, the sum of ``value_col`` over ``(t - span, t]`` of the entity.

    NULL values contribute nothing; a window holding only NULLs gives NULL.
    """
    blocks = with_halo_blocks(df, ts_col, max(spans.values()), block_seconds)
    w = block_window(entity)
    out = blocks
    for name, seconds in spans.items():
        frame = w.rangeBetween(-(int(seconds * US) - 1), 0)
        out = out.withColumn(name, F.sum(value_col).over(frame))
    return out.where(F.col(OWN_COL)).drop(EPOCH_COL, BLOCK_COL, OWN_COL)


def previous_in_entity(df: DataFrame, entity: Sequence[str], ts_col: str,
                       carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Attach the values of the entity's previous row (by ``ts_col``), across any gap.

    Rows are split by (entity, day). Inside a day ``lag`` finds the previous
    row; the first row of a day takes the last row of the entity's latest
    earlier day, found from one summary row per entity and day (small).
    ``ts_col`` must be unique per entity. The input feeds two branches, so it
    is materialised once first.
    """
    from vitrine.operators.dedupe import materialize
    day = "_day"
    d = materialize(df.withColumn(day, F.to_date(ts_col)))
    w = Window.partitionBy(*entity, day).orderBy(ts_col)
    packed = F.struct(*[F.col(c) for c in [ts_col, *carry]])
    d = d.withColumn("_prev", F.lag(packed).over(w))
    last = d.groupBy(*entity, day).agg(F.max(packed).alias("_last"))
    wd = Window.partitionBy(*entity).orderBy(day)
    last = last.withColumn("_prev_day_last", F.lag("_last").over(wd)).drop("_last")
    d = d.join(last, [*entity, day], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    d = d.select("*", *[prev.getField(c).alias(prefix + c) for c in [ts_col, *carry]])
    return d.drop(day, "_prev", "_prev_day_last")
