"""Versions and repeats: latest row per key, distinct rows, key conflicts.

"Latest per key" is an aggregation, not a window: ``max`` over a struct whose
leading fields are the ordering columns. The aggregate is combined map-side,
so a key that holds a third of all rows is reduced inside each input task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that is greatest by ``order``, then by all columns.

    NULL ordering values rank lowest. Ties on ``order`` are broken by the
    remaining columns, which makes the result deterministic; equal rows are
    therefore taken once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*rest).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) collapse to one."""
    return df.distinct()


def key_conflicts(df: DataFrame, key: str, table: str) -> DataFrame:
    """Keys held by two or more distinct rows: ``tabela, chave, linhas``."""
    return (df.distinct()
            .where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("linhas"))
            .where(F.col("linhas") > 1)
            .select(F.lit(table).alias("tabela"), F.col(key).alias("chave"), "linhas"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one expensive intermediate (a de-duplicated table) feeds several
    branches of a plan: Spark would otherwise recompute it per branch. The
    checkpoint is reliable storage, so a lost executor does not lose it.
    """
    return df.checkpoint(eager=True)


def dedupe_by_composite_key(df: DataFrame, cols: Sequence[str], order: Sequence[str | Column],
                            key_name: str = "primary_key", sep: str = "_") -> DataFrame:
    """Build a key by joining ``cols`` with ``sep`` and keep the newest row per key.

    This is how readings of a station and instant become one row: repeats and
    superseded transmissions collapse into the row that is greatest by
    ``order``. Rows are grouped by the columns themselves, so a NULL part or a part that holds
    ``sep`` never merges different keys.
    """
    keyed = df.withColumn(key_name, F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]))
    return latest_per_key(keyed, cols, order)
