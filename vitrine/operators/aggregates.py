"""Exact order statistics without holding a whole group in one task.

``median`` in Spark keeps every distinct value of a group in memory. Here values are counted
first, so ties cost nothing; a quantile sketch (``percentile_approx``, whose rank error is at most
``n / accuracy``) brackets the middle ranks of every group, values below the bracket are only
added up, and only the distinct values inside it are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, groups: Sequence[str], value: str,
                 accuracy: int = SKETCH_ACCURACY, name: str = "mediana") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    NULL values are ignored; groups with no value get no row. A NULL group is a group.
    """
    groups = list(groups)
    margin = 3.0 / accuracy
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"))
    bounds = bounds.select(*[F.col(g).alias(f"_{g}") for g in groups], "_n",
                           F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    same_group = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    counted = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_times")).join(bounds, same_group)
    # All values under the bracket become one entry.
    entry = F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))
    band = (counted.where(F.col("_v") <= F.col("_hi")).groupBy(*groups, "_n", entry.alias("_v"))
            .agg(F.sum("_times").alias("_times")))
    upto = Window.partitionBy(*groups).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.withColumn("_last", F.sum("_times").over(upto))
    at = lambda rank: F.min(F.when(F.col("_last") >= rank, F.col("_v")))
    return ranked.groupBy(*groups).agg(
        ((at(F.floor((F.col("_n") + 1) / 2)) + at(F.ceil((F.col("_n") + 1) / 2))) / 2).alias(name))
