"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``key, group`` for every key: ``group`` is the least key that links ``a, b`` lead to.

    Every turn takes over the least group among a key's neighbours and then that group's own group, so
    the number of turns grows with the logarithm of the longest chain in most cases.
    """
    both = (links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .distinct().checkpoint(eager=True))
    groups = keys.select("key", F.col("key").alias("group")).distinct().checkpoint(eager=True)
    while True:
        offered = (both.join(groups, both.b == groups.key).groupBy("a").agg(F.min("group").alias("offer"))
                   .withColumnRenamed("a", "key"))
        nearer = groups.join(offered, "key", "left").select("key", F.col("group").alias("was"), F.least("group", "offer").alias("via"))
        onward = groups.select(F.col("key").alias("via"), F.col("group").alias("next"))
        turned = (nearer.join(onward, "via").select("key", "was", F.least("via", "next").alias("group"))
                  .checkpoint(eager=True))
        groups = turned.drop("was")
        if turned.where("`group` <> was").isEmpty():
            return groups
