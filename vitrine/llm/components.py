"""Connected components of links between keys, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage, label: str = "component") -> DataFrame:
    """(key, component) for every key of ``links(a, b)``; a component is named by its least key.

    Each round gives every key the least name among its neighbours and then the name that this
    name has itself, so distances halve. It ends when no name changes.
    """
    both = stage.write(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where("a <> b").distinct(), f"{label}-links")
    names = stage.write(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("near"))
                        .select("key", F.least("key", "near").alias(label)), f"{label}-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(names.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key"))
                .agg(F.min(label).alias("near")))
        closer = names.join(near, "key").select("key", F.col(label).alias("old"), F.least(label, "near").alias("name"))
        jump = names.select(F.col("key").alias("name"), F.col(label).alias("next"))
        moved = closer.join(jump, "name", "left").select("key", "old", F.least("name", "next").alias(label))
        written = stage.write(moved, f"{label}-{turn}")
        names, changed = written.drop("old"), not written.where(F.col("old") != F.col(label)).isEmpty()
        stage.drop(f"{label}-{turn - 1}")
        if not changed:
            stage.drop(f"{label}-links")
            return names
