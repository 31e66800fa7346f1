"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import new_run_folder


class Stage:
    """Tables that one run writes so that later steps read them instead of repeating work.

    They survive lost executors, cut the lineage and fix generated row ids. ``drop`` deletes
    a table of this run once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(name)

    def keep(self, *names: str) -> None:
        """Drop all tables of this run but these."""
        self.drop(*(self._written - set(names)))


@contextmanager
def staged(spark: SparkSession, label: str) -> Iterator[Stage]:
    """A stage for the tables of one step; they are dropped when it ends.

    Unlike checkpoints these are compressed and read by column, and they don't pile up over many micro-batches.
    """
    stage = Stage(spark, label)
    try:
        yield stage
    finally:
        stage.keep()
