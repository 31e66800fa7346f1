"""Starting a file stream and draining what has arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_arrivals(spark: SparkSession, folder: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """A stream over parquet files landing in ``folder`` (oldest first).

    A micro-batch takes all files that have arrived. Each one is merged into its target, so with
    ``files_per_batch`` a backlog of many files rewrites the same parts of the target many times.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def drain(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None],
          checkpoint: str) -> None:
    """Process every file that has arrived, then stop (resumable via ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
