"""Which bucket of a published table holds a key.

Beside every keyed, date-partitioned target lies a narrow table of its keys, partitioned by the
same buckets and sorted by key. An upsert looks up the keys of its batch there and then reads
only the buckets of the target that hold them, instead of the keys of the whole target.

The index follows the target: before a write its buckets are noted as open, afterwards their keys
are read from the target again. If a run stops in between, the next lookup finds the open buckets and
does the same, so index and target never disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sinks.layout import BUCKET, Target, bucket_filter
from vitrine.sources.storage import path_exists

OPEN_COLUMNS = f"{BUCKET} date, whole boolean"


def index_of(target: Target) -> Target:
    return Target(f"{target.path}-chaves", BUCKET, target.grain)


def _open_path(target: Target) -> str:
    return f"{target.path}-chaves-abertas"


def keys_present(target: Target) -> Column:
    """Whether a row has a key; rows without one match nothing."""
    present = F.lit(True)
    for name in target.key_columns:
        present = present & F.col(name).isNotNull()
    return present


def _note_open(spark: SparkSession, target: Target, buckets: list | None) -> None:
    noted = [None] if buckets is None else buckets
    rows = spark.range(1).select(F.explode(F.array(*[F.lit(bucket).cast("date") for bucket in noted])).alias(BUCKET),
                                 F.lit(buckets is None).alias("whole")) if noted else spark.range(0).selectExpr(f"CAST(NULL AS date) {BUCKET}", "true AS whole")
    rows.coalesce(1).write.mode("overwrite").parquet(_open_path(target))


def _copy_keys(spark: SparkSession, target: Target, schema: StructType, buckets: list | None) -> None:
    """Take the keys of ``buckets`` (None: of all) from the target as it stands."""
    index, wanted = index_of(target), F.lit(True) if buckets is None else bucket_filter(buckets)
    keys = target.read_bucketed(spark, schema).where(wanted).where(keys_present(target)).select(*target.key_columns, BUCKET)
    if buckets is not None:
        held = {row[0] for row in keys.select(BUCKET).distinct().collect()}
        for bucket in set(buckets) - held:
            keys.drop(BUCKET).limit(0).write.mode("overwrite").parquet(index.bucket_path(bucket))
    (keys.distinct().hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *target.key_columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if buckets is None else "dynamic").partitionBy(BUCKET).parquet(index.path))


def _exists(spark: SparkSession, target: Target) -> bool:
    return target.partitioned and target.key is not None and path_exists(spark, f"{index_of(target).path}/_SUCCESS")


@contextmanager
def kept_index(spark: SparkSession, target: Target, schema: StructType, batch: DataFrame | None = None, buckets: list | None = None) -> Iterator[None]:
    """Keep the index level with a write that changes ``buckets``, or those of ``batch``, or all of the target.

    A target whose keys nobody has looked up yet has no index, and none is made.
    """
    if not _exists(spark, target):
        yield
        return
    if batch is not None:
        buckets = [row[0] for row in target.with_bucket(batch).select(BUCKET).distinct().collect()]
    if buckets is not None:
        published_keys(spark, target, schema)  # buckets that an earlier run left open are closed first
    _note_open(spark, target, buckets)
    yield
    _copy_keys(spark, target, schema, buckets)
    _note_open(spark, target, [])


def published_keys(spark: SparkSession, target: Target, schema: StructType) -> DataFrame:
    """The index: every published key with the bucket that holds it."""
    index = index_of(target)
    if not _exists(spark, target):
        _copy_keys(spark, target, schema, None)
    elif path_exists(spark, _open_path(target)):
        left = spark.read.schema(OPEN_COLUMNS).parquet(_open_path(target)).collect()
        if left:
            _copy_keys(spark, target, schema, None if any(row.whole for row in left) else [row[0] for row in left])
            _note_open(spark, target, [])
    key_fields = StructType([field for field in schema.fields if field.name in target.key_columns])
    return index.read_bucketed(spark, key_fields)


def locate(spark: SparkSession, target: Target, keys: DataFrame) -> DataFrame:
    """The ``keys`` that are published, with their buckets.

    Only the part of the index between the least and the greatest key is read, which is little
    where keys grow with time.
    """
    first, index = target.key_columns[0], published_keys(spark, target, keys.schema)
    if keys.schema[first].dataType.typeName() in ("string", "long", "integer"):
        ends = keys.agg(F.min(first).alias("low"), F.max(first).alias("high")).first()
        index = index.where((F.col(first) >= F.lit(ends.low)) & (F.col(first) <= F.lit(ends.high)))
    return (index.join(keys.select(*target.key_columns).distinct(), list(target.key_columns), "left_semi"))


def published_rows(spark: SparkSession, target: Target, keys: DataFrame, schema: StructType) -> DataFrame:
    """The published rows of ``keys``, with their bucket, from the buckets that hold any of them."""
    buckets = [row[0] for row in locate(spark, target, keys).select(BUCKET).distinct().collect()]
    return (target.read_bucketed(spark, schema).where(bucket_filter(buckets))
            .join(keys.select(*target.key_columns).distinct(), list(target.key_columns), "left_semi"))
