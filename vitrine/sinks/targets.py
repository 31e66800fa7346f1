"""Date-partitioned parquet targets and the ways rows land in them.

A target is a parquet folder partitioned by a bucket column derived from one
date column: the date itself (day grain), or its month or year (``trunc``).
The original date stays a data column, and the bucket column is dropped when
the target is read back, so published columns equal the source's.

Writes:

* ``replace``        – the whole target (static overwrite);
* ``append``         – insert only;
* ``overwrite_buckets`` – replace exactly the buckets present in the batch
  (dynamic partition overwrite); other buckets keep their files;
* ``upsert``         – keyed merge: matching rows take all new values (possibly
  moving to another bucket), other batch rows are inserted, nothing else is
  deleted. Only the touched buckets are rewritten.

Before a bucketed write the rows are ``rebalance``d on the bucket, so adaptive
execution splits a large bucket (a whole year) over several tasks instead of
sending it to one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.dedupe import latest_per_key
from vitrine.sinks.key_index import kept_index, keys_present, locate
from vitrine.sinks.layout import BUCKET, Target, bucket_filter
from vitrine.sources.storage import path_exists
from vitrine.staging import staged


def _prepare(target: Target, df: DataFrame) -> DataFrame:
    out = target.with_bucket(df)
    if target.partitioned:
        out = out.hint("rebalance", BUCKET)
    return out


def _writer(target: Target, df: DataFrame, mode: str, dynamic: bool):
    w = target.documented(df).write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if target.partitioned:
        w = w.partitionBy(BUCKET)
    return w


def replace(target: Target, df: DataFrame) -> None:
    """Replace the whole target with ``df``."""
    with kept_index(df.sparkSession, target, df.schema):
        _writer(target, _prepare(target, df), "overwrite", dynamic=False).parquet(target.path)


def append(target: Target, df: DataFrame) -> None:
    """Insert ``df`` without touching existing rows."""
    with kept_index(df.sparkSession, target, df.schema, df):
        _writer(target, _prepare(target, df), "append", dynamic=False).parquet(target.path)


def overwrite_buckets(target: Target, df: DataFrame) -> None:
    """Replace exactly the buckets that ``df`` holds rows for."""
    if not target.partitioned:
        raise ValueError("partition overwrite needs a partitioned target")
    with kept_index(df.sparkSession, target, df.schema, df):
        _writer(target, _prepare(target, df), "overwrite", dynamic=True).parquet(target.path)


def _empty_bucket(spark: SparkSession, target: Target, schema: StructType, value) -> None:
    """Leave a bucket with no rows (a moved key emptied it)."""
    target.documented(spark.createDataFrame([], schema)).write.mode("overwrite").parquet(target.bucket_path(value))


class AmbiguousMergeError(ValueError):
    """Two batch rows match the same published row."""


def upsert(spark: SparkSession, target: Target, batch: DataFrame,
           check_duplicates: bool = True) -> dict:
    """Merge ``batch`` into ``target`` on ``target.key``.

    * A batch row whose key is published replaces that row with all its values,
      possibly in another bucket; the old bucket is rewritten without it.
    * Other batch rows are inserted; NULL keys never match; new duplicate keys
      are all inserted.
    * Two batch rows with the key of one published row are an error, raised
      before anything is written.

    Only touched buckets are rewritten. The new contents are written to
    the shared folder first, so the rewrite never reads the files it replaces
    and a lost executor starts from there, not from a half-written
    target. Returns counts for the run report.
    """
    if target.key is None:
        raise ValueError("upsert needs a key")
    key, schema = list(target.key_columns), batch.schema
    if not target.exists(spark):
        replace(target, batch)
        return {"buckets": None}

    with staged(spark, "merge") as stage:
        # The batch is read three times below (keys, duplicates, new rows); it is
        # often a de-duplicated view, so it is materialised once. A checkpoint also keeps the caller's
        # batch readable where it was compared with files that are replaced here.
        batch = batch.checkpoint(eager=True)
        current = target.read_bucketed(spark, schema) if target.partitioned \
            else target.read(spark, schema)
        key_present = keys_present(target)
        batch_keys = batch.select(*key).where(key_present).distinct()
        # Which batch keys are published, and in which buckets, as the index tells. It is small (at
        # most the batch's keys) and feeds both the duplicate check and the choice of buckets to rewrite.
        matched = stage.write(locate(spark, target, batch_keys) if target.partitioned
                              else current.select(*key).join(batch_keys, key, "left_semi"), "matched")

        if check_duplicates:
            dups = (batch.where(key_present).groupBy(*key).count()
                    .where(F.col("count") > 1).select(*key))
            clash = dups.join(matched.select(*key), key, "left_semi").count()
            if clash:
                raise AmbiguousMergeError(
                    f"{clash} keys appear in several batch rows and match published rows")

        if not target.partitioned:
            kept = current.join(batch_keys, key, "left_anti")
            replace(target, stage.write(kept.unionByName(batch), "merged"))
            return {"buckets": None}

        arrived = target.with_bucket(batch)
        touched = [r[BUCKET] for r in
                   arrived.select(BUCKET).union(matched.select(BUCKET)).distinct().collect()]
        kept = current.where(bucket_filter(touched)).join(batch_keys, key, "left_anti")
        merged = stage.write(kept.unionByName(arrived), "merged")
        with kept_index(spark, target, schema, buckets=touched):
            _write_buckets(spark, target, merged, touched)
        return {"buckets": len(touched)}


def _write_buckets(spark: SparkSession, target: Target, rows: DataFrame, touched: list) -> None:
    """Replace the ``touched`` buckets with ``rows``, which have their bucket column; others of them end up empty."""
    written = {r[BUCKET] for r in rows.select(BUCKET).distinct().collect()}
    _writer(target, rows.hint("rebalance", BUCKET), "overwrite", dynamic=True).parquet(target.path)
    for value in set(touched) - written:
        _empty_bucket(spark, target, rows.drop(BUCKET).schema, value)


def keep_newest(spark: SparkSession, target: Target, batch: DataFrame, order: Sequence[str]) -> None:
    """Merge ``batch`` so that each key holds its greatest row by ``order``, of the published and the new ones.

    The buckets that hold the batch's keys, before and after, are read once and replaced. The result
    doesn't depend on what was merged first, so a repeated batch changes nothing. Rows without a key
    match no published row.
    """
    key, schema = list(target.key_columns), batch.schema
    with staged(spark, "newest") as stage:
        newest = stage.write(target.with_bucket(latest_per_key(batch, key, order)), "batch")
        if not target.exists(spark):
            replace(target, newest.drop(BUCKET))
            return
        held = locate(spark, target, newest.select(*key)).select(BUCKET)
        touched = [r[BUCKET] for r in newest.select(BUCKET).union(held).distinct().collect()]
        rows = target.read_bucketed(spark, schema).where(bucket_filter(touched)).unionByName(newest)
        present = keys_present(target)
        merged = stage.write(latest_per_key(rows.where(present), key, order).unionByName(rows.where(~present)), "merged")
        with kept_index(spark, target, schema, buckets=touched):
            _write_buckets(spark, target, merged, touched)


def rewrite_buckets(spark: SparkSession, target: Target, rows: DataFrame, touched: list) -> None:
    """Replace the ``touched`` buckets with ``rows`` (which must lie inside them).

    Buckets among ``touched`` that ``rows`` leaves empty end up with no rows.
    Used for derived tables recomputed bucket by bucket from a state table.
    """
    with staged(spark, "rewrite") as stage:
        _write_buckets(spark, target, stage.write(target.with_bucket(rows).where(bucket_filter(touched)), "rows"), touched)


def write_checkpoint(spark: SparkSession, path: str, value, column: str = "checkpoint") -> None:
    """Replace a one-row checkpoint table with ``value`` (a date or a datetime)."""
    if isinstance(value, dt.datetime):
        lit = F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        lit = F.lit(value.isoformat()).cast("date")
    spark.range(1).select(lit.alias(column)).coalesce(1).write.mode("overwrite").parquet(path)


def read_checkpoint_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The one-row checkpoint table, or None before the first run."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def publish_documented(spark: SparkSession, target: Target, df: DataFrame,
                       table_name: str | None = None) -> DataFrame:
    """Replace the target, with its descriptions, and list it in the catalog under ``table_name``."""
    replace(target, df)
    if table_name:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.catalog.createTable(table_name, path=target.path, source="parquet",
                                  description=target.description)
        return spark.table(table_name)
    return target.read(spark)


def read_descriptions(spark: SparkSession, target: Target) -> list[tuple[str, str, str | None, str | None]]:
    """(column, type, table description, column description) as the published files tell them."""
    return [(f.name, f.dataType.simpleString(), f.metadata.get("table"), f.metadata.get("comment"))
            for f in target.read(spark).schema]
