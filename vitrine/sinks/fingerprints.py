"""Fingerprints of published versions, to find what changed without comparing every row.

A fingerprint has one line for each part of a table: a bucket, divided by a hash of the key. It holds the
number of rows and two sums of row hashes, so the order of rows doesn't matter. Two versions are compared
from the top down: buckets whose lines agree are not read, and of the others only the rows in parts
that differ are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.sinks.layout import BUCKET, Target, bucket_filter

SLICES = 256
PART = "faixa"
FINGERPRINT_COLUMNS = f"{BUCKET} date, {PART} int, linhas long, soma decimal(38,0), outra_soma decimal(38,0)"


def fingerprint_path(target: Target) -> str:
    return f"{target.path}-digitais"


def _with_part(target: Target, df: DataFrame) -> DataFrame:
    return df.withColumn(PART, F.pmod(F.xxhash64(*target.key_columns), F.lit(SLICES)).cast("int"))


def fingerprint(target: Target, rows: DataFrame) -> DataFrame:
    """The fingerprint of ``rows``, which have their bucket column."""
    names = [name for name in rows.columns if name != BUCKET]
    # Hashes pass over nulls, so each column's null mark is hashed as well.
    values = [value for name in names for value in (F.col(name), F.col(name).isNull())]
    hashed = _with_part(target, rows).select(
        BUCKET, PART, F.xxhash64(*values).cast("decimal(38,0)").alias("one"), F.xxhash64(F.lit(1), *values).cast("decimal(38,0)").alias("other"))
    return hashed.groupBy(BUCKET, PART).agg(
        F.count("*").alias("linhas"), F.sum("one").cast("decimal(38,0)").alias("soma"), F.sum("other").cast("decimal(38,0)").alias("outra_soma"))


def store_fingerprint(spark: SparkSession, target: Target, schema: StructType) -> None:
    """Write the fingerprint of the target as it stands beside it."""
    fingerprint(target, target.read_bucketed(spark, schema)).coalesce(1).write.mode("overwrite").parquet(fingerprint_path(target))


def differing_parts(spark: SparkSession, old: Target, new: Target) -> DataFrame:
    """(bucket, part) of all parts that are not the same in both versions, by their stored fingerprints."""
    lines = [spark.read.schema(FINGERPRINT_COLUMNS).parquet(fingerprint_path(target)) for target in (old, new)]
    return lines[0].exceptAll(lines[1]).unionByName(lines[1].exceptAll(lines[0])).select(BUCKET, PART).distinct()


def changes_between(spark: SparkSession, old: Target, new: Target, schema: StructType) -> DataFrame:
    """Keys that only one version has, or whose rows differ: the key, ``mudanca`` and ``colunas``.

    ``colunas`` names the columns that differ, in the order of ``schema``; it is null for a row that came
    or went. Null equals null. Keys are unique in each version. Both versions need a stored fingerprint.
    """
    key = list(new.key_columns)
    parts = differing_parts(spark, old, new).checkpoint(eager=True)
    buckets = [row[0] for row in parts.select(BUCKET).distinct().collect()]

    def side(target: Target, name: str) -> DataFrame:
        rows = _with_part(target, target.read_bucketed(spark, schema).where(bucket_filter(buckets)))
        marked = rows.join(parts.select(F.col(BUCKET).alias("_bucket"), F.col(PART).alias("_part")),
                           F.col(BUCKET).eqNullSafe(F.col("_bucket")) & (F.col(PART) == F.col("_part")), "left_semi")
        return marked.select(*key, F.struct(*schema.names).alias(name))

    both = side(old, "velha").join(side(new, "nova"), key, "full")
    changed = F.filter(F.array(*(F.when(~F.col("velha")[name].eqNullSafe(F.col("nova")[name]), F.lit(name)) for name in schema.names)), F.isnotnull)
    kind = F.when(F.col("velha").isNull(), "incluido").when(F.col("nova").isNull(), "removido").otherwise("alterado")
    return (both.withColumn("mudanca", kind).withColumn("colunas", F.when(F.col("mudanca") == "alterado", changed))
            .where("colunas IS NULL OR size(colunas) > 0").select(*key, "mudanca", "colunas"))
