"""Periods of activity of vehicles, kept up to date from a stream of pings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros, ntz
from vitrine.operators.windows import US
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import BUCKET, Target
from vitrine.sources.storage import path_exists
from vitrine.streaming.runner import drain

GAP_MINUTES = 30


def joined_sessions(sessions: DataFrame, by: Sequence[str], gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions (``inicio, fim, sinais``) at most ``gap_minutes`` apart within each group of ``by``."""
    in_time = Window.partitionBy(*by).orderBy("inicio", "fim")
    reached = F.max("fim").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = epoch_micros("inicio") - epoch_micros("_reached") > gap_minutes * 60 * US
    numbered = (sessions.withColumn("_reached", reached)
                .withColumn("_session", F.count_if(apart).over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*by, "_session")
            .agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("sinais").alias("sinais"))
            .drop("_session"))


def sessions_of_pings(pings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of distinct ``(id_veiculo, timestamp_gps)``.

    Pings are joined within each hour first, so a window over a vehicle's whole time holds a few rows an hour.
    """
    single = pings.select("id_veiculo", F.date_trunc("hour", "timestamp_gps").alias("_hour"),
                          F.col("timestamp_gps").alias("inicio"), F.col("timestamp_gps").alias("fim"),
                          F.lit(1).cast("bigint").alias("sinais"))
    hourly = joined_sessions(single, ["id_veiculo", "_hour"], gap_minutes).drop("_hour")
    return joined_sessions(hourly, ["id_veiculo"], gap_minutes)


def _unseen(spark: SparkSession, seen: Target, pings: DataFrame) -> DataFrame:
    if not seen.exists(spark):
        return pings
    days = [r[0] for r in seen.with_bucket(pings).select(BUCKET).distinct().collect()]
    known = seen.read_bucketed(spark, pings.schema).where(sinks.bucket_filter(days)).drop(BUCKET)
    return pings.join(known, pings.columns, "left_anti")


def _corrections(spark: SparkSession, sessions: Target, new: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions to write (``vale``) and published ones that they replace, for pings not seen before."""
    arrived = sessions_of_pings(new, gap_minutes).checkpoint(eager=True)
    if not sessions.exists(spark):
        return arrived.withColumn("vale", F.lit(True))
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    ends = arrived.agg(F.min(F.col("inicio") - gap).alias("low"), F.max(F.col("fim") + gap).alias("high")).first()
    if ends.low is None:
        return arrived.withColumn("vale", F.lit(True))
    old = (sessions.read_bucketed(spark, arrived.schema)
           .where((F.col(BUCKET) <= F.lit(ends.high.date())) & (F.col("inicio") <= ntz(ends.high))
                  & (F.col("fim") >= ntz(ends.low))).drop(BUCKET))
    a, o = arrived.alias("a"), old.alias("o")
    near = ((F.col("a.id_veiculo") == F.col("o.id_veiculo")) & (F.col("o.inicio") <= F.col("a.fim") + gap)
            & (F.col("o.fim") >= F.col("a.inicio") - gap))
    replaced = o.join(a, near, "left_semi").checkpoint(eager=True)
    return (joined_sessions(arrived.unionByName(replaced), ["id_veiculo"], gap_minutes).withColumn("vale", F.lit(True))
            .unionByName(replaced.withColumn("vale", F.lit(False))))


def follow_sessions(spark: SparkSession, stream: DataFrame, seen: Target, sessions: Target, checkpoint: str,
                    gap_minutes: int = GAP_MINUTES) -> None:
    """Keep ``sessions`` (``id_veiculo, inicio, fim, sinais``) level with all pings that have arrived.

    A session ends where a vehicle is silent for more than ``gap_minutes``. A ping may arrive any time
    later and extend a session, open one or join two; the sessions it changes are replaced. Distinct
    pings are kept in ``seen`` by day, so a repeated ping counts once. Pings without vehicle or time are skipped.

    What a micro-batch changes is written down before either table is touched. If a run stops in
    between, the repeated micro-batch carries out what is written and counts nothing twice.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        pings = batch.select("id_veiculo", "timestamp_gps").dropna().distinct().checkpoint(eager=True)
        noted = f"{sessions.path}-mudancas/lote={batch_id}"
        if not path_exists(spark, f"{noted}/_SUCCESS"):
            _corrections(spark, sessions, _unseen(spark, seen, pings), gap_minutes).write.mode("overwrite").parquet(noted)
        changes = spark.read.parquet(noted)
        sinks.append(seen, _unseen(spark, seen, pings))
        days = [r[0] for r in sessions.with_bucket(changes).select(BUCKET).distinct().collect()]
        if not days:
            return
        rows = changes.where("vale").drop("vale")
        if sessions.exists(spark):
            current = sessions.read_bucketed(spark, rows.schema).where(sinks.bucket_filter(days)).drop(BUCKET)
            rows = rows.unionByName(current.join(changes, ["id_veiculo", "inicio"], "left_anti"))
        sinks.rewrite_buckets(spark, sessions, rows, days)

    drain(stream, apply, checkpoint)
