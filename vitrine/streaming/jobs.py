"""Streaming jobs: de-duplicated ingestion, keyed upserts and live aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros, instant, ntz
from vitrine.operators.dedupe import latest_per_key
from vitrine.operators.windows import US
from vitrine.sinks import targets as sinks
from vitrine.sinks.key_index import published_rows
from vitrine.sinks.targets import BUCKET, Target
from vitrine.sources.storage import path_exists
from vitrine.streaming.runner import drain


def _present(spark: SparkSession, target: Target, schema) -> DataFrame | None:
    return target.read_bucketed(spark, schema) if target.exists(spark) else None


def _time(df: DataFrame, name: str, value) -> Column:
    return ntz(value) if df.schema[name].dataType.typeName() == "timestamp_ntz" else F.lit(value)


def ingest_distinct(spark: SparkSession, stream: DataFrame, target: Target, checkpoint: str) -> None:
    """Append each arriving row unless an equal row (NULL equal to NULL) is already published.

    Each micro-batch is reduced to distinct rows, then anti-joined on every
    column with the published rows of the same day buckets only, so a re-sent
    row arriving any time later, or a replayed micro-batch, adds nothing.
    """
    def apply(batch: DataFrame, _batch_id: int) -> None:
        rows, current = batch.distinct(), _present(spark, target, batch.schema)
        if current is not None:
            days, near = _where_equal_rows_lie(target, batch)
            # Equal rows have equal hashes, so only these are sorted by; then every column is compared.
            seen = current.where(sinks.bucket_filter(days)).where(near).drop(BUCKET).withColumn("_hash", F.xxhash64(*batch.columns))
            rows = rows.withColumn("_hash", F.xxhash64(*batch.columns))
            same = [rows[c].eqNullSafe(seen[c]) for c in batch.columns]
            rows = rows.join(seen, [rows["_hash"] == seen["_hash"], *same], "left_anti").drop("_hash")
        sinks.append(target, rows)

    drain(stream, apply, checkpoint)


def _where_equal_rows_lie(target: Target, batch: DataFrame) -> tuple[list, Column]:
    """The buckets of ``batch``, and a filter that every row equal to one of its rows passes.

    Equal rows have equal times. A batch holds a short span of arrival times, so files of earlier arrivals are skipped.
    """
    times = [field.name for field in batch.schema.fields if field.dataType.typeName() in ("timestamp", "timestamp_ntz")]
    ends = [end(name).alias(f"{label}_{name}") for name in times for label, end in (("low", F.min), ("high", F.max))]
    found = target.with_bucket(batch).groupBy(BUCKET).agg(F.count("*").alias("_rows"), *ends).collect()
    near = F.lit(True)
    for name in times:
        lows, highs = ([row[f"{label}_{name}"] for row in found if row[f"{label}_{name}"] is not None] for label in ("low", "high"))
        within = F.col(name).between(_time(batch, name, min(lows)), _time(batch, name, max(highs))) if lows else F.lit(False)
        near = near & (F.col(name).isNull() | within)
    return [row[BUCKET] for row in found], near


def upsert_newest(spark: SparkSession, stream: DataFrame, target: Target, order: Sequence[str],
                  checkpoint: str, drop: Sequence[str] = ()) -> None:
    """Keep the newest row per key (by ``order``, NULL lowest) as rows stream in.

    The batch's newest row per key is compared with the published one and the
    greater wins, so arrivals out of order and replays never regress a key.
    """
    drain(stream, lambda batch, _batch_id: sinks.keep_newest(spark, target, batch.drop(*drop) if drop else batch, order), checkpoint)


def latency_by_capture_hour(spark: SparkSession, stream: DataFrame, target: Target,
                            checkpoint: str, late_after_s: int = 300) -> None:
    """Pings, late pings and worst delay per hour of arrival, however late a file comes.

    Each micro-batch appends its own figures per hour to a table beside the target, with its
    number, and the hours of the days it touched are added up again from there. A micro-batch
    that runs twice appends equal rows, which count once.
    """
    parts = Target(f"{target.path}-partes", "hora_captura", "day")
    delay = (epoch_micros("timestamp_captura") - epoch_micros("timestamp_gps")) / US

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.groupBy(F.date_trunc("hour", "timestamp_captura").alias("hora_captura"))
                .agg(F.count(F.lit(1)).alias("pings"), F.count_if(delay > late_after_s).alias("atrasados"),
                     F.max(delay).alias("atraso_max_s"))
                .withColumn("lote", F.lit(batch_id).cast("bigint")).checkpoint(eager=True))
        days = [r[0] for r in parts.with_bucket(rows).select(BUCKET).distinct().collect()]
        if not days:
            return
        sinks.append(parts, rows)
        hours = (parts.read_bucketed(spark, rows.schema).where(sinks.bucket_filter(days)).drop(BUCKET).distinct()
                 .groupBy("hora_captura").agg(F.sum("pings").alias("pings"), F.sum("atrasados").alias("atrasados"),
                                              F.max("atraso_max_s").alias("atraso_max_s")))
        sinks.rewrite_buckets(spark, target, hours, days)

    drain(stream, apply, checkpoint)


def fleet_per_window(spark: SparkSession, stream: DataFrame, seen: Target, counts: Target,
                     checkpoint: str, window: str = "10 minutes") -> None:
    """Distinct vehicles per line and ten-minute window, late pings included.

    The distinct (line, window, vehicle) triples are kept in a day-partitioned
    table instead of in-memory state; each micro-batch adds its new triples and
    recounts all days it has pings of, also those a stopped run had already added.
    """
    def apply(batch: DataFrame, _batch_id: int) -> None:
        triples = (batch.where(F.col("servico").isNotNull())
                   .select("servico", F.window("timestamp_gps", window).start.cast("timestamp_ntz")
                           .alias("inicio_janela"), "id_veiculo").distinct().checkpoint(eager=True))
        days = [r[0] for r in seen.with_bucket(triples).select(BUCKET).distinct().collect()]
        if not days:
            return
        new, current = triples, _present(spark, seen, triples.schema)
        if current is not None:
            new = triples.join(current.where(sinks.bucket_filter(days)).drop(BUCKET),
                               ["servico", "inicio_janela", "id_veiculo"], "left_anti").checkpoint(eager=True)
        sinks.append(seen, new)
        scope = seen.read_bucketed(spark, triples.schema).where(sinks.bucket_filter(days))
        recount = scope.groupBy("servico", "inicio_janela").agg(
            F.count(F.lit(1)).alias("veiculos"))
        sinks.rewrite_buckets(spark, counts, recount, days)

    drain(stream, apply, checkpoint)


def hourly_from_state(spark: SparkSession, stream: DataFrame, state: Target, hourly: Target,
                      order: Sequence[str], hour_of: Callable[[DataFrame], Column],
                      aggregate: Callable[[DataFrame], DataFrame],
                      checkpoint: str) -> None:
    """Maintain a newest-version state table and hourly figures recomputed from it.

    For every micro-batch the keys' newest versions are merged into ``state``;
    the day buckets of ``hourly`` holding the batch's hours, before and after
    the change, are recomputed from ``state`` and replaced, so moved or
    corrected rows leave their old hour. These days are written down before the
    state changes: a run that stops in between finds them when it is repeated.
    An hour lies on the date of ``state.date_col``, which prunes the state read.
    """
    key = [state.key] if isinstance(state.key, str) else list(state.key)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = f"{hourly.path}-dias/lote={batch_id}"
        newest = latest_per_key(batch, key, order).checkpoint(eager=True)
        old_hours = None
        if state.exists(spark):
            mine = published_rows(spark, state, newest, newest.schema).drop(BUCKET)
            old_hours = mine.select(hour_of(mine).alias("hora"))
            newest = latest_per_key(mine.unionByName(newest), key, order)
        newest = newest.checkpoint(eager=True)
        hours = newest.select(hour_of(newest).alias("hora"))
        if old_hours is not None:
            hours = hours.unionByName(old_hours)
        if not path_exists(spark, f"{touched}/_SUCCESS"):
            hours.select(F.to_date("hora").alias("dia")).where("dia IS NOT NULL").distinct().write.mode("overwrite").parquet(touched)
        days = [r[0] for r in spark.read.schema("dia date").parquet(touched).collect()]
        sinks.upsert(spark, state, newest, check_duplicates=False)
        if days:
            buckets = sorted({state.bucket_value(day) for day in days})
            scope = state.read_bucketed(spark, newest.schema).where(sinks.bucket_filter(buckets)).drop(BUCKET)
            scope = scope.where(F.to_date(hour_of(scope)).isin(days))
            sinks.rewrite_buckets(spark, hourly, aggregate(scope), days)

    drain(stream, apply, checkpoint)


def satellite_hour(df: DataFrame) -> Column:
    """Clock hour of a satellite image (date plus time of day, truncated)."""
    return F.date_trunc("hour", instant("data_particao", "horario"))


def satellite_hourly_stats(state: DataFrame) -> DataFrame:
    """Hourly max, mean and image count per cell from the newest images."""
    return state.groupBy("latitude", "longitude", satellite_hour(state).alias("hora")).agg(
        F.max("rrqpe").alias("rrqpe_max"), F.avg("rrqpe").alias("rrqpe_media"),
        F.count("rrqpe").alias("imagens"))


def incident_hour(df: DataFrame) -> Column:
    """Clock hour of an incident's start."""
    return F.date_trunc("hour", F.col("data_inicio"))


def incident_hourly_counts(state: DataFrame) -> DataFrame:
    """Incidents and open incidents per start hour and kind."""
    return (state.where(F.col("data_inicio").isNotNull())
            .groupBy(incident_hour(state).alias("hora"), "descricao")
            .agg(F.count(F.lit(1)).alias("ocorrencias"),
                 F.count_if(F.col("status") == "Aberto").alias("abertas")))
