"""Live links between service tickets and incidents, which arrive in two streams."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedupe import latest_per_key
from vitrine.sinks import targets as sinks
from vitrine.sinks.key_index import published_rows
from vitrine.sinks.targets import BUCKET, Target
from vitrine.sources.storage import path_exists
from vitrine.staging import Stage, staged
from vitrine.streaming.runner import drain


def both_streams(tickets: DataFrame, incidents: DataFrame) -> DataFrame:
    """One stream with a ticket or an incident in each row, so that one checkpoint holds the progress of both."""
    ticket, incident = F.struct(*tickets.columns), F.struct(*incidents.columns)
    return (tickets.select(ticket.alias("chamado"))
            .unionByName(incidents.select(incident.alias("ocorrencia")), allowMissingColumns=True))


def _newer_versions(spark: SparkSession, state: Target, rows: DataFrame, order: str, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """The keys' newest versions in ``rows``, and the dates of these and of the published ones."""
    newest = stage.write(latest_per_key(rows, state.key, [order]), f"{state.key}-newest")
    dates = newest.select(state.date_col)
    if state.exists(spark):
        dates = dates.unionByName(published_rows(spark, state, newest, newest.schema).select(state.date_col))
    return newest, dates.select(F.to_date(state.date_col).alias("dia")).dropna()


def _on_days(spark: SparkSession, state: Target, schema, days: Collection) -> DataFrame:
    if not state.exists(spark):
        return spark.createDataFrame([], schema)
    months = sorted({state.bucket_value(day) for day in days})
    rows = state.read_bucketed(spark, schema).where(sinks.bucket_filter(months)).drop(BUCKET)
    return rows.where(F.to_date(state.date_col).isin(list(days)))


def follow_matches(spark: SparkSession, stream: DataFrame, tickets: Target, incidents: Target, pairs: Target,
                   match: Callable[[DataFrame, DataFrame], DataFrame], checkpoint: str, lag_days: int = 1) -> None:
    """Keep ``pairs`` equal to ``match(tickets, incidents)`` over the newest versions of all that has arrived.

    ``stream`` comes from ``both_streams``. A ticket may match incidents that began up to ``lag_days``
    before its own day, so a new version of either touches few days: those are matched again and replaced,
    which also withdraws pairs that no longer hold. Which side arrives first, and how late, makes no difference.

    ``pairs`` is dated by the start of the ticket, a column that ``match`` has to return. The days are written
    down before the newest versions change; a repeated micro-batch finds them there.
    """
    ticket_fields, incident_fields = (stream.schema[side].dataType for side in ("chamado", "ocorrencia"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        noted = f"{pairs.path}-dias/lote={batch_id}"
        with staged(spark, "matches") as stage:
            new_tickets, ticket_days = _newer_versions(
                spark, tickets, batch.where("chamado IS NOT NULL").select("chamado.*"), "data_extracao", stage)
            new_incidents, incident_days = _newer_versions(
                spark, incidents, batch.where("ocorrencia IS NOT NULL").select("ocorrencia.*"), "data_atualizacao", stage)
            if not path_exists(spark, f"{noted}/_SUCCESS"):
                reached = F.explode(F.sequence(F.col("dia"), F.date_add("dia", lag_days)))
                (ticket_days.unionByName(incident_days.select(reached.alias("dia"))).distinct()
                 .write.mode("overwrite").parquet(noted))
            sinks.keep_newest(spark, tickets, new_tickets, ["data_extracao"])
            sinks.keep_newest(spark, incidents, new_incidents, ["data_atualizacao"])
        days = {row.dia for row in spark.read.schema("dia date").parquet(noted).collect()}
        if days:
            before = {day - dt.timedelta(days=back) for day in days for back in range(lag_days + 1)}
            found = match(_on_days(spark, tickets, ticket_fields, days), _on_days(spark, incidents, incident_fields, before))
            sinks.rewrite_buckets(spark, pairs, found, sorted(days))

    drain(stream, apply, checkpoint)
