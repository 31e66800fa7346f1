"""The publication catalogue: each published table as a configured load.

Every function runs one load of one table for one clock (or window end),
reading the raw sources from ``src_dir`` and writing under ``root``. The
targets, grains, keys and withheld columns are those of the city's open-data
tables. Loads are independent of each other and may run in any order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.analytics.quality import require_published_columns
from vitrine.operators.columns import fill_null_column, select_rename
from vitrine.operators.conform import WEATHER_SPEC, conform_table
from vitrine.operators.dedupe import latest_per_key
from vitrine.plans import loads, views
from vitrine.plans.dictionary import PUBLICATIONS
from vitrine.sinks import targets as sinks
from vitrine.sinks.targets import Target
from vitrine.sources.tables import read_source

# Carnival days paid by average, never loaded into the subsidy and plan tables.
CARNIVAL_2023 = ((dt.date(2023, 2, 17), dt.date(2023, 2, 22)),)
# Subsidy marks are searched among days from this date on.
SUBSIDY_MARK_FLOOR = dt.date(2022, 6, 1)


def targets(root: str) -> dict[str, Target]:
    """The published tables under ``root``, with the descriptions that are written into them."""
    r = root.rstrip("/")
    places = {
        "subsidy_days": Target(f"{r}/subsidio_onibus", "data", "day"),
        "planned_trips": Target(f"{r}/viagem_planejada_onibus", "data", "day"),
        "completed_trips": Target(f"{r}/viagem_onibus", "data", "day", key="id_viagem"),
        "bus_gps": Target(f"{r}/gps_onibus", "data", "day"),
        "brt_gps": Target(f"{r}/gps_brt", "data", "day"),
        "incidents_append": Target(f"{r}/ocorrencias", "data_particao", "month"),
        "incidents_upsert": Target(f"{r}/ocorrencias_nova_api", "data_particao", "month",
                                   key="id_evento"),
        "tickets": Target(f"{r}/chamado", "data_particao", "month", key="id_chamado"),
        "rain_readings": Target(f"{r}/taxa_precipitacao", "data_particao", "month",
                                key="primary_key"),
        "satellite_cells": Target(f"{r}/taxa_precipitacao_satelite", "data_particao", "month",
                                  key="primary_key"),
        "weather_readings": Target(f"{r}/meteorologia", "data_particao", "month",
                                   key=("id_estacao", "data_hora")),
        "attendance": Target(f"{r}/frequencia", "data_particao", "month"),
        "student_movements": Target(f"{r}/movimentacao", "data_particao", "year"),
        "masked_movements": Target(f"{r}/movimentacao_mascarada", "data_particao", "year"),
        "stations": Target(f"{r}/estacoes"),
    }
    return {name: replace(target, description=PUBLICATIONS[name].description, comments=PUBLICATIONS[name].comments)
            for name, target in places.items()}


def checkpoint_path(root: str, name: str) -> str:
    """Where a checkpointed load keeps its one-row checkpoint under ``root``."""
    return f"{root.rstrip('/')}/_checkpoints/{name}"


def approved_source(spark: SparkSession, src_dir: str, name: str, also: tuple[str, ...] = ()) -> DataFrame:
    """The source of a publication with the columns that get published, and ``also`` those that choose rows.

    Other columns stay out, also on a first run. A published column that the source lost, or whose
    type changed, stops the load.
    """
    entry = PUBLICATIONS[name]
    source = read_source(spark, src_dir, entry.source)
    require_published_columns(source.schema, entry.schema, name, entry.renamed, entry.typed_from_text, entry.derived)
    return source.select(*entry.source_columns, *also)


def subsidy_days(spark: SparkSession, src_dir: str, root: str, end: dt.date,
                 start: dt.date | None = None, full_refresh: bool = False) -> DataFrame:
    """Daily line subsidy: exclusive window to ``end``, carnival out, penalty NULL as 0."""
    src = approved_source(spark, src_dir, "subsidy_days")
    src = fill_null_column(src, "valor_penalidade", 0)
    return loads.load_window_exclusive(spark, src, targets(root)["subsidy_days"], end, start,
                                       CARNIVAL_2023, SUBSIDY_MARK_FLOOR, full_refresh)


def planned_trips(spark: SparkSession, src_dir: str, root: str, end: dt.date,
                  start: dt.date | None = None, full_refresh: bool = False,
                  require_valid_geometry: bool = False) -> DataFrame:
    """Daily trip plan: exclusive window to ``end``, carnival out.

    With ``require_valid_geometry`` the load stops while any route shape or
    terminal point in the source is malformed.
    """
    src = approved_source(spark, src_dir, "planned_trips")
    if require_valid_geometry:
        from vitrine.analytics.routes import require_valid_route_geometries
        require_valid_route_geometries(src)
    return loads.load_window_exclusive(spark, src, targets(root)["planned_trips"], end, start,
                                       CARNIVAL_2023, None, full_refresh)


def completed_trips(spark: SparkSession, src_dir: str, root: str, end: dt.date,
                    start: dt.date | None = None, processed_before: dt.date | None = None,
                    full_refresh: bool = False) -> DataFrame:
    """Completed trips, allow-listed and renamed, restating the last published day."""
    entry = PUBLICATIONS["completed_trips"]
    src = views.trips_view(approved_source(spark, src_dir, "completed_trips", ("datetime_processamento",)), processed_before)
    src = select_rename(src, zip(entry.source_columns, entry.comments))
    return loads.load_window_inclusive(spark, src, targets(root)["completed_trips"], end, start,
                                       full_refresh)


def bus_gps(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime) -> DataFrame:
    """Bus GPS rebuilt from all closed days, four columns withheld."""
    src = views.gps_view(approved_source(spark, src_dir, "bus_gps"), clock, "ONIBUS")
    return loads.load_closed_day_rebuild(spark, src, targets(root)["bus_gps"], clock.date())


def brt_gps(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
            full_refresh: bool = False) -> DataFrame:
    """BRT GPS: closed days past the table's own mark are appended."""
    src = views.gps_view(approved_source(spark, src_dir, "brt_gps"), clock, "BRT")
    return loads.load_closed_day_append(spark, src, targets(root)["brt_gps"], clock.date(),
                                        full_refresh)


def incidents_append(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                     full_refresh: bool = False) -> DataFrame:
    """Incidents of closed days past the target's mark, appended (month buckets)."""
    src = views.incidents_view(approved_source(spark, src_dir, "incidents_append"), clock)
    return loads.load_closed_day_append(spark, src, targets(root)["incidents_append"],
                                        clock.date(), full_refresh)


def incidents_upsert(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                     full_refresh: bool = False) -> DataFrame:
    """Incidents of closed days past the mark, merged on ``id_evento`` (month buckets)."""
    src = views.incidents_view(approved_source(spark, src_dir, "incidents_upsert"), clock)
    return loads.load_closed_day_upsert(spark, src, targets(root)["incidents_upsert"],
                                        clock.date(), full_refresh)


def tickets(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime | None,
            full_refresh: bool = False) -> DataFrame:
    """The whole ticket source merged on ``id_chamado`` each run, description withheld."""
    src = views.tickets_view(approved_source(spark, src_dir, "tickets"), clock)
    return loads.load_full_upsert(spark, src, targets(root)["tickets"], full_refresh=full_refresh)


def rain_readings(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                  full_refresh: bool = False, store_checkpoint: bool = True) -> DataFrame:
    """Rain readings merged on ``primary_key`` from the stored date checkpoint."""
    src = views.rain_view(approved_source(spark, src_dir, "rain_readings"), clock)
    return loads.load_date_checkpoint(spark, src, targets(root)["rain_readings"],
                                      checkpoint_path(root, "rain_readings"), clock.date(),
                                      full_refresh, store_checkpoint)


def satellite_cells(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                    full_refresh: bool = False) -> DataFrame:
    """Satellite cells merged on ``primary_key`` from the datetime checkpoint."""
    src = views.satellite_view(approved_source(spark, src_dir, "satellite_cells"), clock)
    return loads.load_hour_checkpoint(spark, src, targets(root)["satellite_cells"],
                                      checkpoint_path(root, "satellite_cells"), "horario",
                                      clock, full_refresh=full_refresh)


def typed_weather(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw weather text typed by the weather specification, with its date bucket."""
    raw = approved_source(spark, src_dir, "weather_readings")
    typed = conform_table(raw, WEATHER_SPEC).distinct()
    return typed.withColumn("data_particao", F.to_date("data_hora"))


def weather_readings(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                     full_refresh: bool = False) -> DataFrame:
    """Typed weather readings merged on station and time from a date checkpoint.

    Differing readings of one station and time are reduced to one before the
    merge; readings without a time are kept as distinct rows.
    """
    typed = typed_weather(spark, src_dir)
    keyed = typed.where(F.col("data_hora").isNotNull() & F.col("id_estacao").isNotNull())
    unkeyed = typed.where(F.col("data_hora").isNull() | F.col("id_estacao").isNull())
    one_per_key = latest_per_key(keyed, ["id_estacao", "data_hora"], [])
    batch = one_per_key.unionByName(unkeyed)
    return loads.load_date_checkpoint(spark, batch, targets(root)["weather_readings"],
                                      checkpoint_path(root, "weather_readings"), clock.date(),
                                      full_refresh)


def attendance(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
               full_refresh: bool = False) -> DataFrame:
    """Monthly attendance rows of closed days past the mark, appended (month buckets)."""
    src = approved_source(spark, src_dir, "attendance")
    return loads.load_closed_day_append(spark, src, targets(root)["attendance"], clock.date(),
                                        full_refresh)


def student_movements(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                      full_refresh: bool = False) -> DataFrame:
    """Enrolment movements of closed days past the mark, appended (year buckets)."""
    src = approved_source(spark, src_dir, "student_movements")
    return loads.load_closed_day_append(spark, src, targets(root)["student_movements"],
                                        clock.date(), full_refresh)


def masked_movements(spark: SparkSession, src_dir: str, root: str, clock: dt.datetime,
                     full_refresh: bool = False) -> DataFrame:
    """``student_movements`` with enrolment number, name and tax number masked before any write."""
    from vitrine.analytics.schools import mask_personal
    src = mask_personal(approved_source(spark, src_dir, "masked_movements"))
    return loads.load_closed_day_append(spark, src, targets(root)["masked_movements"], clock.date(), full_refresh)


def stations(spark: SparkSession, src_dir: str, root: str,
             table_name: str | None = None) -> DataFrame:
    """Station snapshot with table and column descriptions."""
    src = approved_source(spark, src_dir, "stations")
    return sinks.publish_documented(spark, targets(root)["stations"], src, table_name)
