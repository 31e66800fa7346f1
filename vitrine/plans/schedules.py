"""Replays of the publication loads over a schedule of runs.

Each function runs one publication several times, at the clocks or window
ends given, into a fresh folder inside the shared work folder, and returns the
published target as it stands after the last run. They are how the loads are
exercised end to end: first run into an empty target, then incremental runs
that see more of the source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.analytics.quality import compare_schemas
from vitrine.plans import publications as pub
from vitrine.plans.dictionary import PUBLICATIONS
from vitrine.session import new_run_folder
from vitrine.sinks import fingerprints
from vitrine.sinks import targets as sinks
from vitrine.sinks.key_index import published_keys
from vitrine.sinks.layout import BUCKET
from vitrine.sources.tables import read_source

T = dt.datetime
D = dt.date

# Morning clocks of three publication runs, local time of the publisher.
RUN_CLOCKS = (T(2023, 1, 10, 6, 0), T(2023, 2, 1, 6, 0), T(2023, 4, 1, 6, 0))
# Window ends of three window-load runs.
RUN_ENDS = (D(2023, 1, 15), D(2023, 2, 25), D(2023, 3, 31))
# Satellite runs: clocks at odd minutes, to exercise the hour test.
SATELLITE_CLOCKS = (T(2023, 1, 10, 14, 35), T(2023, 2, 1, 6, 20), T(2023, 4, 1, 0, 0))
# Clock of a single cycle of all publications.
CYCLE_CLOCK = T(2023, 4, 1, 6, 0)
CYCLE_END = D(2023, 3, 31)


def _read(spark: SparkSession, name: str, root: str, batch: DataFrame) -> DataFrame:
    return pub.targets(root)[name].read(spark, batch.schema)


def publish_subsidy_days(spark: SparkSession, src_dir: str,
                         ends: Sequence[D] = RUN_ENDS) -> DataFrame:
    """Subsidy days after three window runs (ends 15 Jan, 25 Feb, 31 Mar 2023)."""
    root = new_run_folder(spark, "subsidy_days")
    for end in ends:
        batch = pub.subsidy_days(spark, src_dir, root, end)
    return _read(spark, "subsidy_days", root, batch)


def publish_planned_trips(spark: SparkSession, src_dir: str,
                          ends: Sequence[D] = RUN_ENDS) -> DataFrame:
    """Trip plan after three window runs, carnival days left out."""
    root = new_run_folder(spark, "planned_trips")
    for end in ends:
        batch = pub.planned_trips(spark, src_dir, root, end)
    return _read(spark, "planned_trips", root, batch)


def publish_completed_trips(spark: SparkSession, src_dir: str,
                            ends: Sequence[D] = RUN_ENDS) -> DataFrame:
    """Each run sees the trips processed by the end of its window."""
    root = new_run_folder(spark, "completed_trips")
    for end in ends:
        batch = pub.completed_trips(spark, src_dir, root, end,
                                    processed_before=end + dt.timedelta(days=1))
    return _read(spark, "completed_trips", root, batch)


def backfill_completed_trips(spark: SparkSession, src_dir: str,
                             first_end: D = D(2023, 3, 31), first_seen: D = D(2023, 3, 10),
                             start: D = D(2023, 1, 31), end: D = D(2023, 2, 28),
                             backfill_seen: D = D(2023, 4, 15)) -> DataFrame:
    """A first run, then a backfill of an explicit window with newer source rows."""
    root = new_run_folder(spark, "completed_trips_backfill")
    pub.completed_trips(spark, src_dir, root, first_end, processed_before=first_seen)
    batch = pub.completed_trips(spark, src_dir, root, end, start=start,
                                processed_before=backfill_seen)
    return _read(spark, "completed_trips", root, batch)


def publish_bus_gps_rebuild(spark: SparkSession, src_dir: str,
                            clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Bus GPS after three rebuilds at the run clocks."""
    root = new_run_folder(spark, "bus_gps")
    for clock in clocks:
        batch = pub.bus_gps(spark, src_dir, root, clock)
    return _read(spark, "bus_gps", root, batch)


def publish_brt_gps_append(spark: SparkSession, src_dir: str,
                           clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """BRT GPS after three closed-day appends at the run clocks."""
    root = new_run_folder(spark, "brt_gps")
    for clock in clocks:
        batch = pub.brt_gps(spark, src_dir, root, clock)
    return _read(spark, "brt_gps", root, batch)


def publish_incidents_append(spark: SparkSession, src_dir: str,
                             clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Incident append target after three runs."""
    root = new_run_folder(spark, "incidents_append")
    for clock in clocks:
        batch = pub.incidents_append(spark, src_dir, root, clock)
    return _read(spark, "incidents_append", root, batch)


def publish_incidents_upsert(spark: SparkSession, src_dir: str,
                             clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Incident upsert target after three runs."""
    root = new_run_folder(spark, "incidents_upsert")
    for clock in clocks:
        batch = pub.incidents_upsert(spark, src_dir, root, clock)
    return _read(spark, "incidents_upsert", root, batch)


def full_refresh_incidents(spark: SparkSession, src_dir: str,
                           clocks: Sequence[T] = RUN_CLOCKS[:2],
                           refresh_clock: T = RUN_CLOCKS[2]) -> DataFrame:
    """Incremental runs, then a full refresh that ignores the target and its mark."""
    root = new_run_folder(spark, "incidents_refresh")
    for clock in clocks:
        pub.incidents_upsert(spark, src_dir, root, clock)
    batch = pub.incidents_upsert(spark, src_dir, root, refresh_clock, full_refresh=True)
    return _read(spark, "incidents_upsert", root, batch)


def publish_tickets_upsert(spark: SparkSession, src_dir: str,
                           clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Ticket target after three whole-source upserts."""
    root = new_run_folder(spark, "tickets")
    for clock in clocks:
        batch = pub.tickets(spark, src_dir, root, clock)
    return _read(spark, "tickets", root, batch)


def compare_ticket_publications(spark: SparkSession, src_dir: str, clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Tickets that the last run of the ticket publication added, removed or changed.

    The version before it is kept, and each version has a fingerprint, so months that stayed the same aren't read.
    """
    root = new_run_folder(spark, "ticket_versions")
    target = pub.targets(root)["tickets"]
    for clock in clocks[:-1]:
        batch = pub.tickets(spark, src_dir, root, clock)
    old = pub.targets(f"{root}/anterior")["tickets"]
    sinks.replace(old, target.read(spark, batch.schema))
    fingerprints.store_fingerprint(spark, old, batch.schema)
    pub.tickets(spark, src_dir, root, clocks[-1])
    fingerprints.store_fingerprint(spark, target, batch.schema)
    return fingerprints.changes_between(spark, old, target, batch.schema)


def index_published_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every key of the upserted publications after their runs, with the month that holds it, from their key indexes.

    The publications are independent, so their runs go on side by side.
    """
    root = new_run_folder(spark, "key_index")
    loads = (("tickets", pub.tickets, RUN_CLOCKS), ("incidents_upsert", pub.incidents_upsert, RUN_CLOCKS),
             ("rain_readings", pub.rain_readings, RUN_CLOCKS), ("satellite_cells", pub.satellite_cells, SATELLITE_CLOCKS))

    def keys_after_runs(name: str, load: Callable, clocks: Sequence[T]) -> DataFrame:
        for clock in clocks:
            batch = load(spark, src_dir, root, clock)
        target = pub.targets(root)[name]
        return published_keys(spark, target, batch.schema).select(
            F.lit(name).alias("alvo"), F.col(target.key).alias("chave"), F.col(BUCKET).alias("mes"))

    with ThreadPoolExecutor(len(loads)) as pool:
        return reduce(DataFrame.unionByName, pool.map(lambda load: keys_after_runs(*load), loads))


def publish_rain_readings(spark: SparkSession, src_dir: str,
                          clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Rain-reading target after three checkpointed runs."""
    root = new_run_folder(spark, "rain_readings")
    for clock in clocks:
        batch = pub.rain_readings(spark, src_dir, root, clock)
    return _read(spark, "rain_readings", root, batch)


def restart_rain_load_after_stop(spark: SparkSession, src_dir: str,
                                 clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """The second run stops after its target write and is rerun at the same clock."""
    root = new_run_folder(spark, "rain_restart")
    pub.rain_readings(spark, src_dir, root, clocks[0])
    pub.rain_readings(spark, src_dir, root, clocks[1], store_checkpoint=False)
    pub.rain_readings(spark, src_dir, root, clocks[1])
    for clock in clocks[2:]:
        batch = pub.rain_readings(spark, src_dir, root, clock)
    return _read(spark, "rain_readings", root, batch)


def publish_satellite_cells(spark: SparkSession, src_dir: str,
                            clocks: Sequence[T] = SATELLITE_CLOCKS) -> DataFrame:
    """Satellite target after three datetime-checkpointed runs."""
    root = new_run_folder(spark, "satellite_cells")
    for clock in clocks:
        batch = pub.satellite_cells(spark, src_dir, root, clock)
    return _read(spark, "satellite_cells", root, batch)


def publish_weather_readings(spark: SparkSession, src_dir: str,
                             clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Typed weather target after three checkpointed runs."""
    root = new_run_folder(spark, "weather_readings")
    for clock in clocks:
        batch = pub.weather_readings(spark, src_dir, root, clock)
    return _read(spark, "weather_readings", root, batch)


def publish_attendance_append(spark: SparkSession, src_dir: str,
                              clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Attendance target after three closed-day appends."""
    root = new_run_folder(spark, "attendance")
    for clock in clocks:
        batch = pub.attendance(spark, src_dir, root, clock)
    return _read(spark, "attendance", root, batch)


def publish_student_movements_append(spark: SparkSession, src_dir: str,
                                     clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Student-movement target after three closed-day appends."""
    root = new_run_folder(spark, "student_movements")
    for clock in clocks:
        batch = pub.student_movements(spark, src_dir, root, clock)
    return _read(spark, "student_movements", root, batch)


def publish_masked_movements(spark: SparkSession, src_dir: str,
                             clocks: Sequence[T] = RUN_CLOCKS) -> DataFrame:
    """Masked student-movement target after three closed-day appends."""
    root = new_run_folder(spark, "masked_movements")
    for clock in clocks:
        batch = pub.masked_movements(spark, src_dir, root, clock)
    return _read(spark, "masked_movements", root, batch)


def publish_station_snapshot(spark: SparkSession, src_dir: str, runs: int = 2) -> DataFrame:
    """The snapshot is published twice; the second run must change nothing.

    The table is registered in the session catalog under a name of its run
    folder, which carries the table description.
    """
    root = new_run_folder(spark, "stations")
    name = "estacoes_" + root.rsplit("-", 1)[-1]
    for _ in range(runs):
        out = pub.stations(spark, src_dir, root, table_name=name)
    return out


def run_publication_cycle(spark: SparkSession, src_dir: str, clock: T = CYCLE_CLOCK,
                          end: D = CYCLE_END) -> DataFrame:
    """Run every publication once into empty targets; report each target's row count."""
    root = new_run_folder(spark, "cycle")
    return run_publication_cycle_into(spark, src_dir, root, clock, end)


def run_publication_cycle_into(spark: SparkSession, src_dir: str, root: str, clock: T,
                               end: D, parallel_loads: int = 8, weather: bool = False) -> DataFrame:
    """Run every publication once under ``root``; loads are independent and run concurrently.

    The weather stations deliver on a schedule of their own; ``weather`` includes them.

    Each load is a driver-side sequence of small Spark jobs (mark, batch,
    write); several of them are submitted at once from a thread pool so the
    executors stay busy. Returns each target's row count.
    """
    processed_before = end + dt.timedelta(days=1)
    runs = {
        "subsidy_days": lambda: pub.subsidy_days(spark, src_dir, root, end),
        "planned_trips": lambda: pub.planned_trips(spark, src_dir, root, end),
        "completed_trips": lambda: pub.completed_trips(spark, src_dir, root, end,
                                                       processed_before=processed_before),
        "bus_gps": lambda: pub.bus_gps(spark, src_dir, root, clock),
        "brt_gps": lambda: pub.brt_gps(spark, src_dir, root, clock),
        "incidents_append": lambda: pub.incidents_append(spark, src_dir, root, clock),
        "incidents_upsert": lambda: pub.incidents_upsert(spark, src_dir, root, clock),
        "tickets": lambda: pub.tickets(spark, src_dir, root, clock),
        "rain_readings": lambda: pub.rain_readings(spark, src_dir, root, clock),
        "satellite_cells": lambda: pub.satellite_cells(spark, src_dir, root, clock),
        "attendance": lambda: pub.attendance(spark, src_dir, root, clock),
        "student_movements": lambda: pub.student_movements(spark, src_dir, root, clock),
        "stations": lambda: pub.stations(spark, src_dir, root),
    }
    if weather:
        runs["weather_readings"] = lambda: pub.weather_readings(spark, src_dir, root, clock)
    with ThreadPoolExecutor(max_workers=parallel_loads) as pool:
        futures = {name: pool.submit(run) for name, run in runs.items()}
        schemas = {name: f.result().schema for name, f in futures.items()}
    tables = pub.targets(root)
    counts = None
    for name, schema in schemas.items():
        part = (tables[name].read(spark, schema).agg(F.count(F.lit(1)).alias("linhas"))
                .select(F.lit(name).alias("alvo"), "linhas"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def validate_source_schema(spark: SparkSession, src_dir: str) -> DataFrame:
    """Compare the columns of every source with those that get published, before any load.

    One row per source or published column: ``situacao`` is ``ok``,
    ``renomeada`` (published under another name), ``convertida`` (text that the
    load gives a type), ``calculada`` (made by the load), ``retida`` (withheld on
    purpose), ``nova_na_fonte`` (not published), ``tipo_diferente`` or
    ``ausente_na_fonte``; the last two stop a load. Only schemas are read.
    """
    rows = []
    for name, entry in PUBLICATIONS.items():
        source = read_source(spark, src_dir, entry.source).schema
        rows += compare_schemas(source, entry.schema, entry.source, name, entry.withheld, entry.renamed,
                                entry.typed_from_text, entry.derived)
    schema = ("tabela string, alvo string, coluna string, tipo_fonte string, "
              "tipo_publicado string, situacao string")
    return spark.createDataFrame(rows, schema)


def describe_publications(spark: SparkSession, src_dir: str, clock: T = CYCLE_CLOCK,
                          end: D = CYCLE_END) -> DataFrame:
    """Publish every table with its descriptions and list them: the data dictionary of the open data.

    Names, types and descriptions are those that readers of the published files see.
    """
    root = new_run_folder(spark, "dictionary")
    published = run_publication_cycle_into(spark, src_dir, root, clock, end, weather=True)
    tables = pub.targets(root)
    rows = [(row.alvo, name, kind, table, text) for row in published.select("alvo").collect()
            for name, kind, table, text in sinks.read_descriptions(spark, tables[row.alvo])]
    return spark.createDataFrame(rows, "alvo string, coluna string, tipo string, descricao_tabela string, descricao string")


# Check SQL (DuckDB) of the targets after the default runs above, over the
# source tables as views.

SUBSIDY_DAYS_AFTER_RUNS_SQL = """
SELECT * EXCLUDE (valor_penalidade), coalesce(valor_penalidade, 0)::DECIMAL(38, 9) AS valor_penalidade
FROM sumario_servico_dia
WHERE data <= DATE '2023-03-31' AND NOT data BETWEEN DATE '2023-02-17' AND DATE '2023-02-22'
"""

PLANNED_TRIPS_AFTER_RUNS_SQL = """
SELECT * FROM viagem_planejada
WHERE data <= DATE '2023-03-31' AND NOT data BETWEEN DATE '2023-02-17' AND DATE '2023-02-22'
"""

_TRIP_COLS = """data, consorcio, id_empresa, id_veiculo, id_viagem, servico_informado AS servico, shape_id,
  sentido, datetime_partida, datetime_chegada, tempo_viagem, distancia_planejada, versao_modelo"""

COMPLETED_TRIPS_AFTER_RUNS_SQL = f"""
WITH r1 AS (SELECT {_TRIP_COLS} FROM viagem_completa
            WHERE datetime_processamento < TIMESTAMP '2023-01-16' AND data <= DATE '2023-01-15'),
m1 AS (SELECT coalesce(least(max(data), DATE '2023-02-25'), DATE '0001-01-01') AS m FROM r1),
r2 AS (SELECT {_TRIP_COLS} FROM viagem_completa, m1
       WHERE datetime_processamento < TIMESTAMP '2023-02-26' AND data >= m AND data <= DATE '2023-02-25'),
t2 AS (SELECT * FROM r1 WHERE data NOT IN (SELECT data FROM r2) UNION ALL SELECT * FROM r2),
m2 AS (SELECT coalesce(least(max(data), DATE '2023-03-31'), DATE '0001-01-01') AS m FROM t2),
r3 AS (SELECT {_TRIP_COLS} FROM viagem_completa, m2
       WHERE datetime_processamento < TIMESTAMP '2023-04-01' AND data >= m AND data <= DATE '2023-03-31')
SELECT * FROM t2 WHERE data NOT IN (SELECT data FROM r3) UNION ALL SELECT * FROM r3
"""

BACKFILL_TRIPS_SQL = f"""
WITH r1 AS (SELECT {_TRIP_COLS} FROM viagem_completa
            WHERE datetime_processamento < TIMESTAMP '2023-03-10' AND data <= DATE '2023-03-31'),
r2 AS (SELECT {_TRIP_COLS} FROM viagem_completa
       WHERE datetime_processamento < TIMESTAMP '2023-04-15'
         AND data BETWEEN DATE '2023-01-31' AND DATE '2023-02-28')
SELECT * FROM r1 WHERE data NOT IN (SELECT data FROM r2) UNION ALL SELECT * FROM r2
"""

_GPS_PUBLISHED = """modo, timestamp_gps, data, hora, id_veiculo, servico, latitude, longitude,
  velocidade_instantanea, versao, timestamp_captura"""

BUS_GPS_AFTER_RUNS_SQL = f"""
SELECT {_GPS_PUBLISHED} FROM posicao_gps
WHERE timestamp_captura <= TIMESTAMP '2023-04-01 06:00:00' AND modo = 'ONIBUS' AND data < DATE '2023-04-01'
"""

BRT_GPS_AFTER_RUNS_SQL = f"""
WITH r1 AS (SELECT {_GPS_PUBLISHED} FROM posicao_gps
            WHERE timestamp_captura <= TIMESTAMP '2023-01-10 06:00:00' AND modo = 'BRT' AND data < DATE '2023-01-10'),
m1 AS (SELECT coalesce(max(data), DATE '0001-01-01') AS m FROM r1),
r2 AS (SELECT {_GPS_PUBLISHED} FROM posicao_gps, m1
       WHERE timestamp_captura <= TIMESTAMP '2023-02-01 06:00:00' AND modo = 'BRT'
         AND data > m AND data < DATE '2023-02-01'),
t2 AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2),
m2 AS (SELECT coalesce(max(data), DATE '0001-01-01') AS m FROM t2),
r3 AS (SELECT {_GPS_PUBLISHED} FROM posicao_gps, m2
       WHERE timestamp_captura <= TIMESTAMP '2023-04-01 06:00:00' AND modo = 'BRT'
         AND data > m AND data < DATE '2023-04-01')
SELECT * FROM t2 UNION ALL SELECT * FROM r3
"""


def _incident_view(clock: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_evento
      ORDER BY data_atualizacao DESC) AS rn FROM ocorrencia WHERE data_atualizacao <= TIMESTAMP '{clock}')
      WHERE rn = 1)"""


INCIDENTS_APPEND_AFTER_RUNS_SQL = f"""
WITH r1 AS (SELECT * FROM {_incident_view('2023-01-10 06:00:00')} WHERE data_particao < DATE '2023-01-10'),
m1 AS (SELECT coalesce(max(data_particao), DATE '0001-01-01') AS m FROM r1),
r2 AS (SELECT v.* FROM {_incident_view('2023-02-01 06:00:00')} v, m1
       WHERE data_particao > m AND data_particao < DATE '2023-02-01'),
t2 AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2),
m2 AS (SELECT coalesce(max(data_particao), DATE '0001-01-01') AS m FROM t2),
r3 AS (SELECT v.* FROM {_incident_view('2023-04-01 06:00:00')} v, m2
       WHERE data_particao > m AND data_particao < DATE '2023-04-01')
SELECT * FROM t2 UNION ALL SELECT * FROM r3
"""

INCIDENTS_UPSERT_AFTER_RUNS_SQL = f"""
WITH r1 AS (SELECT * FROM {_incident_view('2023-01-10 06:00:00')} WHERE data_particao < DATE '2023-01-10'),
m1 AS (SELECT coalesce(max(data_particao), DATE '0001-01-01') AS m FROM r1),
r2 AS (SELECT v.* FROM {_incident_view('2023-02-01 06:00:00')} v, m1
       WHERE data_particao > m AND data_particao < DATE '2023-02-01'),
t2 AS (SELECT * FROM r1 WHERE id_evento NOT IN (SELECT id_evento FROM r2) UNION ALL SELECT * FROM r2),
m2 AS (SELECT coalesce(max(data_particao), DATE '0001-01-01') AS m FROM t2),
r3 AS (SELECT v.* FROM {_incident_view('2023-04-01 06:00:00')} v, m2
       WHERE data_particao > m AND data_particao < DATE '2023-04-01')
SELECT * FROM t2 WHERE id_evento NOT IN (SELECT id_evento FROM r3) UNION ALL SELECT * FROM r3
"""

FULL_REFRESH_INCIDENTS_SQL = f"""
SELECT * FROM {_incident_view('2023-04-01 06:00:00')} WHERE data_particao < DATE '2023-04-01'
"""

TICKETS_AFTER_RUNS_SQL = """
SELECT * EXCLUDE (rn, descricao) FROM (SELECT *, row_number() OVER (PARTITION BY id_chamado
  ORDER BY data_extracao DESC) AS rn FROM chamado WHERE data_extracao <= TIMESTAMP '2023-04-01 06:00:00')
WHERE rn = 1
"""


def _rain_view(clock: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY primary_key
      ORDER BY data_carga DESC, acumulado_chuva_15_min DESC NULLS LAST) AS rn FROM leitura_chuva
      WHERE data_carga <= TIMESTAMP '{clock}') WHERE rn = 1)"""


RAIN_READINGS_AFTER_RUNS_SQL = f"""
WITH b3 AS (SELECT * FROM {_rain_view('2023-04-01 06:00:00')} WHERE data_particao >= DATE '2023-02-01'),
b2 AS (SELECT * FROM {_rain_view('2023-02-01 06:00:00')} WHERE data_particao >= DATE '2023-01-10'
       AND primary_key NOT IN (SELECT primary_key FROM b3)),
b1 AS (SELECT * FROM {_rain_view('2023-01-10 06:00:00')}
       WHERE primary_key NOT IN (SELECT primary_key FROM b3 UNION ALL SELECT primary_key FROM b2))
SELECT * FROM b3 UNION ALL SELECT * FROM b2 UNION ALL SELECT * FROM b1
"""


def _sat_view(clock: str) -> str:
    return f"""(SELECT *, lpad(split_part(horario, ':', 1), 2, '0') || ':' || split_part(horario, ':', 2)
      || ':' || split_part(horario, ':', 3) AS hh FROM (SELECT *, row_number() OVER (PARTITION BY primary_key
      ORDER BY data_carga DESC, rrqpe DESC NULLS LAST) AS rn FROM celula_satelite
      WHERE data_carga <= TIMESTAMP '{clock}') WHERE rn = 1)"""


SATELLITE_AFTER_RUNS_SQL = f"""
WITH v3 AS (SELECT * FROM {_sat_view('2023-04-01 00:00:00')}
            WHERE data_particao >= DATE '2023-02-01' AND hh >= '06:00:00'),
v2 AS (SELECT * FROM {_sat_view('2023-02-01 06:20:00')}
       WHERE data_particao >= DATE '2023-01-10' AND hh >= '14:00:00'
         AND primary_key NOT IN (SELECT primary_key FROM v3)),
v1 AS (SELECT * FROM {_sat_view('2023-01-10 14:35:00')}
       WHERE primary_key NOT IN (SELECT primary_key FROM v3 UNION ALL SELECT primary_key FROM v2))
SELECT primary_key, latitude, longitude, rrqpe, data_particao, horario, data_carga
FROM (SELECT * FROM v3 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v1)
"""


def _closed_day_appends(table: str) -> str:
    return f"""
WITH r1 AS (SELECT * FROM {table} WHERE data_particao < DATE '2023-01-10'),
m1 AS (SELECT coalesce(max(data_particao), DATE '0001-01-01') AS m FROM r1),
r2 AS (SELECT s.* FROM {table} s, m1 WHERE data_particao > m AND data_particao < DATE '2023-02-01'),
t2 AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2),
m2 AS (SELECT coalesce(max(data_particao), DATE '0001-01-01') AS m FROM t2),
r3 AS (SELECT s.* FROM {table} s, m2 WHERE data_particao > m AND data_particao < DATE '2023-04-01')
SELECT * FROM t2 UNION ALL SELECT * FROM r3
"""


ATTENDANCE_AFTER_RUNS_SQL = _closed_day_appends("frequencia")
STUDENT_MOVEMENTS_AFTER_RUNS_SQL = _closed_day_appends("movimentacao_aluno")
STATIONS_SNAPSHOT_SQL = "SELECT * FROM estacao"

PUBLICATION_CYCLE_COUNTS_SQL = """
SELECT 'subsidy_days' AS alvo, count(*) AS linhas FROM sumario_servico_dia
  WHERE data <= DATE '2023-03-31' AND NOT data BETWEEN DATE '2023-02-17' AND DATE '2023-02-22'
UNION ALL SELECT 'planned_trips', count(*) FROM viagem_planejada
  WHERE data <= DATE '2023-03-31' AND NOT data BETWEEN DATE '2023-02-17' AND DATE '2023-02-22'
UNION ALL SELECT 'completed_trips', count(*) FROM viagem_completa
  WHERE datetime_processamento < TIMESTAMP '2023-04-01' AND data <= DATE '2023-03-31'
UNION ALL SELECT 'bus_gps', count(*) FROM posicao_gps
  WHERE timestamp_captura <= TIMESTAMP '2023-04-01 06:00:00' AND modo = 'ONIBUS' AND data < DATE '2023-04-01'
UNION ALL SELECT 'brt_gps', count(*) FROM posicao_gps
  WHERE timestamp_captura <= TIMESTAMP '2023-04-01 06:00:00' AND modo = 'BRT' AND data < DATE '2023-04-01'
UNION ALL SELECT 'incidents_append', count(*) FROM (SELECT DISTINCT id_evento, data_particao FROM (
  SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY data_atualizacao DESC) AS rn FROM ocorrencia
  WHERE data_atualizacao <= TIMESTAMP '2023-04-01 06:00:00') WHERE rn = 1 AND data_particao < DATE '2023-04-01')
UNION ALL SELECT 'incidents_upsert', count(*) FROM (SELECT DISTINCT id_evento FROM (
  SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY data_atualizacao DESC) AS rn FROM ocorrencia
  WHERE data_atualizacao <= TIMESTAMP '2023-04-01 06:00:00') WHERE rn = 1 AND data_particao < DATE '2023-04-01')
UNION ALL SELECT 'tickets', count(DISTINCT id_chamado) FROM chamado
  WHERE data_extracao <= TIMESTAMP '2023-04-01 06:00:00'
UNION ALL SELECT 'rain_readings', count(DISTINCT primary_key) FROM leitura_chuva
  WHERE data_carga <= TIMESTAMP '2023-04-01 06:00:00'
UNION ALL SELECT 'satellite_cells', count(DISTINCT primary_key) FROM celula_satelite
  WHERE data_carga <= TIMESTAMP '2023-04-01 06:00:00'
UNION ALL SELECT 'attendance', count(*) FROM frequencia WHERE data_particao < DATE '2023-04-01'
UNION ALL SELECT 'student_movements', count(*) FROM movimentacao_aluno WHERE data_particao < DATE '2023-04-01'
UNION ALL SELECT 'stations', count(*) FROM estacao
"""
