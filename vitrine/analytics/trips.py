"""Completed trips and the daily service plan: versions, calendars, service levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros
from vitrine.operators.aggregates import exact_median
from vitrine.operators.dedupe import latest_per_key, materialize
from vitrine.operators.windows import US
from vitrine.sources.tables import read_source

# Holidays that run a Sunday service, and optional holidays (carnival), 2022-23.
SUNDAY_HOLIDAYS = (dt.date(2022, 12, 25), dt.date(2023, 1, 1))
OPTIONAL_HOLIDAYS = (dt.date(2023, 2, 20), dt.date(2023, 2, 21), dt.date(2023, 2, 22))


def latest_trips(trips: DataFrame, columns=None) -> DataFrame:
    """The newest restatement of every trip (greatest processing time), with ``columns`` or all.

    Among restatements tied on the processing time the whole rows decide, so every report that
    takes the trips from here describes the same version of a trip.
    """
    newest = latest_per_key(trips, "id_viagem", ["datetime_processamento"])
    return newest if columns is None else newest.select(*dict.fromkeys(["id_viagem", "datetime_processamento", *columns]))


def finished_trips(trips: DataFrame, columns=()) -> DataFrame:
    """The newest version of every trip that arrived no earlier than it departed."""
    newest = latest_trips(trips, ["id_veiculo", "shape_id", "datetime_partida", "datetime_chegada", *columns])
    return newest.where(F.col("datetime_chegada").isNotNull() & (F.col("datetime_chegada") >= F.col("datetime_partida")))


def overlaps(trips: DataFrame, cell_minutes: int = 60) -> DataFrame:
    """Pairs of trips of one vehicle that each depart before the other arrives, with the time they share.

    Trips meet in the stretches of time that they touch, so a vehicle with many trips is spread over many
    tasks. A pair is reported from the stretch of its later departure alone.
    """
    cell = cell_minutes * 60 * US
    spread = trips.select("id_veiculo", "id_viagem", "datetime_partida", "datetime_chegada", F.explode(F.sequence(
        F.floor(epoch_micros("datetime_partida") / cell), F.floor(epoch_micros("datetime_chegada") / cell))).alias("trecho"))
    one, other = (spread.select("id_veiculo", "trecho", *(F.col(name).alias(f"{name}_{side}") for name in ("id_viagem", "datetime_partida", "datetime_chegada")))
                  for side in "ab")
    start, end = F.greatest("datetime_partida_a", "datetime_partida_b"), F.least("datetime_chegada_a", "datetime_chegada_b")
    return (one.join(other, ["id_veiculo", "trecho"])
            .where((F.col("id_viagem_a") < F.col("id_viagem_b")) & (F.col("datetime_partida_a") < F.col("datetime_chegada_b"))
                   & (F.col("datetime_partida_b") < F.col("datetime_chegada_a")) & (F.floor(epoch_micros(start) / cell) == F.col("trecho")))
            .select("id_veiculo", "id_viagem_a", "id_viagem_b", start.alias("inicio"), end.alias("fim"),
                    ((epoch_micros(end) - epoch_micros(start)) / (60.0 * US)).alias("minutos")))


def overlapping_vehicle_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips of one vehicle that overlap in time and would be paid twice, each pair once."""
    return overlaps(finished_trips(read_source(spark, src_dir, "viagem_completa")))


def trips_latest_version(spark: SparkSession, src_dir: str) -> DataFrame:
    """The newest restatement of every completed trip, all columns."""
    return latest_trips(read_source(spark, src_dir, "viagem_completa"))


def day_type(date_col: str, sunday_holidays=SUNDAY_HOLIDAYS,
             optional_holidays=OPTIONAL_HOLIDAYS):
    """Weekday, Saturday, Sunday or optional-holiday label of a date column."""
    d = F.col(date_col)
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return (F.when(d.isin([h.isoformat() for h in sunday_holidays]), "Domingo")
            .when(d.isin([h.isoformat() for h in optional_holidays]), "Ponto Facultativo")
            .when(dow == 7, "Sabado").when(dow == 1, "Domingo").otherwise("Dia Util"))


def classify_day_type(spark: SparkSession, src_dir: str) -> DataFrame:
    """Day type of every service date in the completed trips."""
    dates = read_source(spark, src_dir, "viagem_completa", ["data"]).distinct()
    return dates.where(F.col("data").isNotNull()).select("data", day_type("data").alias("tipo_dia"))


def service_summary(trips: DataFrame, plan: DataFrame) -> DataFrame:
    """Per planned day and line: trips run, km run and the share of planned km.

    Plan rows count once when equal; their routes, by far the longest column, are compared by digest.
    """
    routes = {"shape": F.sha2("shape", 256)} if "shape" in plan.columns else {}
    planned = (plan.withColumns(routes).distinct().groupBy("data", "servico")
               .agg(F.sum("distancia_total_planejada").alias("km_planejada")))
    run = (latest_trips(trips, ["data", "servico_informado", "distancia_planejada"])
           .groupBy("data", F.col("servico_informado").alias("servico"))
           .agg(F.count(F.lit(1)).alias("viagens"),
                F.sum("distancia_planejada").alias("km_apurada")))
    joined = planned.join(run, ["data", "servico"], "left")
    km = F.coalesce(F.col("km_apurada"), F.lit(0.0))
    return joined.select(
        "data", "servico",
        F.coalesce(F.col("viagens"), F.lit(0)).cast("bigint").alias("viagens"),
        km.alias("km_apurada"), "km_planejada",
        F.when(F.col("km_planejada") != 0, 100.0 * km / F.col("km_planejada"))
        .alias("perc_km_planejada"))


def daily_service_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips, kilometres and share of planned kilometres per planned day and line."""
    return service_summary(read_source(spark, src_dir, "viagem_completa"),
                           read_source(spark, src_dir, "viagem_planejada"))


def penalty_class(summary: DataFrame) -> DataFrame:
    """Fine class by achieved share: grave < 40 <= media < 60 <= nenhuma."""
    p = F.col("perc_km_planejada")
    cls = (F.when(p.isNull(), F.lit(None)).when(p < 40, "grave").when(p < 60, "media")
           .otherwise("nenhuma"))
    return summary.select("data", "servico", "perc_km_planejada", cls.alias("penalidade"))


def daily_penalty_class(spark: SparkSession, src_dir: str) -> DataFrame:
    """Fine class of each planned line-day by its share of planned kilometres."""
    return penalty_class(daily_service_summary(spark, src_dir))


def trip_duration_by_line(spark: SparkSession, src_dir: str) -> DataFrame:
    """Count, mean and exact median trip minutes per line and direction."""
    trips = latest_trips(read_source(spark, src_dir, "viagem_completa"),
                         ["servico_informado", "sentido", "tempo_viagem"])
    trips = materialize(trips.where(F.col("tempo_viagem").isNotNull()))
    keys = ["servico_informado", "sentido"]
    stats = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("viagens"),
                                     F.avg("tempo_viagem").alias("media_min"))
    return stats.join(exact_median(trips, keys, "tempo_viagem", name="mediana_min"), keys)


def line_headways(spark: SparkSession, src_dir: str) -> DataFrame:
    """Gaps between consecutive departures of a line and direction within a day."""
    trips = latest_trips(read_source(spark, src_dir, "viagem_completa"),
                         ["servico_informado", "sentido", "data", "datetime_partida"])
    w = Window.partitionBy("servico_informado", "sentido", "data").orderBy("datetime_partida")
    gap = (epoch_micros("datetime_partida")
           - epoch_micros(F.lag("datetime_partida").over(w))) / (60.0 * US)
    return (trips.withColumn("_gap", gap).where(F.col("_gap").isNotNull())
            .groupBy("servico_informado", "sentido", "data")
            .agg(F.count(F.lit(1)).alias("intervalos"),
                 F.avg("_gap").alias("intervalo_medio_min"),
                 F.max("_gap").alias("intervalo_max_min")))


def vehicle_daily_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips, lines, first departure and last arrival per vehicle and day."""
    trips = latest_trips(read_source(spark, src_dir, "viagem_completa"),
                         ["id_veiculo", "data", "servico_informado", "datetime_partida", "datetime_chegada"])
    return trips.groupBy("id_veiculo", "data").agg(
        F.count(F.lit(1)).alias("viagens"),
        F.count_distinct("servico_informado").alias("linhas"),
        F.min("datetime_partida").alias("primeira_partida"),
        F.max("datetime_chegada").alias("ultima_chegada"))


def subsidy_by_consortium(published: DataFrame) -> DataFrame:
    """Monthly subsidy and penalties per consortium from published subsidy days."""
    return published.groupBy(F.trunc("data", "month").alias("mes"), "consorcio").agg(
        F.count_distinct("data", "servico").alias("linhas_dia"),
        F.sum("valor_subsidio_pago").alias("subsidio"),
        F.sum("valor_penalidade").alias("penalidade"))


def subsidy_monthly_by_consortium(spark: SparkSession, src_dir: str) -> DataFrame:
    """Publishes the subsidy days over the standard runs, then reports by month."""
    from vitrine.plans.schedules import publish_subsidy_days
    return subsidy_by_consortium(publish_subsidy_days(spark, src_dir))


# Check SQL (DuckDB) of the queries above, over the source tables as views.

_LATEST_TRIPS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_viagem ORDER BY datetime_processamento DESC) AS rn
    FROM (SELECT DISTINCT * FROM viagem_completa))
  WHERE rn = 1)"""

TRIPS_LATEST_KEYS_SQL = """
SELECT id_viagem, max(datetime_processamento) AS datetime_processamento
FROM viagem_completa GROUP BY id_viagem
"""

DAY_TYPE_SQL = """
SELECT DISTINCT data,
  CASE WHEN data IN (DATE '2022-12-25', DATE '2023-01-01') THEN 'Domingo'
       WHEN data IN (DATE '2023-02-20', DATE '2023-02-21', DATE '2023-02-22') THEN 'Ponto Facultativo'
       WHEN dayofweek(data) = 6 THEN 'Sabado'
       WHEN dayofweek(data) = 0 THEN 'Domingo'
       ELSE 'Dia Util' END AS tipo_dia
FROM viagem_completa WHERE data IS NOT NULL
"""

SERVICE_SUMMARY_SQL = f"""
WITH {_LATEST_TRIPS_CTE},
planned AS (SELECT data, servico, sum(distancia_total_planejada) AS km_planejada
            FROM (SELECT DISTINCT * FROM viagem_planejada) GROUP BY data, servico),
run AS (SELECT data, servico_informado AS servico, count(*) AS viagens,
               sum(distancia_planejada) AS km_apurada FROM latest GROUP BY 1, 2)
SELECT p.data, p.servico, coalesce(r.viagens, 0) AS viagens, coalesce(r.km_apurada, 0.0) AS km_apurada,
       p.km_planejada,
       CASE WHEN p.km_planejada <> 0 THEN 100.0 * coalesce(r.km_apurada, 0.0) / p.km_planejada END
         AS perc_km_planejada
FROM planned p LEFT JOIN run r USING (data, servico)
"""

PENALTY_CLASS_SQL = f"""
SELECT data, servico, perc_km_planejada,
  CASE WHEN perc_km_planejada IS NULL THEN NULL WHEN perc_km_planejada < 40 THEN 'grave'
       WHEN perc_km_planejada < 60 THEN 'media' ELSE 'nenhuma' END AS penalidade
FROM ({SERVICE_SUMMARY_SQL})
"""

TRIP_DURATION_SQL = f"""
WITH {_LATEST_TRIPS_CTE}
SELECT servico_informado, sentido, count(*) AS viagens, avg(tempo_viagem) AS media_min,
       median(tempo_viagem) AS mediana_min
FROM latest WHERE tempo_viagem IS NOT NULL GROUP BY 1, 2
"""

LINE_HEADWAYS_SQL = f"""
WITH {_LATEST_TRIPS_CTE},
g AS (SELECT servico_informado, sentido, data,
        epoch(datetime_partida - lag(datetime_partida) OVER (
          PARTITION BY servico_informado, sentido, data ORDER BY datetime_partida)) / 60.0 AS gap
      FROM latest)
SELECT servico_informado, sentido, data, count(*) AS intervalos, avg(gap) AS intervalo_medio_min,
       max(gap) AS intervalo_max_min
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2, 3
"""

VEHICLE_DAILY_TRIPS_SQL = f"""
WITH {_LATEST_TRIPS_CTE}
SELECT id_veiculo, data, count(*) AS viagens, count(DISTINCT servico_informado) AS linhas,
       min(datetime_partida) AS primeira_partida, max(datetime_chegada) AS ultima_chegada
FROM latest GROUP BY 1, 2
"""

SUBSIDY_BY_CONSORTIUM_SQL = """
SELECT date_trunc('month', data)::DATE AS mes, consorcio, count(DISTINCT (data, servico)) AS linhas_dia,
       sum(valor_subsidio_pago) AS subsidio, sum(coalesce(valor_penalidade, 0)) AS penalidade
FROM sumario_servico_dia
WHERE data <= DATE '2023-03-31' AND NOT data BETWEEN DATE '2023-02-17' AND DATE '2023-02-22'
GROUP BY 1, 2
"""

# Check SQL (DuckDB): every two trips of a vehicle compared.
OVERLAPPING_TRIPS_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_viagem ORDER BY datetime_processamento DESC) AS rn
                          FROM (SELECT DISTINCT * FROM viagem_completa))
           WHERE rn = 1 AND datetime_chegada >= datetime_partida)
SELECT a.id_veiculo, a.id_viagem AS id_viagem_a, b.id_viagem AS id_viagem_b,
       greatest(a.datetime_partida, b.datetime_partida) AS inicio, least(a.datetime_chegada, b.datetime_chegada) AS fim,
       epoch_us(least(a.datetime_chegada, b.datetime_chegada)) / 60e6 - epoch_us(greatest(a.datetime_partida, b.datetime_partida)) / 60e6 AS minutos
FROM t a JOIN t b ON a.id_veiculo = b.id_veiculo AND a.id_viagem < b.id_viagem
     AND a.datetime_partida < b.datetime_chegada AND b.datetime_partida < a.datetime_chegada
"""
