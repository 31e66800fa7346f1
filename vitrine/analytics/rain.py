"""Rain gauges: de-duplication, accumulations, episodes, alerts and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros, instant, ntz
from vitrine.operators.dedupe import materialize
from vitrine.operators.windows import US, rolling_sums
from vitrine.plans.views import rain_view, satellite_view
from vitrine.session import new_run_folder
from vitrine.sinks.targets import Target, replace
from vitrine.sources.tables import read_source

# Accumulation spans of the published rain tables, in seconds.
ROLLING_SPANS = {
    "acumulado_chuva_15_min": 15 * 60,
    "acumulado_chuva_1_h": 3600,
    "acumulado_chuva_4_h": 4 * 3600,
    "acumulado_chuva_24_h": 24 * 3600,
    "acumulado_chuva_96_h": 96 * 3600,
}
COMPLETE_SPANS = {f"acumulado_chuva_{name}": seconds for name, seconds in (
    ("15_min", 15 * 60), *((f"{hours}_h", hours * 3600) for hours in (1, 3, 4, 6, 12, 24, 48, 72, 96)))}
HEAVY_RAIN_MM_PER_H = 10.0
EPISODE_BREAK_MINUTES = 60
REPORT_INSTANT = dt.datetime(2023, 4, 1, 0, 0)
# Half the satellite grid step: a gauge belongs to the cell whose centre is this close.
CELL_HALF_WIDTH_DEG = 0.02


def kept_readings(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per reading key (newest transmission) with its instant ``instante``."""
    kept = rain_view(read_source(spark, src_dir, "leitura_chuva"), None)
    return kept.withColumn("instante", instant("data_particao", "horario"))


def dedupe_rain_readings(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per reading key: its newest transmission, unchanged."""
    return rain_view(read_source(spark, src_dir, "leitura_chuva"), None)


def rain_rolling_totals(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rain per gauge over the last 15 min, 1, 4, 24 and 96 h at every reading."""
    kept = kept_readings(spark, src_dir).select(
        "primary_key", "id_estacao", "instante", F.col("acumulado_chuva_15_min").alias("_v"))
    return rolling_sums(kept, ["id_estacao"], "instante", "_v", ROLLING_SPANS).select(
        "primary_key", "id_estacao", "instante", *ROLLING_SPANS)


def rain_month_to_date(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rain accumulated since 00:00 on the 1st of the reading's month."""
    kept = kept_readings(spark, src_dir)
    w = (Window.partitionBy("id_estacao", F.trunc("instante", "month"))
         .orderBy(epoch_micros("instante")).rangeBetween(Window.unboundedPreceding, 0))
    return kept.select("primary_key", "id_estacao", "instante",
                       F.sum("acumulado_chuva_15_min").over(w).alias("acumulado_chuva_mes"))


def complete_rain_table(spark: SparkSession, src_dir: str) -> DataFrame:
    """Publish every current reading with its rain over all published spans and the month."""
    kept = kept_readings(spark, src_dir).withColumnRenamed("acumulado_chuva_15_min", "_v")
    month = (Window.partitionBy("id_estacao", F.trunc("instante", "month"))
             .orderBy(epoch_micros("instante")).rangeBetween(Window.unboundedPreceding, 0))
    table = rolling_sums(kept, ["id_estacao"], "instante", "_v", COMPLETE_SPANS).select(
        "primary_key", "id_estacao", "data_particao", F.date_format("instante", "HH:mm:ss").alias("horario"),
        *COMPLETE_SPANS, F.sum("_v").over(month).alias("acumulado_chuva_mes"))
    target = Target(f"{new_run_folder(spark, 'rain_table')}/taxa_precipitacao_completa", "data_particao", "month")
    replace(target, table)
    return target.read(spark, table.schema)


def rain_hourly_by_station(spark: SparkSession, src_dir: str) -> DataFrame:
    """Total rain and valid readings per gauge and clock hour."""
    kept = kept_readings(spark, src_dir)
    return kept.groupBy("id_estacao", F.date_trunc("hour", "instante").alias("hora")).agg(
        F.sum("acumulado_chuva_15_min").alias("chuva_mm"),
        F.count("acumulado_chuva_15_min").alias("leituras"))


def rain_episodes(spark: SparkSession, src_dir: str,
                  break_minutes: int = EPISODE_BREAK_MINUTES) -> DataFrame:
    """Runs of rainy readings separated by more than ``break_minutes`` without rain.

    Episodes are numbered without a window over a gauge's whole history: the
    readings are split by gauge and day, the previous rainy instant of a
    day's first reading comes from one summary row per gauge-day, and the
    number of episodes started on earlier days is a running sum over those
    summary rows.
    """
    wet = (kept_readings(spark, src_dir).where(F.col("acumulado_chuva_15_min") > 0)
           .select("id_estacao", "instante", F.col("acumulado_chuva_15_min").alias("v"))
           .withColumn("_day", F.to_date("instante")))
    wet = materialize(wet)
    w_day = Window.partitionBy("id_estacao", "_day").orderBy("instante")
    wet = wet.withColumn("_prev", F.lag("instante").over(w_day))
    days = wet.groupBy("id_estacao", "_day").agg(F.max("instante").alias("_last"))
    w_st = Window.partitionBy("id_estacao").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last").over(w_st))
    wet = wet.join(days.select("id_estacao", "_day", "_prev_day_last"), ["id_estacao", "_day"])
    prev = F.coalesce("_prev", "_prev_day_last")
    gap_us = epoch_micros("instante") - epoch_micros(prev)
    wet = wet.withColumn("_start", (prev.isNull() | (gap_us > break_minutes * 60 * US)).cast("int"))
    wet = wet.withColumn("_local", F.sum("_start").over(
        w_day.rowsBetween(Window.unboundedPreceding, 0)))
    starts = wet.groupBy("id_estacao", "_day").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        w_st.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wet = wet.join(starts.select("id_estacao", "_day", "_offset"), ["id_estacao", "_day"])
    wet = wet.withColumn("_episode", F.col("_offset") + F.col("_local"))
    return wet.groupBy("id_estacao", "_episode").agg(
        F.min("instante").alias("inicio"), F.max("instante").alias("fim"),
        F.sum("v").alias("total_mm"), F.max("v").alias("pico_15_min"),
        F.count(F.lit(1)).alias("leituras")).drop("_episode")


def heavy_rain_alerts(spark: SparkSession, src_dir: str,
                      threshold: float = HEAVY_RAIN_MM_PER_H) -> DataFrame:
    """Gauge-days whose one-hour total reached ``threshold`` mm at some reading."""
    kept = kept_readings(spark, src_dir).select(
        "id_estacao", "instante", F.col("acumulado_chuva_15_min").alias("_v"))
    hourly = rolling_sums(kept, ["id_estacao"], "instante", "_v", {"_1h": 3600})
    return (hourly.groupBy("id_estacao", F.to_date("instante").alias("data"))
            .agg(F.max("_1h").alias("max_1h"),
                 (15 * F.count_if(F.col("_1h") >= threshold)).cast("bigint").alias("minutos_alerta"))
            .where(F.col("max_1h") >= threshold))


def rain_station_freshness(spark: SparkSession, src_dir: str,
                           as_of: dt.datetime = REPORT_INSTANT) -> DataFrame:
    """Last reading, volume and silence of every rain station, silent ones included."""
    kept = kept_readings(spark, src_dir)
    per_day = kept.groupBy("id_estacao", F.to_date("instante").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("acumulado_chuva_15_min").isNotNull(), F.col("instante"))).alias("_last"))
    per_station = per_day.groupBy("id_estacao").agg(
        F.max("_last").alias("ultima_leitura"), F.sum("_n").alias("leituras"),
        F.count(F.lit(1)).alias("dias_com_dados"))
    stations = read_source(spark, src_dir, "estacao", ["id_estacao", "rede"]).where(
        F.col("rede") == "pluviometrica").select("id_estacao")
    out = stations.join(per_station, "id_estacao", "left")
    silence = (epoch_micros(ntz(as_of)) - epoch_micros("ultima_leitura")) / (3600.0 * US)
    return out.select("id_estacao", "ultima_leitura",
                      F.coalesce("leituras", F.lit(0)).cast("bigint").alias("leituras"),
                      F.coalesce("dias_com_dados", F.lit(0)).cast("bigint").alias("dias_com_dados"),
                      silence.alias("horas_sem_dados"))


def rain_quantiles_approx(spark: SparkSession, src_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of rainy readings per gauge."""
    wet = kept_readings(spark, src_dir).where(F.col("acumulado_chuva_15_min") > 0)
    q = F.percentile_approx("acumulado_chuva_15_min", [0.5, 0.9, 0.99], accuracy)
    return (wet.groupBy("id_estacao").agg(F.count(F.lit(1)).alias("positivas"), q.alias("_q"))
            .select("id_estacao", "positivas", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def station_cells(stations: DataFrame, cells: DataFrame,
                  half_width: float = CELL_HALF_WIDTH_DEG) -> DataFrame:
    """The satellite cell of each station: centre within ``half_width`` in both axes.

    Cells are bucketed on a ``half_width`` grid and each station probes only
    the 3 x 3 buckets around it, so the match is an equi-join on bucket keys;
    the nearest qualifying centre wins, then the smaller latitude, longitude.
    """
    b = half_width
    cells = cells.select("latitude", "longitude",
                         F.floor(F.col("latitude") / b).alias("_bl"),
                         F.floor(F.col("longitude") / b).alias("_bo"))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    probe = (stations
             .withColumn("_bl", F.explode(F.transform(offsets, lambda o: F.floor(F.col("lat") / b) + o)))
             .withColumn("_bo", F.explode(F.transform(offsets, lambda o: F.floor(F.col("lon") / b) + o))))
    cand = probe.join(cells, ["_bl", "_bo"]).where(
        (F.abs(F.col("latitude") - F.col("lat")) <= b) & (F.abs(F.col("longitude") - F.col("lon")) <= b))
    d2 = F.pow(F.col("latitude") - F.col("lat"), 2) + F.pow(F.col("longitude") - F.col("lon"), 2)
    best = cand.groupBy("id_estacao").agg(F.min(F.struct(d2.alias("d"), "latitude", "longitude")).alias("_c"))
    return best.select("id_estacao", "_c.latitude", "_c.longitude")


def gauge_vs_satellite_hourly(spark: SparkSession, src_dir: str) -> DataFrame:
    """Hourly gauge rain next to the satellite estimate of the gauge's cell."""
    kept = kept_readings(spark, src_dir)
    gauge = (kept.where(F.col("acumulado_chuva_15_min").isNotNull())
             .groupBy("id_estacao", F.date_trunc("hour", "instante").alias("hora"))
             .agg(F.sum("acumulado_chuva_15_min").alias("chuva_pluviometro")))
    images = satellite_view(read_source(spark, src_dir, "celula_satelite"), None)
    images = materialize(images.select("latitude", "longitude", "rrqpe",
                                       instant("data_particao", "horario").alias("instante")))
    sat = (images.where(F.col("rrqpe").isNotNull())
           .groupBy("latitude", "longitude", F.date_trunc("hour", "instante").alias("hora"))
           .agg(F.avg("rrqpe").alias("chuva_satelite")))
    stations = (read_source(spark, src_dir, "estacao", ["id_estacao", "rede", "latitude", "longitude"])
                .where(F.col("rede") == "pluviometrica")
                .select("id_estacao", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    cells = images.select("latitude", "longitude").distinct()
    mapping = station_cells(stations, cells)
    located = gauge.join(mapping, "id_estacao")
    return located.join(sat, ["latitude", "longitude", "hora"]).select(
        "id_estacao", "hora", "latitude", "longitude", "chuva_pluviometro", "chuva_satelite")


# Check SQL (DuckDB) of the queries above, over the source tables as views.

_KEPT_READINGS_CTE = """
kept AS (
  SELECT * EXCLUDE (rn),
    data_particao + to_seconds(CAST(split_part(horario, ':', 1) AS INT) * 3600
      + CAST(split_part(horario, ':', 2) AS INT) * 60 + CAST(split_part(horario, ':', 3) AS DOUBLE))
      AS instante
  FROM (SELECT *, row_number() OVER (PARTITION BY primary_key
          ORDER BY data_carga DESC, acumulado_chuva_15_min DESC NULLS LAST) AS rn FROM leitura_chuva)
  WHERE rn = 1)"""

DEDUPE_KEYS_SQL = """
SELECT DISTINCT primary_key FROM leitura_chuva
"""

ROLLING_TOTALS_SQL = f"""
WITH {_KEPT_READINGS_CTE}
SELECT primary_key, id_estacao, instante,
  sum(acumulado_chuva_15_min) OVER (w RANGE BETWEEN INTERVAL '899999 microseconds' PRECEDING AND CURRENT ROW)
    AS acumulado_chuva_15_min,
  sum(acumulado_chuva_15_min) OVER (w RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW)
    AS acumulado_chuva_1_h,
  sum(acumulado_chuva_15_min) OVER (w RANGE BETWEEN INTERVAL '14399999999 microseconds' PRECEDING AND CURRENT ROW)
    AS acumulado_chuva_4_h,
  sum(acumulado_chuva_15_min) OVER (w RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
    AS acumulado_chuva_24_h,
  sum(acumulado_chuva_15_min) OVER (w RANGE BETWEEN INTERVAL '345599999999 microseconds' PRECEDING AND CURRENT ROW)
    AS acumulado_chuva_96_h
FROM kept WINDOW w AS (PARTITION BY id_estacao ORDER BY instante)
"""

MONTH_TO_DATE_SQL = f"""
WITH {_KEPT_READINGS_CTE}
SELECT primary_key, id_estacao, instante,
  sum(acumulado_chuva_15_min) OVER (PARTITION BY id_estacao, date_trunc('month', instante)
    ORDER BY instante RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acumulado_chuva_mes
FROM kept
"""

HOURLY_BY_STATION_SQL = f"""
WITH {_KEPT_READINGS_CTE}
SELECT id_estacao, date_trunc('hour', instante) AS hora, sum(acumulado_chuva_15_min) AS chuva_mm,
       count(acumulado_chuva_15_min) AS leituras
FROM kept GROUP BY 1, 2
"""

EPISODES_SQL = f"""
WITH {_KEPT_READINGS_CTE},
wet AS (SELECT id_estacao, instante, acumulado_chuva_15_min AS v,
          lag(instante) OVER (PARTITION BY id_estacao ORDER BY instante) AS prev
        FROM kept WHERE acumulado_chuva_15_min > 0),
flagged AS (SELECT *, sum(CASE WHEN prev IS NULL OR instante - prev > INTERVAL 60 MINUTES THEN 1 ELSE 0 END)
              OVER (PARTITION BY id_estacao ORDER BY instante ROWS UNBOUNDED PRECEDING) AS ep FROM wet)
SELECT id_estacao, min(instante) AS inicio, max(instante) AS fim, sum(v) AS total_mm,
       max(v) AS pico_15_min, count(*) AS leituras
FROM flagged GROUP BY id_estacao, ep
"""

HEAVY_RAIN_SQL = f"""
WITH {_KEPT_READINGS_CTE},
h AS (SELECT id_estacao, instante,
        sum(acumulado_chuva_15_min) OVER (PARTITION BY id_estacao ORDER BY instante
          RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW) AS t1h
      FROM kept)
SELECT id_estacao, CAST(instante AS DATE) AS data, max(t1h) AS max_1h,
       15 * count(*) FILTER (WHERE t1h >= 10) AS minutos_alerta
FROM h GROUP BY 1, 2 HAVING max(t1h) >= 10
"""

STATION_FRESHNESS_SQL = f"""
WITH {_KEPT_READINGS_CTE},
agg AS (SELECT id_estacao, max(instante) FILTER (WHERE acumulado_chuva_15_min IS NOT NULL) AS ultima_leitura,
               count(*) AS leituras, count(DISTINCT CAST(instante AS DATE)) AS dias_com_dados
        FROM kept GROUP BY 1)
SELECT e.id_estacao, a.ultima_leitura, coalesce(a.leituras, 0) AS leituras,
       coalesce(a.dias_com_dados, 0) AS dias_com_dados,
       epoch(TIMESTAMP '2023-04-01 00:00:00' - a.ultima_leitura) / 3600.0 AS horas_sem_dados
FROM estacao e LEFT JOIN agg a USING (id_estacao) WHERE e.rede = 'pluviometrica'
"""

GAUGE_VS_SATELLITE_SQL = f"""
WITH {_KEPT_READINGS_CTE},
images AS (
  SELECT *, data_particao + to_seconds(CAST(split_part(horario, ':', 1) AS INT) * 3600
      + CAST(split_part(horario, ':', 2) AS INT) * 60 + CAST(split_part(horario, ':', 3) AS DOUBLE)) AS instante
  FROM (SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY data_carga DESC, rrqpe DESC NULLS LAST) AS rn
        FROM celula_satelite) WHERE rn = 1),
cells AS (SELECT DISTINCT latitude, longitude FROM images),
st AS (SELECT id_estacao, latitude AS lat, longitude AS lon FROM estacao WHERE rede = 'pluviometrica'),
cand AS (SELECT st.id_estacao, c.latitude, c.longitude,
           row_number() OVER (PARTITION BY st.id_estacao ORDER BY
             pow(c.latitude - st.lat, 2) + pow(c.longitude - st.lon, 2), c.latitude, c.longitude) AS rn
         FROM st JOIN cells c ON abs(c.latitude - st.lat) <= 0.02 AND abs(c.longitude - st.lon) <= 0.02),
map AS (SELECT id_estacao, latitude, longitude FROM cand WHERE rn = 1),
gauge AS (SELECT id_estacao, date_trunc('hour', instante) AS hora, sum(acumulado_chuva_15_min) AS chuva_pluviometro
          FROM kept WHERE acumulado_chuva_15_min IS NOT NULL GROUP BY 1, 2),
sat AS (SELECT latitude, longitude, date_trunc('hour', instante) AS hora, avg(rrqpe) AS chuva_satelite
        FROM images WHERE rrqpe IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.id_estacao, g.hora, m.latitude, m.longitude, g.chuva_pluviometro, s.chuva_satelite
FROM gauge g JOIN map m USING (id_estacao) JOIN sat s ON s.latitude = m.latitude
  AND s.longitude = m.longitude AND s.hora = g.hora
"""
