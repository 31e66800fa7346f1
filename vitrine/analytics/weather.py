"""Weather stations: typed readings and previous-hour extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.conform import WEATHER_SPEC, conform_table
from vitrine.operators.windows import (OWN_COL, US, block_window,
                                       with_halo_blocks)
from vitrine.sources.tables import read_source


def conform_weather_text(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw weather text typed by the weather specification, one row per input row."""
    return conform_table(read_source(spark, src_dir, "meteorologia_bruta"), WEATHER_SPEC)


def previous_hour_extremes(typed: DataFrame) -> DataFrame:
    """Min and max temperature and humidity of the station in ``[t - 1 h, t)``."""
    rows = typed.where(F.col("data_hora").isNotNull()).select(
        "id_estacao", "data_hora", "temperatura", "umidade").distinct()
    blocks = with_halo_blocks(rows, "data_hora", 3600, block_seconds=86400)
    frame = block_window(["id_estacao"]).rangeBetween(-3600 * US, -1)
    out = blocks.select(
        "id_estacao", "data_hora", OWN_COL,
        F.min("temperatura").over(frame).alias("temperatura_min_1h"),
        F.max("temperatura").over(frame).alias("temperatura_max_1h"),
        F.min("umidade").over(frame).alias("umidade_min_1h"),
        F.max("umidade").over(frame).alias("umidade_max_1h"))
    return out.where(F.col(OWN_COL)).drop(OWN_COL).distinct()


def weather_previous_hour_extremes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Previous-hour temperature and humidity extremes at every typed reading."""
    return previous_hour_extremes(conform_weather_text(spark, src_dir))


def weather_station_daily(spark: SparkSession, src_dir: str) -> DataFrame:
    """Daily temperature range and mean, and total rain, per weather station.

    Built on the typed readings; repeated readings count once and readings
    without a time are left out.
    """
    typed = conform_weather_text(spark, src_dir).where(F.col("data_hora").isNotNull()).distinct()
    return typed.groupBy("id_estacao", F.to_date("data_hora").alias("data")).agg(
        F.min("temperatura").alias("temperatura_min"), F.max("temperatura").alias("temperatura_max"),
        F.avg("temperatura").alias("temperatura_media"), F.sum("precipitacao").alias("precipitacao_total"),
        F.count(F.lit(1)).alias("leituras"))


SENSOR_VARIABLES = ("temperatura", "umidade", "pressao", "velocidade_vento")
# A steady series exceeds this in one of twenty cases.
SHIFT_THRESHOLD = 1.36


def level_shifts(typed: DataFrame, variables: tuple[str, ...] = SENSOR_VARIABLES, threshold: float = SHIFT_THRESHOLD) -> DataFrame:
    """The last day before the most likely shift of each sensor's level, and whether it is a shift.

    Readings are reduced to daily means, whose sums and counts add up over tasks; only these
    few rows are put in order. The deviations from the overall mean are summed up day by day: where that
    sum is farthest from zero, the level before differs most from the level after. Repeated readings count
    once; sensors with fewer than two days or without any variation are left out.
    """
    readings = typed.where(F.col("data_hora").isNotNull()).distinct()
    values = readings.select("id_estacao", F.to_date("data_hora").alias("dia"), *(F.col(name).cast("double").alias(name) for name in variables))
    days = (values.unpivot(["id_estacao", "dia"], list(variables), "variavel", "valor").where("valor IS NOT NULL")
            .groupBy("id_estacao", "variavel", "dia").agg(F.avg("valor").alias("media")))
    sensor = Window.partitionBy("id_estacao", "variavel")
    upto = sensor.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    after = sensor.orderBy("dia").rowsBetween(1, Window.unboundedFollowing)
    placed = days.select(
        "*", F.avg("media").over(sensor).alias("nivel"), F.stddev_pop("media").over(sensor).alias("desvio"), F.count("*").over(sensor).alias("dias"),
        F.avg("media").over(upto).alias("media_antes"), F.avg("media").over(after).alias("media_depois"))
    summed = placed.withColumn("soma", F.abs(F.sum(F.col("media") - F.col("nivel")).over(upto))).where("media_depois IS NOT NULL AND desvio > 0")
    farthest = F.struct("soma", (-F.unix_date("dia")).alias("mais_cedo"), "dia", "media_antes", "media_depois", "desvio", "dias")
    best = summed.groupBy("id_estacao", "variavel").agg(F.max(farthest).alias("m"))
    statistic = F.col("m.soma") / (F.col("m.desvio") * F.sqrt("m.dias"))
    return best.select("id_estacao", "variavel", F.col("m.dia").alias("ultimo_dia"), "m.media_antes", "m.media_depois",
                       statistic.alias("estatistica"), (statistic > threshold).alias("mudanca"))


def sensor_shift_points(spark: SparkSession, src_dir: str) -> DataFrame:
    """The day on which each weather sensor's level shifted, to find sensors that were moved, replaced or drift."""
    return level_shifts(conform_weather_text(spark, src_dir))


# Check SQL (DuckDB): the weather text typed by the weather specification.
CONFORM_WEATHER_SQL = """
WITH t AS (SELECT *, regexp_extract(trim(data_hora),
    '^(\\d{4})-(\\d{1,2})-(\\d{1,2}) (\\d{1,2}):(\\d{1,2}):(\\d{1,2})$',
    ['y', 'mo', 'd', 'h', 'mi', 's']) AS dh FROM meteorologia_bruta)
SELECT
  regexp_replace(id_estacao, '\\.0$', '') AS id_estacao,
  CASE WHEN dh.y <> '' THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(dh.y AS INT),
       TRY_CAST(dh.mo AS INT), TRY_CAST(dh.d AS INT), TRY_CAST(dh.h AS INT), TRY_CAST(dh.mi AS INT),
       TRY_CAST(dh.s AS INT)) AS TIMESTAMP) END AS data_hora,
  CASE WHEN regexp_matches(trim(temperatura), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN TRY_CAST(trim(temperatura) AS DOUBLE) END AS temperatura,
  CASE WHEN regexp_matches(trim(regexp_replace(umidade, '\\.0$', '')), '^[+-]?\\d+$')
       THEN TRY_CAST(trim(regexp_replace(umidade, '\\.0$', '')) AS BIGINT) END AS umidade,
  CASE WHEN regexp_matches(trim(pressao), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN TRY_CAST(trim(pressao) AS DOUBLE) END AS pressao,
  CASE WHEN regexp_matches(trim(regexp_replace(velocidade_vento, '\\.0$', '')), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN TRY_CAST(trim(regexp_replace(velocidade_vento, '\\.0$', '')) AS DOUBLE) END AS velocidade_vento,
  CASE WHEN regexp_matches(trim(direcao_vento), '^[+-]?\\d+$')
       THEN TRY_CAST(trim(direcao_vento) AS BIGINT) END AS direcao_vento,
  CASE WHEN regexp_matches(trim(chuva), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN TRY_CAST(trim(chuva) AS DOUBLE) END AS precipitacao,
  CASE WHEN regexp_matches(trim(regexp_replace(id_sensor, '\\.0$', '')), '^[+-]?\\d+$')
       THEN TRY_CAST(trim(regexp_replace(id_sensor, '\\.0$', '')) AS BIGINT) END AS id_sensor,
  geometria
FROM t
"""

PREVIOUS_HOUR_EXTREMES_SQL = f"""
WITH typed AS (SELECT DISTINCT id_estacao, data_hora, temperatura, umidade FROM ({CONFORM_WEATHER_SQL})
               WHERE data_hora IS NOT NULL)
SELECT DISTINCT a.id_estacao, a.data_hora,
  (SELECT min(b.temperatura) FROM typed b WHERE b.id_estacao = a.id_estacao
     AND b.data_hora >= a.data_hora - INTERVAL 60 MINUTES AND b.data_hora < a.data_hora) AS temperatura_min_1h,
  (SELECT max(b.temperatura) FROM typed b WHERE b.id_estacao = a.id_estacao
     AND b.data_hora >= a.data_hora - INTERVAL 60 MINUTES AND b.data_hora < a.data_hora) AS temperatura_max_1h,
  (SELECT min(b.umidade) FROM typed b WHERE b.id_estacao = a.id_estacao
     AND b.data_hora >= a.data_hora - INTERVAL 60 MINUTES AND b.data_hora < a.data_hora) AS umidade_min_1h,
  (SELECT max(b.umidade) FROM typed b WHERE b.id_estacao = a.id_estacao
     AND b.data_hora >= a.data_hora - INTERVAL 60 MINUTES AND b.data_hora < a.data_hora) AS umidade_max_1h
FROM typed a
"""

WEATHER_STATION_DAILY_SQL = f"""
SELECT id_estacao, CAST(data_hora AS DATE) AS data, min(temperatura) AS temperatura_min,
  max(temperatura) AS temperatura_max, avg(temperatura) AS temperatura_media,
  sum(precipitacao) AS precipitacao_total, count(*) AS leituras
FROM (SELECT DISTINCT * FROM ({CONFORM_WEATHER_SQL})) WHERE data_hora IS NOT NULL GROUP BY 1, 2
"""

SENSOR_SHIFTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({CONFORM_WEATHER_SQL}) WHERE data_hora IS NOT NULL),
v AS (SELECT id_estacao, CAST(data_hora AS DATE) AS dia, variavel, valor FROM (
        SELECT id_estacao, data_hora, unnest(['temperatura', 'umidade', 'pressao', 'velocidade_vento']) AS variavel,
               unnest([temperatura, umidade::DOUBLE, pressao, velocidade_vento]) AS valor FROM r) WHERE valor IS NOT NULL),
d AS (SELECT id_estacao, variavel, dia, avg(valor) AS x FROM v GROUP BY ALL),
l AS (SELECT id_estacao, variavel, list(x ORDER BY dia) AS xs, list(dia ORDER BY dia) AS dias, avg(x) AS m, stddev_pop(x) AS s, count(*) AS n
      FROM d GROUP BY ALL HAVING count(*) >= 2 AND stddev_pop(x) > 0),
k AS (SELECT *, unnest(range(1, n)) AS k FROM l),
c AS (SELECT *, abs(list_sum(xs[1:k]) - k * m) AS sk FROM k),
b AS (SELECT *, row_number() OVER (PARTITION BY id_estacao, variavel ORDER BY round(sk, 9) DESC, k) AS rn FROM c)
SELECT id_estacao, variavel, dias[k] AS ultimo_dia, list_avg(xs[1:k]) AS media_antes, list_avg(xs[k + 1:]) AS media_depois,
       sk / (s * sqrt(n)) AS estatistica, sk / (s * sqrt(n)) > 1.36 AS mudanca FROM b WHERE rn = 1
"""
