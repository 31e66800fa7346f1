"""Service tickets: deadlines, status history, backlog, demand and resolution."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros, ntz, shifted
from vitrine.functions.geo import haversine_m
from vitrine.functions.text import normalised_text
from vitrine.operators.aggregates import exact_median
from vitrine.operators.dedupe import materialize
from vitrine.operators.windows import US
from vitrine.plans.views import incidents_view, tickets_view
from vitrine.sources.tables import read_source

REPORT_INSTANT = dt.datetime(2023, 4, 1, 0, 0)
BACKLOG_FIRST_MONTH = dt.date(2022, 12, 1)
BACKLOG_LAST_MONTH = dt.date(2023, 3, 1)
# Ticket type of drainage requests and incident kinds that mean flooding.
DRAINAGE_TYPE = "DR"
FLOOD_KINDS = ("Alagamento", "Bolsão d'água")
FLOOD_RADIUS_M = 1000.0
FLOOD_LAG_HOURS = 24


def current_tickets(spark: SparkSession, src_dir: str, columns=None) -> DataFrame:
    """Newest extraction of every ticket, narrowed to ``columns`` when given."""
    return tickets_view(read_source(spark, src_dir, "chamado"), None, columns)


def deadlines(tickets: DataFrame, as_of: dt.datetime = REPORT_INSTANT) -> DataFrame:
    """Target completion time and whether it was met.

    The deadline counts from diagnosis when ``prazo_tipo`` is ``D``, else from
    opening, in calendar days (``D``) or hours (``H``).
    """
    start = F.when(F.col("prazo_tipo") == "D", F.col("data_real_diagnostico")).otherwise(F.col("data_inicio"))
    hours = F.col("prazo_unidade") == "H"
    days = F.when(hours, F.floor(F.col("tempo_prazo") / 24)).when(F.col("prazo_unidade") == "D", F.col("tempo_prazo"))
    rest = F.when(hours, F.pmod("tempo_prazo", F.lit(24)) * 3600).otherwise(0)
    target = shifted(start.cast("timestamp_ntz"), days, rest)
    t = F.col("data_alvo_finalizacao")
    fim = F.col("data_fim")
    met = (F.when(fim <= t, "Sim")
           .when(fim > t, "Nao")
           .when(fim.isNull() & (t < ntz(as_of)), "Nao"))
    return (tickets.select("id_chamado", "data_fim", target.cast("timestamp_ntz").alias("data_alvo_finalizacao"))
            .select("id_chamado", "data_alvo_finalizacao", met.alias("dentro_prazo")))


def ticket_deadlines(spark: SparkSession, src_dir: str) -> DataFrame:
    """Target completion time and whether it was met, per ticket."""
    return deadlines(current_tickets(spark, src_dir, [
        "prazo_tipo", "prazo_unidade", "tempo_prazo", "data_real_diagnostico", "data_inicio", "data_fim"]))


def status_history(extractions: DataFrame) -> DataFrame:
    """Validity-dated versions of each ticket's status and situation.

    A version starts at the first extraction and whenever status or situation
    differ from the previous extraction (NULL compared as a value); the
    previous version closes when the next one starts.
    """
    ext = extractions.select("id_chamado", "data_extracao", "status", "situacao").distinct()
    w = Window.partitionBy("id_chamado").orderBy("data_extracao")
    prev_s, prev_x = F.lag("status").over(w), F.lag("situacao").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev_s.eqNullSafe(F.col("status")) | ~prev_x.eqNullSafe(F.col("situacao"))
    versions = ext.withColumn("_new", changed).where(F.col("_new"))
    nxt = F.lead("data_extracao").over(Window.partitionBy("id_chamado").orderBy("data_extracao"))
    return versions.select(
        "id_chamado", F.col("data_extracao").alias("valido_de"), nxt.alias("valido_ate"),
        "status", "situacao").withColumn("atual", F.col("valido_ate").isNull())


def ticket_status_history(spark: SparkSession, src_dir: str) -> DataFrame:
    """Validity-dated status and situation versions of every ticket."""
    return status_history(read_source(spark, src_dir, "chamado"))


def monthly_backlog(tickets: DataFrame, first_month: dt.date = BACKLOG_FIRST_MONTH,
                    last_month: dt.date = BACKLOG_LAST_MONTH) -> DataFrame:
    """Open tickets per unit at each month end.

    A ticket is open at the end of month M when it started before the next
    month began and had not closed by then; each ticket expands only into the
    report months in which it was open.
    """
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    opened = F.trunc(F.col("data_inicio"), "month")
    closed = F.add_months(F.trunc(F.col("data_fim"), "month"), -1)
    lo = F.greatest(opened, first)
    hi = F.least(F.coalesce(closed, last), last)
    t = tickets.where(F.col("data_inicio").isNotNull())
    months = t.select("id_unidade_organizacional",
                      F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
                                .otherwise(F.array().cast("array<date>"))).alias("mes"))
    return months.groupBy("id_unidade_organizacional", "mes").agg(F.count(F.lit(1)).alias("abertos"))


def ticket_monthly_backlog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Open tickets per organisational unit at each report month end."""
    return monthly_backlog(current_tickets(spark, src_dir,
                                           ["id_unidade_organizacional", "data_inicio", "data_fim"]))


def top_subtypes(tickets: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most requested subtypes per month, spelling variants merged.

    Counts are taken per raw spelling first, so the text normalisation runs on
    the few distinct spellings only.
    """
    raw = (tickets.where(F.col("data_inicio").isNotNull())
           .groupBy(F.trunc("data_inicio", "month").alias("mes"), "subtipo")
           .agg(F.count(F.lit(1)).alias("n")))
    merged = (raw.withColumn("subtipo", normalised_text("subtipo"))
              .groupBy("mes", "subtipo").agg(F.sum("n").alias("chamados")))
    w = Window.partitionBy("mes").orderBy(F.col("chamados").desc(), F.col("subtipo").asc_nulls_last())
    return (merged.withColumn("posicao", F.row_number().over(w).cast("bigint"))
            .where(F.col("posicao") <= top)
            .select("mes", "posicao", "subtipo", "chamados"))


def ticket_top_subtypes(spark: SparkSession, src_dir: str) -> DataFrame:
    """The five most requested subtypes per month, spelling variants merged."""
    return top_subtypes(current_tickets(spark, src_dir, ["data_inicio", "subtipo"]))


def ticket_resolution_hours(spark: SparkSession, src_dir: str) -> DataFrame:
    """Count, mean and exact median of hours to close, per ticket type (see ``exact_median``)."""
    t = current_tickets(spark, src_dir, ["id_tipo", "status", "data_inicio", "data_fim"]).where(
        (F.col("status") == "Fechado") & F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull())
    hours = (epoch_micros("data_fim") - epoch_micros("data_inicio")) / (3600.0 * US)
    t = materialize(t.select("id_tipo", hours.alias("_h")))
    stats = t.groupBy("id_tipo").agg(F.count(F.lit(1)).alias("fechados"), F.avg("_h").alias("media_horas"))
    return stats.join(exact_median(t, ["id_tipo"], "_h", name="mediana_horas"), "id_tipo")


def _lon_cells(lat_col, radius_m: float, cell_deg: float):
    """How many longitude cells a radius spans at the given latitude."""
    metres_per_deg = 111_320.0 * F.cos(F.radians(F.least(F.abs(lat_col) + F.lit(0.1), F.lit(89.9))))
    return F.ceil(F.lit(radius_m) / metres_per_deg / cell_deg).cast("int")


def near_in_space_and_time(tickets: DataFrame, incidents: DataFrame, radius_m: float,
                           lag_hours: float, cell_deg: float = 0.01) -> DataFrame:
    """Ticket-incident pairs within ``radius_m`` and ``lag_hours`` after the incident.

    Tickets are keyed by day and a grid cell; each incident is copied to the
    days and the neighbouring cells its radius and time span reach, so only
    nearby candidates meet in the equi-join before the exact test.
    """
    lat_cells = int(math.ceil(radius_m / 110_540.0 / cell_deg))
    days = int(math.ceil(lag_hours / 24.0))
    tk = tickets.select(
        "id_chamado", F.col("data_inicio").alias("t_inicio"),
        F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"),
        F.to_date("data_inicio").alias("_d"),
        F.floor(F.col("latitude") / cell_deg).alias("_cy"),
        F.floor(F.col("longitude") / cell_deg).alias("_cx"))
    lon_cells = _lon_cells(F.col("latitude"), radius_m, cell_deg)
    inc = incidents.select(
        "id_evento", F.col("data_inicio").alias("i_inicio"),
        F.col("latitude").alias("i_lat"), F.col("longitude").alias("i_lon"),
        F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_dd"),
        F.floor(F.col("latitude") / cell_deg).alias("_icy"),
        F.floor(F.col("longitude") / cell_deg).alias("_icx"),
        lon_cells.alias("_k"))
    inc = (inc.withColumn("_d", F.date_add(F.to_date("i_inicio"), F.col("_dd")))
           .withColumn("_cy", F.explode(F.sequence(F.col("_icy") - lat_cells, F.col("_icy") + lat_cells)))
           .withColumn("_cx", F.explode(F.sequence(F.col("_icx") - F.col("_k"), F.col("_icx") + F.col("_k")))))
    pairs = tk.join(inc, ["_d", "_cy", "_cx"])
    dist = haversine_m("t_lat", "t_lon", "i_lat", "i_lon")
    after = (epoch_micros("t_inicio") - epoch_micros("i_inicio")) / (3600.0 * US)
    return (pairs.select("id_chamado", "id_evento", dist.alias("distancia_m"), after.alias("horas_depois"))
            .where((F.col("distancia_m") <= radius_m) & (F.col("horas_depois") >= 0)
                   & (F.col("horas_depois") <= lag_hours)))


def floods_of_tickets(tickets: DataFrame, incidents: DataFrame) -> DataFrame:
    """Pairs of drainage tickets and flooding incidents among the newest versions given, with the ticket's start."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("data_inicio").isNotNull()
    drainage = tickets.where((F.col("id_tipo") == DRAINAGE_TYPE) & located)
    pairs = near_in_space_and_time(drainage, incidents.where(located), FLOOD_RADIUS_M, FLOOD_LAG_HOURS)
    return pairs.join(drainage.select("id_chamado", "data_inicio"), "id_chamado")


def tickets_near_flooding(spark: SparkSession, src_dir: str) -> DataFrame:
    """Drainage tickets opened within a day after, and 1 km of, a flooding incident."""
    tickets = current_tickets(spark, src_dir, ["id_tipo", "latitude", "longitude", "data_inicio"]).where(
        (F.col("id_tipo") == DRAINAGE_TYPE) & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & F.col("data_inicio").isNotNull())
    floods = read_source(spark, src_dir, "ocorrencia").where(F.col("descricao").isin(list(FLOOD_KINDS)))
    floods = incidents_view(floods, None, ["latitude", "longitude", "data_inicio"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("data_inicio").isNotNull())
    return near_in_space_and_time(tickets, floods, FLOOD_RADIUS_M, FLOOD_LAG_HOURS)


# Check SQL (DuckDB) of the queries above, over the source tables as views.

_CURRENT_TICKETS_CTE = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_chamado ORDER BY data_extracao DESC) AS rn
        FROM chamado) WHERE rn = 1)"""

DEADLINES_SQL = f"""
WITH {_CURRENT_TICKETS_CTE},
t AS (SELECT id_chamado, data_fim,
        CASE WHEN prazo_unidade = 'D' THEN s + to_days(CAST(tempo_prazo AS INT))
             WHEN prazo_unidade = 'H' THEN s + to_hours(tempo_prazo) END AS data_alvo_finalizacao
      FROM (SELECT *, CASE WHEN prazo_tipo = 'D' THEN data_real_diagnostico ELSE data_inicio END AS s FROM cur))
SELECT id_chamado, data_alvo_finalizacao,
  CASE WHEN data_fim <= data_alvo_finalizacao THEN 'Sim' WHEN data_fim > data_alvo_finalizacao THEN 'Nao'
       WHEN data_fim IS NULL AND data_alvo_finalizacao < TIMESTAMP '2023-04-01 00:00:00' THEN 'Nao' END
    AS dentro_prazo
FROM t
"""

STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT id_chamado, data_extracao, status, situacao FROM chamado),
f AS (SELECT *, row_number() OVER w = 1
        OR lag(status) OVER w IS DISTINCT FROM status OR lag(situacao) OVER w IS DISTINCT FROM situacao AS novo
      FROM e WINDOW w AS (PARTITION BY id_chamado ORDER BY data_extracao))
SELECT id_chamado, data_extracao AS valido_de,
  lead(data_extracao) OVER (PARTITION BY id_chamado ORDER BY data_extracao) AS valido_ate, status, situacao,
  lead(data_extracao) OVER (PARTITION BY id_chamado ORDER BY data_extracao) IS NULL AS atual
FROM f WHERE novo
"""

MONTHLY_BACKLOG_SQL = f"""
WITH {_CURRENT_TICKETS_CTE},
months AS (SELECT unnest([DATE '2022-12-01', DATE '2023-01-01', DATE '2023-02-01', DATE '2023-03-01']) AS mes)
SELECT c.id_unidade_organizacional, m.mes, count(*) AS abertos
FROM cur c JOIN months m ON c.data_inicio < m.mes + INTERVAL 1 MONTH
  AND (c.data_fim IS NULL OR c.data_fim >= m.mes + INTERVAL 1 MONTH)
WHERE c.data_inicio IS NOT NULL
GROUP BY 1, 2
"""

RESOLUTION_HOURS_SQL = f"""
WITH {_CURRENT_TICKETS_CTE}
SELECT id_tipo, count(*) AS fechados, avg(h) AS media_horas, median(h) AS mediana_horas
FROM (SELECT id_tipo, epoch(data_fim - data_inicio) / 3600.0 AS h FROM cur
      WHERE status = 'Fechado' AND data_inicio IS NOT NULL AND data_fim IS NOT NULL)
GROUP BY 1
"""

NEAR_FLOODING_SQL = f"""
WITH {_CURRENT_TICKETS_CTE},
floods AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY data_atualizacao DESC) AS rn
           FROM ocorrencia WHERE descricao IN ('Alagamento', 'Bolsão d''água')) WHERE rn = 1),
pairs AS (
  SELECT t.id_chamado, f.id_evento,
    2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(f.latitude - t.latitude) / 2), 2)
      + cos(radians(t.latitude)) * cos(radians(f.latitude)) * pow(sin(radians(f.longitude - t.longitude) / 2), 2))))
      AS distancia_m,
    epoch(t.data_inicio - f.data_inicio) / 3600.0 AS horas_depois
  FROM cur t JOIN floods f ON t.data_inicio BETWEEN f.data_inicio AND f.data_inicio + INTERVAL 24 HOURS
  WHERE t.id_tipo = 'DR' AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL
    AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL)
SELECT * FROM pairs WHERE distancia_m <= 1000
"""

TOP_SUBTYPES_SQL = f"""
WITH {_CURRENT_TICKETS_CTE},
m AS (SELECT date_trunc('month', data_inicio)::DATE AS mes, lower(nfc_normalize(trim(subtipo))) AS subtipo,
        count(*) AS chamados FROM cur WHERE data_inicio IS NOT NULL GROUP BY 1, 2)
SELECT mes, posicao, subtipo, chamados FROM (
  SELECT *, row_number() OVER (PARTITION BY mes ORDER BY chamados DESC, subtipo ASC NULLS LAST) AS posicao FROM m)
WHERE posicao <= 5
"""
