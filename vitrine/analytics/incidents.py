"""Incidents: current state, moved events and counts by neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.clock import epoch_micros
from vitrine.functions.text import normalised_text
from vitrine.operators.windows import US
from vitrine.plans.views import incidents_view
from vitrine.sources.tables import read_source


def incident_current_state(spark: SparkSession, src_dir: str) -> DataFrame:
    """The newest version of every incident, unchanged."""
    return incidents_view(read_source(spark, src_dir, "ocorrencia"), None)


def moved_events(incidents: DataFrame) -> DataFrame:
    """Events whose partition date changed between versions."""
    rows = incidents.distinct()
    dated = F.when(F.col("data_particao").isNotNull(), F.struct("data_atualizacao", "data_particao"))
    return (rows.groupBy("id_evento").agg(
                F.min(dated).alias("_first"), F.max(dated).alias("_last"),
                F.count_distinct("data_particao").alias("datas"),
                F.count(F.lit(1)).alias("versoes"))
            .where(F.col("datas") > 1)
            .select("id_evento", F.col("_first.data_particao").alias("data_original"),
                    F.col("_last.data_particao").alias("data_atual"), "datas", "versoes"))


def incident_moved_events(spark: SparkSession, src_dir: str) -> DataFrame:
    """Incidents whose partition date changed between versions."""
    return moved_events(read_source(spark, src_dir, "ocorrencia"))


def incident_duration_by_kind(spark: SparkSession, src_dir: str) -> DataFrame:
    """How long closed incidents of each kind lasted, from their newest versions."""
    cur = incidents_view(read_source(spark, src_dir, "ocorrencia"), None,
                         ["descricao", "data_inicio", "data_fim"])
    done = cur.where(F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull()
                     & (F.col("data_fim") >= F.col("data_inicio")))
    hours = (epoch_micros("data_fim") - epoch_micros("data_inicio")) / (3600.0 * US)
    return done.groupBy("descricao").agg(F.count(F.lit(1)).alias("encerradas"),
                                         F.avg(hours).alias("media_horas"),
                                         F.max(hours).alias("max_horas"))


def incidents_by_neighbourhood(spark: SparkSession, src_dir: str) -> DataFrame:
    """Current incidents per neighbourhood (spelling variants merged) and severity."""
    cur = incidents_view(read_source(spark, src_dir, "ocorrencia"), None, ["bairro", "gravidade", "status"])
    raw = cur.groupBy("bairro", "gravidade").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Aberto").alias("a"))
    return (raw.withColumn("bairro", normalised_text("bairro"))
            .groupBy("bairro", "gravidade")
            .agg(F.sum("n").alias("ocorrencias"), F.sum("a").alias("abertas")))


# Check SQL (DuckDB) of the queries above, over the source tables as views.

CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY data_atualizacao DESC)
  AS rn FROM ocorrencia) WHERE rn = 1
"""

MOVED_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ocorrencia),
g AS (SELECT id_evento,
        arg_min(data_particao, data_atualizacao) FILTER (WHERE data_particao IS NOT NULL) AS data_original,
        arg_max(data_particao, data_atualizacao) FILTER (WHERE data_particao IS NOT NULL) AS data_atual,
        count(DISTINCT data_particao) AS datas, count(*) AS versoes
      FROM r GROUP BY 1)
SELECT * FROM g WHERE datas > 1
"""

INCIDENT_DURATION_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_evento ORDER BY data_atualizacao DESC)
  AS rn FROM ocorrencia) WHERE rn = 1)
SELECT descricao, count(*) AS encerradas, avg(epoch(data_fim - data_inicio) / 3600.0) AS media_horas,
       max(epoch(data_fim - data_inicio) / 3600.0) AS max_horas
FROM cur WHERE data_inicio IS NOT NULL AND data_fim IS NOT NULL AND data_fim >= data_inicio GROUP BY 1
"""

BY_NEIGHBOURHOOD_SQL = f"""
WITH cur AS ({CURRENT_STATE_SQL})
SELECT lower(nfc_normalize(trim(bairro))) AS bairro, gravidade, count(*) AS ocorrencias,
       count(*) FILTER (WHERE status = 'Aberto') AS abertas
FROM cur GROUP BY 1, 2
"""
