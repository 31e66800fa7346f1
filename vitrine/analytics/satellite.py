"""Satellite rain-rate cells: daily accumulation and wettest cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.views import satellite_view
from vitrine.sources.tables import read_source

# Each image stands for ten minutes of a rate in mm/h.
IMAGES_PER_HOUR = 6


def kept_images(spark: SparkSession, src_dir: str) -> DataFrame:
    """The newest image of every satellite cell key."""
    return satellite_view(read_source(spark, src_dir, "celula_satelite"), None)


def satellite_daily_accumulation(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rain per cell and day from ten-minute rates (sum / 6)."""
    return kept_images(spark, src_dir).groupBy("latitude", "longitude", "data_particao").agg(
        (F.sum("rrqpe") / IMAGES_PER_HOUR).alias("chuva_mm"),
        F.count("rrqpe").alias("imagens"))


def satellite_top_cells(spark: SparkSession, src_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` cells by accumulated rain (a top-k: partial per task, then merged)."""
    totals = kept_images(spark, src_dir).groupBy("latitude", "longitude").agg(
        (F.coalesce(F.sum("rrqpe"), F.lit(0.0)) / IMAGES_PER_HOUR).alias("total_mm"))
    ranked = totals.orderBy(F.col("total_mm").desc(), "latitude", "longitude").limit(top)
    w = Window.orderBy(F.col("total_mm").desc(), "latitude", "longitude")
    return ranked.select(F.row_number().over(w).cast("bigint").alias("posicao"),
                         "latitude", "longitude", "total_mm")


# Check SQL (DuckDB) of the queries above, over the source tables as views.

_KEPT_IMAGES_CTE = """
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY primary_key
           ORDER BY data_carga DESC, rrqpe DESC NULLS LAST) AS rn FROM celula_satelite) WHERE rn = 1)"""

DAILY_ACCUMULATION_SQL = f"""
WITH {_KEPT_IMAGES_CTE}
SELECT latitude, longitude, data_particao, sum(rrqpe) / 6 AS chuva_mm, count(rrqpe) AS imagens
FROM kept GROUP BY 1, 2, 3
"""

TOP_CELLS_SQL = f"""
WITH {_KEPT_IMAGES_CTE},
t AS (SELECT latitude, longitude, coalesce(sum(rrqpe), 0) / 6 AS total_mm FROM kept GROUP BY 1, 2)
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_mm DESC, latitude, longitude) AS posicao,
                      latitude, longitude, total_mm FROM t) WHERE posicao <= 10
"""
