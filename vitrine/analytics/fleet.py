"""Distinct vehicles per line, consortium and city, from stored counts that add up.

A distinct count can't be summed: a vehicle may serve two lines or run on two days. So what is stored for each
line and day is a HyperLogLog sketch of its vehicles. Sketches merge into that of any larger group,
and the pings of a day are read once, when its sketches are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_folder
from vitrine.sinks.targets import Target, overwrite_buckets
from vitrine.sources.tables import read_source

# Relative standard error 1.04 / sqrt(2 ** 15) = 0.6 %; a sketch of few vehicles takes a few bytes for each.
SKETCH_BITS = 15
LINE_DAYS_SCHEMA = "servico string, data date, frota binary"


def store_line_days(pings: DataFrame, target: Target) -> None:
    """Store a sketch of the vehicles of every line and day of ``pings``; stored days among them are replaced.

    Pings without a line are left out. ``target`` has a bucket for each day of ``data``.
    """
    overwrite_buckets(target, pings.where(F.col("servico").isNotNull()).groupBy("servico", "data")
                      .agg(F.hll_sketch_agg("id_veiculo", SKETCH_BITS).alias("frota")))


def line_consortia(plan: DataFrame) -> DataFrame:
    """The consortium of each line: the greatest name that the plan gives it."""
    return plan.where(F.col("consorcio").isNotNull()).groupBy("servico").agg(F.max("consorcio").alias("consorcio"))


def vehicle_counts(line_days: DataFrame, consortia: DataFrame) -> DataFrame:
    """Estimated vehicles by ``area`` (linha, consorcio, cidade) and ``periodo`` (dia, mes, total).

    Days are merged into months and months into the whole period, so each step merges fewer sketches.
    Lines without a consortium count for themselves and for the city.
    """
    def merged(rows: DataFrame, *by: str | Column) -> DataFrame:
        return rows.groupBy("area", "nome", *by).agg(F.hll_union_agg("frota").alias("frota"))

    def area(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("area"), value.cast("string").alias("nome"))

    areas = F.array(area("linha", F.col("servico")), area("consorcio", F.col("consorcio")), area("cidade", F.lit(None)))
    within = (line_days.join(consortia, "servico", "left").select(F.explode(areas).alias("a"), "data", "frota")
              .select("a.*", F.col("data").alias("inicio"), "frota").where("area <> 'consorcio' OR nome IS NOT NULL"))
    days = merged(within, "inicio").checkpoint(eager=True)
    months = merged(days, F.trunc("inicio", "month").alias("inicio")).checkpoint(eager=True)
    whole = merged(months).withColumn("inicio", F.lit(None).cast("date"))
    tables = [rows.select("area", "nome", F.lit(period).alias("periodo"), "inicio", F.hll_sketch_estimate("frota").alias("veiculos"))
              for period, rows in (("dia", days), ("mes", months), ("total", whole))]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def vehicle_counts_cube_approx(spark: SparkSession, src_dir: str) -> DataFrame:
    """Approximate vehicles of every line, consortium and the city by day, month and whole period."""
    target = Target(f"{new_run_folder(spark, 'fleet')}/frota_linha_dia", "data", "day")
    store_line_days(read_source(spark, src_dir, "posicao_gps", ["servico", "data", "id_veiculo"]), target)
    line_days = target.read(spark, spark.createDataFrame([], LINE_DAYS_SCHEMA).schema)
    return vehicle_counts(line_days, line_consortia(read_source(spark, src_dir, "viagem_planejada", ["servico", "consorcio"])))


# Check SQL (DuckDB): the exact counts, from which the estimates may differ by 5 %.
EXACT_VEHICLES_SQL = """
WITH c AS (SELECT servico, max(consorcio) AS consorcio FROM viagem_planejada GROUP BY 1),
p AS (SELECT DISTINCT g.servico, c.consorcio, g.data, id_veiculo FROM posicao_gps g LEFT JOIN c USING (servico) WHERE g.servico IS NOT NULL),
a AS (SELECT 'linha' AS area, servico AS nome, data, id_veiculo FROM p
      UNION ALL SELECT 'consorcio', consorcio, data, id_veiculo FROM p WHERE consorcio IS NOT NULL
      UNION ALL SELECT 'cidade', NULL, data, id_veiculo FROM p),
t AS (SELECT area, nome, 'dia' AS periodo, data AS inicio, id_veiculo FROM a
      UNION ALL SELECT area, nome, 'mes', CAST(date_trunc('month', data) AS DATE), id_veiculo FROM a
      UNION ALL SELECT area, nome, 'total', NULL, id_veiculo FROM a)
SELECT area, nome, periodo, inicio, count(DISTINCT id_veiculo) AS veiculos FROM t GROUP BY ALL
"""
