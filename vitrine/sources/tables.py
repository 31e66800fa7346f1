"""Reading the raw source tables (one parquet data set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw sources of the publisher, in the order reports list them.
SOURCE_TABLES = (
    "posicao_gps", "viagem_completa", "viagem_planejada", "sumario_servico_dia",
    "chamado", "ocorrencia", "leitura_chuva", "celula_satelite",
    "meteorologia_bruta", "estacao", "frequencia", "movimentacao_aluno",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str,
                columns: list[str] | None = None) -> DataFrame:
    """Scan a source table; ``columns`` narrows the parquet read schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
