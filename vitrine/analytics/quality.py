"""Data-quality checks over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators.dedupe import key_conflicts
from vitrine.sources.tables import SOURCE_TABLES, read_source

# Merge keys of the keyed publications.
MERGE_KEYS = (("chamado", "id_chamado"), ("ocorrencia", "id_evento"),
              ("leitura_chuva", "primary_key"), ("celula_satelite", "primary_key"))


def _union(parts: list[DataFrame]) -> DataFrame:
    """Union in a balanced tree, so each step analyses a small plan."""
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULL count of every column, from a single scan of the table."""
    aggs = [F.count(F.lit(1)).alias("_linhas")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(f"_n{i}").alias("nulos"))
        for i, c in enumerate(df.columns)]))
    return (df.agg(*aggs).select(F.lit(table).alias("tabela"), F.col("_linhas").alias("linhas"),
                                 stacked.alias("_c"))
            .select("tabela", "_c.coluna", "linhas", "_c.nulos"))


def profile_null_rates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rows and NULL count of every column of every source table."""
    return _union([null_profile(read_source(spark, src_dir, t), t) for t in SOURCE_TABLES])


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows and repeats; copies combine map-side before the shuffle."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("linhas"), F.count(F.lit(1)).alias("distintas")).select(
        F.lit(table).alias("tabela"), F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
        "distintas", (F.coalesce("linhas", F.lit(0)) - F.col("distintas")).cast("bigint").alias("repetidas"))


def detect_repeated_rows(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every source table."""
    return _union([repeated_rows(read_source(spark, src_dir, t), t) for t in SOURCE_TABLES])


def check_key_conflicts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Merge keys held by two or more distinct rows, per keyed source."""
    return _union([key_conflicts(read_source(spark, src_dir, t), k, t) for t, k in MERGE_KEYS])


def compare_schemas(source: StructType, published: StructType, table: str, target: str,
                    withheld: tuple[str, ...] = (), renamed: dict[str, str] | None = None,
                    typed_from_text: bool = False, derived: tuple[str, ...] = ()) -> list[tuple]:
    """Column-by-column comparison of a source with its published table.

    ``renamed`` maps published names to the source columns they come from. With
    ``typed_from_text`` the load gives text columns their published type.
    ``derived`` columns come from no single source column.
    """
    renamed = renamed or {}
    src = {f.name: f.dataType.simpleString() for f in source.fields}
    for published_name, source_name in renamed.items():
        if source_name in src:
            src[published_name] = src.pop(source_name)
    pub = {f.name: f.dataType.simpleString() for f in published.fields}
    rows = []
    for name, typ in pub.items():
        if name in derived:
            rows.append((table, target, name, None, typ, "calculada"))
        elif name not in src:
            rows.append((table, target, name, None, typ, "ausente_na_fonte"))
        elif src[name] != typ and typed_from_text and src[name] == "string":
            rows.append((table, target, name, src[name], typ, "convertida"))
        elif src[name] != typ:
            rows.append((table, target, name, src[name], typ, "tipo_diferente"))
        else:
            rows.append((table, target, name, src[name], typ, "renomeada" if name in renamed else "ok"))
    for name, typ in src.items():
        if name not in pub:
            state = "retida" if name in withheld else "nova_na_fonte"
            rows.append((table, target, name, typ, None, state))
    return rows


class MissingPublishedColumn(ValueError):
    """A published column is absent from (or changed type in) the source."""


def require_published_columns(source: StructType, published: StructType, target: str,
                              renamed: dict[str, str] | None = None, typed_from_text: bool = False,
                              derived: tuple[str, ...] = ()) -> None:
    """Stop a load whose source lost a published column."""
    bad = [r for r in compare_schemas(source, published, "", target, (), renamed, typed_from_text, derived)
           if r[5] in ("ausente_na_fonte", "tipo_diferente")]
    if bad:
        raise MissingPublishedColumn(f"{target}: " + ", ".join(f"{r[2]} ({r[5]})" for r in bad))


# Check SQL (DuckDB): merge-key conflicts of the keyed sources.
KEY_CONFLICTS_SQL = """
SELECT 'chamado' AS tabela, id_chamado AS chave, count(*) AS linhas
  FROM (SELECT DISTINCT * FROM chamado) WHERE id_chamado IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'ocorrencia', id_evento, count(*)
  FROM (SELECT DISTINCT * FROM ocorrencia) WHERE id_evento IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'leitura_chuva', primary_key, count(*)
  FROM (SELECT DISTINCT * FROM leitura_chuva) WHERE primary_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'celula_satelite', primary_key, count(*)
  FROM (SELECT DISTINCT * FROM celula_satelite) WHERE primary_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

# Check SQL (DuckDB): rows, distinct rows and repeats of every source table.
REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {t}) AS linhas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distintas, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repetidas"
    for t in SOURCE_TABLES)

# Check SQL (DuckDB): rows and NULL count of every column of every source table.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, coluna, linhas, nulos FROM (UNPIVOT (SELECT count(*) AS linhas, "
    f"count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(* EXCLUDE (linhas)) INTO NAME coluna VALUE nulos)"
    for t in SOURCE_TABLES)
