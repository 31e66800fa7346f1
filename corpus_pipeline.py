"""The corpus pipeline: from raw documents to token files, in five stages.

``STAGES`` names each stage and its function of ``(spark, docs, source_dir)``. Every stage works
on all rows that the one before kept and returns the columns of ``documents``, but for the last,
which writes the token files and lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import mixing, order_minhash, quality_model, template_overlap, token_files
from vitrine.llm.staging import Stage
from vitrine.sources.tables import read_source

QUALITY_THRESHOLD = 0.7


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, written so that every reader sees the same numbers."""
    return Stage(spark, "rows").write(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.fitted_model(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))
    scored = quality_model.score_documents(docs, model, "_score")
    return scored.where(F.col("_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each near-duplicate class: the one with the least id, one without an id only if none has any."""
    rows = numbered(spark, docs)
    classes = order_minhash.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (classes.select(F.col("doc_id").alias("_row"), "class_id").join(rows.select("_row", "doc_id"), "_row")
             .groupBy("class_id").agg(F.min(rank).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rows whose text holds no benchmark question, whatever their ids are; texts are told apart by a 64-bit hash."""
    rows = docs.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = template_overlap.find_questions(rows.select(F.col("_text").alias("doc_id"), "text"), read_source(spark, source_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of all documents, listed as read back."""
    return token_files.token_index(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages in order; each reads what the one before has written."""
    docs, written = read_source(spark, source_dir, "documents"), Stage(spark, "corpus")
    for name, stage in STAGES:
        docs = written.write(stage(spark, docs, source_dir), name.replace(" ", "-"))
        written.keep(name.replace(" ", "-"))
    return docs
