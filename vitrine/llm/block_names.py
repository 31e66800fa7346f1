"""Exact duplicates by naming: equal texts get the same integer, different texts never do.

Texts are cut into blocks of fixed size. The distinct blocks are sorted and numbered; then the
numbers of neighbouring blocks are paired and the distinct pairs sorted and numbered, until one
number is left per text. No hash decides that two texts are equal. Texts whose first block and
length no other text has are told apart by these already and need no further names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage
from vitrine.sources.tables import read_source

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HEAD = 64
BLOCK = 2048


def without_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sorted_names(values: DataFrame, stage: Stage, label: str) -> DataFrame:
    """Number the distinct rows of ``values`` as ``name``, in sorted order within each partition.

    The numbers are written, so every later step sees the same ones.
    """
    ordered = values.distinct().sortWithinPartitions(*values.columns)
    return stage.write(ordered.withColumn("name", F.monotonically_increasing_id()), label)


def text_names(blocks: DataFrame, stage: Stage) -> DataFrame:
    """(row, name): one number per row of ``blocks(row, blocks)``, equal where all blocks are."""
    pieces = blocks.select("row", F.posexplode("blocks").alias("place", "block"))
    names = sorted_names(pieces.select("block"), stage, "names-0")
    named = stage.write(pieces.join(names, "block").select("row", "place", "name"), "named-0")
    longest, level = named.agg(F.max("place")).first()[0] or 0, 0
    while longest:
        level, longest = level + 1, longest // 2
        pairs = named.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        names = sorted_names(pairs.select("left", "right"), stage, f"names-{level}")
        named = stage.write(pairs.join(names, ["left", "right"]).select("row", "place", "name"), f"named-{level}")
        stage.drop(f"names-{level - 1}", f"named-{level - 1}")
    return named.select("row", "name")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are so without white space; null counts as empty, and all empty texts
    are equal. Of equal texts the longest original stays, then the one with the least ``doc_id``,
    a missing id last; of rows that are the same in all this, one stays.
    """
    stage = Stage(docs.sparkSession, "exact-duplicates")
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                       without_space(F.col("text")).alias("body"))
    marked = text.withColumns({"size": F.length("body"), "head": F.substring("body", 1, HEAD)})
    shared = marked.groupBy("size", "head").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.when(F.col("rows").isNotNull() & (F.col("size") > HEAD),
                    F.regexp_extract_all("body", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    rows = stage.write(marked.join(shared, ["size", "head"], "left")
                       .select(F.monotonically_increasing_id().alias("row"), "doc_id", "length", "size", "head",
                               F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256"), blocks.alias("blocks")), "rows")
    names = text_names(rows.where("blocks is not null").select("row", "blocks"), stage)
    known = stage.write(rows.drop("blocks").join(names, "row", "left").withColumn("name", F.coalesce("name", F.lit(-1))), "known")
    stage.drop("rows")
    identity = ["size", "head", "name"]
    first = F.struct(F.col("length"), F.coalesce(-F.col("doc_id"), F.lit(-(1 << 63))), -F.col("row"))
    groups = known.groupBy(*identity).agg(F.max(first).alias("stays"), F.max_by("doc_id", first).alias("keep_id"),
                                          F.count("*").alias("group_size"))
    return (known.join(groups, identity)
            .select("doc_id", "keep_id", "group_size", (F.col("row") == -F.col("stays").getField("col3")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(read_source(spark, source_dir, "documents", ["doc_id", "text"]))
