"""A Merkle manifest of a table: one digest for all of it, and short proofs for single rows.

The rows of each group (say, a language), in order, are the leaves of a binary hash tree; the tops
of these trees are the leaves of a last one, whose top stands for the table. Nodes are kept by
content: a record leads from a digest to the nodes below it, ``STEP`` levels deep. Requests for
rows descend from the root by the digits of their ranks, many along one path together, and
collect the children that they don't choose. Read upwards, these fold a row's digest into the root.

Digests are lowercase hex text; a node's digest is the SHA-256 of its children's, joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage

STEP = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """``rows(tree, rank, leaf, ...)``, ``tops(tree, subroot)``, ``records(digest, segment, levels)`` and the ``root``.

    ``levels`` holds the nodes under ``digest`` from the lowest level up; ``segment`` counts the
    records still to come on the way to a leaf. An empty table has no root.
    """

    rows: DataFrame
    tops: DataFrame
    records: DataFrame
    root: str | None
    segments: int


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: for each value ``-`` if null, else its UTF-8 length, a colon and the value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def shifted(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def parents(digests: Column) -> Column:
    """The level above: a digest for every two nodes; an odd last node has a parent of its own."""
    return F.transform(F.sequence(F.lit(0), F.size(digests) - 1, F.lit(2)),
                       lambda place: F.sha2(F.concat(F.get(digests, place), F.coalesce(F.get(digests, place + 1), F.lit(""))), 256))


def unchosen(levels: Column, digit: Column) -> Column:
    """From the top down, the sibling of each node on the way to ``digit``, and whether it comes first."""
    def step(level: Column, height: Column) -> Column:
        node = shifted(digit, height)
        return F.struct(F.get(level, node.bitwiseXOR(F.lit(1)).cast("int")).alias("other"), (node % 2 == 1).alias("first"))
    return F.reverse(F.transform(levels, step))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(F.reverse(path), leaf, lambda node, step: F.sha2(
        F.when(step["other"].isNull(), node).when(step["first"], F.concat(step["other"], node)).otherwise(F.concat(node, step["other"])), 256))


def ranked(rows: DataFrame, group: str, order: list[str], stage: Stage, name: str) -> DataFrame:
    """Add ``rank``, from 0 in each group, null first; a group of any size is numbered by many tasks.

    A row's rank is its place in a sorted part of the table, after the group's rows in earlier parts.
    """
    keys = [F.col(column).asc_nulls_first() for column in (group, *order)]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stage.write(sorted_rows.withColumn("_place", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), name)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(F.col(group).alias("_group"), "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
             .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).withColumnRenamed("_part", "_of"))
    return (placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn("rank", F.col("_place") - F.col("_first") + F.col("_start")).drop(*parts.columns, "_place", "_part"))


def hash_trees(leaves: DataFrame, stage: Stage, name: str) -> tuple[DataFrame, DataFrame, int]:
    """(tree, subroot) and the records of the trees over ``leaves(tree, nodes, rank, digest)``, and their greatest depth in records.

    ``nodes`` is the number of leaves in the tree.
    """
    nodes, records, segment = leaves, None, 0
    while True:
        height = F.when(F.col("nodes") > 1, F.least(F.length(F.bin(F.col("nodes") - 1)), F.lit(STEP))).otherwise(0)
        turns = F.slice(F.sequence(F.lit(1), F.lit(STEP)), F.lit(1), height)
        levels = F.aggregate(turns, F.array("lowest"), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
        blocks = (nodes.groupBy("tree", "nodes", F.shiftright("rank", STEP).alias("rank"))
                  .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("lowest"))
                  .select("tree", "rank", "nodes", levels.alias("levels")))
        built = stage.write(blocks.select("tree", "rank", "nodes", F.element_at("levels", -1)[0].alias("digest"), F.lit(segment).alias("segment"),
                                          F.slice("levels", F.lit(1), F.size("levels") - 1).alias("levels")), f"{name}-{segment}")
        records = built if records is None else records.unionByName(built)
        nodes = (built.where(F.col("nodes") > 1 << STEP)
                 .select("tree", "rank", "digest", F.shiftright(F.col("nodes") + (1 << STEP) - 1, STEP).alias("nodes")))
        if nodes.isEmpty():
            tops = records.where(F.col("nodes") <= 1 << STEP).select("tree", F.col("digest").alias("subroot"))
            return tops, records.select("digest", "segment", "levels"), segment + 1
        segment += 1


def build_manifest(rows: DataFrame, stage: Stage, group: str = "lang", order: str = "doc_id") -> Manifest:
    """The manifest of ``rows``, which have a digest ``leaf`` besides the columns ``group`` and ``order``.

    Null groups and ids come first. Rows that share an id are in order of their digests; equal
    rows are leaves of their own.
    """
    rows = stage.write(rows.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    placed = ranked(rows, group, [order, "leaf", "_row"], stage, "placed")
    groups = stage.write(ranked(rows.groupBy(group).agg(F.count("*").alias("nodes")).withColumn("_all", F.lit(0)), "_all", [group], stage, "groups")
                         .select(F.col(group).alias("_name"), F.col("rank").alias("tree"), "nodes"), "trees")
    placed = stage.write(placed.join(groups, F.col(group).eqNullSafe(F.col("_name"))).drop("_name", "_row"), "ranked")
    stage.drop("leaves", "placed", "groups")
    tops, records, segments = hash_trees(placed.select("tree", "nodes", "rank", F.col("leaf").alias("digest")), stage, "nodes")
    last, above, _ = hash_trees(tops.select(F.lit(-1).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("nodes"),
                                            F.col("tree").alias("rank"), F.col("subroot").alias("digest")), stage, "tops")
    top = last.first()
    # Equal runs of equal rows have one digest, and one record is enough for them. The records of the
    # last tree lie above all others.
    records = stage.write(records.unionByName(above.withColumn("segment", F.col("segment") + segments)).dropDuplicates(["digest", "segment"]), "records")
    return Manifest(placed.drop("nodes"), tops, records, top and top.subroot, segments)


def descend(starts: DataFrame, records: DataFrame, requests: DataFrame, segments: int, stage: Stage, name: str, lowest: int = 0) -> DataFrame:
    """``requests(tree, rank, ...)`` with the ``path`` from the root to their leaves.

    ``starts(tree, digest, path)`` are the tops of the trees. In each turn the requests that share
    a node go on together, by the next digit of their ranks.
    """
    asked = stage.write(
        requests.select("tree", F.shiftright("rank", STEP).alias("rank")).distinct()
        .select("tree", "rank", F.explode(F.sequence(F.lit(0), F.lit(segments))).alias("segment"))
        .select("tree", "segment", shifted(F.col("rank"), F.col("segment") * STEP).alias("rank")).distinct(), f"{name}-asked")
    here, found, turn = starts.withColumn("rank", F.lit(0).cast("long")), None, 0
    while True:
        reached = stage.write(here.join(records.withColumn("segment", F.col("segment") - lowest).where("segment >= 0"), "digest"), f"{name}-{turn}")
        blocks = reached.where("segment = 0")
        found = blocks if found is None else found.unionByName(blocks)
        if reached.where("segment > 0").isEmpty():
            break
        below = (reached.where("segment > 0")
                 .select("tree", "rank", "segment", "path", "levels", F.posexplode(F.col("levels")[0]).alias("digit", "digest"))
                 .select("tree", "digest", F.concat("path", unchosen(F.col("levels"), F.col("digit"))).alias("path"),
                         (F.col("rank") * (1 << STEP) + F.col("digit")).alias("rank"), (F.col("segment") - 1).alias("segment")))
        here, turn = below.join(asked, ["tree", "segment", "rank"], "left_semi").drop("segment"), turn + 1
    blocks = found.select("tree", F.col("rank").alias("_block"), "levels", F.col("path").alias("_above"))
    return (requests.withColumn("_block", F.shiftright("rank", STEP)).join(blocks, ["tree", "_block"])
            .withColumn("path", F.concat("_above", unchosen(F.col("levels"), F.col("rank") % (1 << STEP)))).drop("_block", "levels", "_above"))


def prove(manifest: Manifest, requests: DataFrame, stage: Stage) -> DataFrame:
    """``requests``, some or all of the manifest's rows, with ``subroot``, ``root`` and ``path``.

    ``path`` lists from the root down what each node on the way to the row is hashed with: the digest
    of the ``other`` child, null for an only child, and whether it comes ``first``.
    """
    root = F.lit(manifest.root).cast("string")
    start = manifest.tops.limit(1).select(F.lit(-1).cast("long").alias("tree"), root.alias("digest"),
                                          F.array().cast("array<struct<other: string, first: boolean>>").alias("path"))
    groups = manifest.tops.join(requests.select("tree").distinct(), "tree", "left_semi").select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("rank"), "subroot")
    tops = stage.write(descend(start, manifest.records, groups, 9, stage, "above", manifest.segments), "starts")
    starts = tops.select(F.col("rank").alias("tree"), F.col("subroot").alias("digest"), "path")
    return (descend(starts, manifest.records, requests, manifest.segments, stage, "below")
            .join(manifest.tops, "tree").withColumn("root", root))


def verify_documents(docs: DataFrame, received: dict[str, Column], columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Check every row as a receiver holds it against the manifest of ``docs``.

    ``received`` says what the receiver has in a column instead of the value in ``docs``. Returns
    doc_id, ``leaf`` (of the row in ``docs``), ``subroot``, ``root``, ``proof_sha256`` (of the digests in the
    proof, from the leaf up), ``folded_root`` (from the received row and the proof) and ``verified``.
    """
    stage = Stage(docs.sparkSession, "manifest")
    sent = row_digest([F.col(column) for column in columns])
    changed = F.lit(False)
    for column, value in received.items():
        changed = changed | ~F.col(column).eqNullSafe(value)
    held = F.when(changed, row_digest([received.get(column, F.col(column)) for column in columns])).otherwise(sent)
    manifest = build_manifest(docs.select("doc_id", "lang", sent.alias("leaf"), held.alias("held")), stage)
    proof = F.array_join(F.transform(F.reverse("path"), lambda step: step["other"]), "")
    return (prove(manifest, manifest.rows, stage).withColumn("folded_root", folded(F.col("held"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
