import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from vitrine.llm import merkle_manifest as m
from vitrine.llm.staging import Stage


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    values = [row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root and, for each leaf, its siblings from the leaf up, as (digest, whether it comes first)."""
    level, paths, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for path, place in zip(paths, places):
            if place ^ 1 < len(level):
                path.append((level[place ^ 1], place % 2 == 1))
            else:
                path.append((None, False))
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
        places = [place // 2 for place in places]
    return level[0], paths


def expected(rows, altered):
    rows = sorted(rows, key=lambda r: ((r.lang is not None, (r.lang or "").encode()), (r.doc_id is not None, r.doc_id or 0), leaf(r)))
    groups = [list(group) for _, group in groupby(rows, key=lambda r: r.lang)]
    trees = [tree([leaf(row) for row in group]) for group in groups]
    root, tops = tree([top for top, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            node = leaf(row, altered(row))
            for other, first in path + top:
                node = sha(node) if other is None else sha(other, node) if first else sha(node, other)
            proof = sha(*(other for other, _ in path + top if other))
            out.append((row.doc_id, leaf(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def found(docs, received):
    return sorted(map(tuple, m.verify_documents(docs, received).collect()), key=str)


def test_documents(documents):
    """Every third row arrives with a wrong length, made up for the test."""
    received = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    want = expected(documents.collect(), lambda row: int(row.doc_id % 3 == 0))
    assert found(documents, received) == want
    assert {row[0] % 3 != 0 for row in want if row[-1]} == {True}


def test_odd_rows_and_trees_of_several_records(spark, documents):
    # Made-up rows: a group of over 256 and one of over 65,536, repeats, nulls and a group of one.
    rows = [(i % 70_000, f"t{i % 70_000}", "en", "s", i) for i in range(66_000)]
    rows += [(i, "é", "fr", None, None) for i in range(300)] + [(None, None, None, None, None)] * 600 + [(1, "", "", "s", 1), (1, "b", "fr", "s", 1), (1, "a", "fr", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("rank", F.lit("x"))
    assert found(docs, {}) == expected(docs.collect(), lambda row: 0)


def test_some_rows(documents):
    stage = Stage(documents.sparkSession, "manifest")
    manifest = m.build_manifest(documents.select("doc_id", "lang", m.row_digest([F.col(c) for c in m.COLUMNS]).alias("leaf")), stage)
    proven = m.prove(manifest, manifest.rows.where("doc_id in (3, 500)"), stage).withColumn("folded", m.folded(F.col("leaf"), F.col("path"))).collect()
    assert {row.doc_id for row in proven} == {3, 500} and {row.folded for row in proven} == {manifest.root}


def test_empty_table(documents):
    assert m.verify_documents(documents.limit(0), {}).count() == 0
