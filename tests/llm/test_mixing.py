from collections import defaultdict

from pyspark.sql import functions as F

from vitrine.llm import mixing as m
from vitrine.llm.staging import Stage


def shared_out(sizes):
    """Targets by repeated resharing of what full sources can't give."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, full = sum(sizes.values()), set()
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in full)
        rest = total - sum(3 * sizes[s] for s in full)
        target = {s: 3.0 * sizes[s] if s in full else rest * w / open_weight for s, w in weight.items()}
        over = {s for s in target if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def check(docs, near):
    plan = m.plan_mix(docs, Stage(docs.sparkSession, "test")).withColumn("taken", F.col("size") * F.col("epochs")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in plan:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert row.taken <= 3 * row["size"]
    want = shared_out(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source] and abs(row.target - want[row.source]) < 1e-6 * max(1, row.target)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= near * max(want[source], 1), source
    return {(row.doc_id, row["size"]): row.epochs for row in plan}


def test_sources_meet_their_targets(documents):
    assert check(documents, 0.02) == check(documents.repartition(5), 0.02)


def test_capped_null_and_empty_sources(make):
    rows = [(i, "w " * 3, "a") for i in range(5)] + [(100 + i, "w w", "b") for i in range(400)] + [(999, None, None), (998, "x", None), (997, "", "c")]
    epochs = check(make(*rows), 0.05)
    assert {epochs[i, 3] for i in range(5)} == {3}


def test_long_documents_do_not_end_a_source(make):
    # In each source a few documents are longer than all that is open when their turn comes.
    rows = [(1000 * s + i, "w " * (3000 if i % 40 == 0 else 5 + i % 3), f"s{s}") for s in range(6) for i in range(200)]
    docs = make(*rows)
    plan = m.plan_mix(docs, Stage(docs.sparkSession, "test"), F.lit(1.0)).collect()
    for source in {row.source for row in plan}:
        own = [row for row in plan if row.source == source]
        whole = min(row.epochs for row in own)
        gap = own[0].target - sum(row["size"] * row.epochs for row in own)
        assert gap < min([row["size"] for row in own if row.epochs == whole], default=gap + 1), source


def test_bins_are_even_for_texts_of_low_weight(spark):
    # Draws of a source whose texts all have the least quality weight, 0.05.
    rows = spark.range(10_000).selectExpr("id AS row", "'a' AS source", "id AS text_key", "-ln((id + 0.5) / 10000) / 0.05 AS draw")
    sizes = [row["count"] for row in m.in_bins(rows, 500).groupBy("bin").count().collect()]
    assert len(sizes) > 15 and max(sizes) < 1000


def test_heavier_documents_are_taken_more_often(make):
    docs = make(*[(i, "word " * 5, "a" if i % 2 else "b") for i in range(2000)])
    weight = F.when(F.col("doc_id") % 4 < 2, 9.0).otherwise(1.0)
    plan = m.plan_mix(docs, Stage(docs.sparkSession, "test"), weight).where("source = 'b'")
    taken = {row.heavy: row.n for row in plan.groupBy((F.col("doc_id") % 4 < 2).alias("heavy")).agg(F.sum("epochs").alias("n")).collect()}
    assert taken[True] > 1.5 * taken[False]


def test_mixed_rows_keep_their_columns(make):
    docs = make((1, "a b c", "a"), (2, "d", "b"), (3, None, "b"))
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(row.doc_id for row in mixed.collect()) == [1, 2, 3]
    assert m.mixed_documents(docs.limit(0)).count() == 0


def test_mix_adds_up_to_the_plan_where_sources_share_documents(make):
    """Made-up rows: two sources hold the same ids and texts, some of them twice."""
    rows = [(i, "w " * (5 + i % 7), source) for i in range(300) for source in ("a", "b", *(("b",) if i % 3 else ()))]
    docs = make(*rows)
    plan = m.plan_mix(docs, Stage(docs.sparkSession, "test")).groupBy("source").agg(F.sum(F.col("size") * F.col("epochs")).alias("words")).collect()
    mixed = m.mixed_documents(docs).groupBy("source").agg(F.sum(m.word_count(F.col("text"))).alias("words")).collect()
    assert dict(map(tuple, mixed)) == dict(map(tuple, plan))


def test_choice_of_documents_equals_a_plain_walk_by_key(make):
    rows = [(1000 * s + i, "w " * (1 + (7 * i + s) % 23), f"s{s}") for s in range(4) for i in range(60 + 50 * s)]
    docs = make(*rows, (1, None, "s0"), (2, "", "s1"))
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    draw = -F.log((F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52))
    order = {row.doc_id: (row.draw, row.text_key) for row in docs.select("doc_id", draw.alias("draw"), key.alias("text_key")).collect()}
    plan = m.plan_mix(docs, Stage(docs.sparkSession, "test"), F.lit(1.0)).collect()
    for source in {row.source for row in plan}:
        own = sorted((row for row in plan if row.source == source), key=lambda row: order[row.doc_id])
        whole, gap = divmod(own[0].target, own[0].source_size)
        taken = set()
        for row in own:
            if 0 < row["size"] <= gap:
                taken.add(row.doc_id)
                gap -= row["size"]
        closer = [(abs(gap - row["size"]), order[row.doc_id], row.doc_id) for row in own
                  if row["size"] and row.doc_id not in taken and abs(gap - row["size"]) < gap]
        taken |= {min(closer)[2]} if closer else set()
        assert {row.doc_id: row.epochs for row in own} == {row.doc_id: whole + (row.doc_id in taken) for row in own}
