import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from vitrine.llm import lexical_search as s


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in found]


def brute_force(docs, items, top=s.TOP):
    """(item_id, rank, doc_id, score), every document scored for every item."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, counts, sum(counts.values())) for doc_id, counts in counted if counts]
    n, words = len(counted), sum(length for _, _, length in counted)
    df = Counter(term for _, counts, _ in counted for term in counts)
    out = []
    for item_id, text in items:
        asked, scores = Counter(terms(text)), []
        for doc_id, counts, length in counted:
            norm, score = 75 + 25 * length * n // words, 0
            for term, times in asked.items():
                if tf := counts.get(term):
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    score += times * weight * (1_000_000_000 * tf // (1000 * tf + 12 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if unnamed else doc_id, -score) for rank, (score, unnamed, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def found(docs, queries):
    return sorted(map(tuple, s.search(docs, queries).collect()), key=str)


def test_documents(spark, texts, sf001):
    items = [(row.item_id, row.text) for row in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, s.documents_for_questions(spark, sf001).collect()), key=str) == brute_force(texts.items(), items)


def test_skipping_in_a_large_shard():
    # Made-up words with very different frequencies, so that lists are short and long.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(300)], k=rng.randint(1, 60)))) for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=12) + ["w0", "w1", "w1"])) for i in range(30)]
    block = s.QueryBlock()
    for item in items:
        block.add(*item)
    lengths = [len(terms(text)) for _, text in docs]
    asked = [np.array([block.numbers[t.encode()] for t in terms(text) if t.encode() in block.numbers], np.int64) for _, text in docs]
    row = pd.DataFrame([s.shard_row([doc_id for doc_id, _ in docs], lengths, asked)]).iloc[0]
    shard = s.Shard(row, len(docs), sum(lengths))
    df = Counter(term for _, text in docs for term in set(terms(text)))
    want = brute_force(docs, items)
    got = []
    for (item_id, text), counts in zip(items, block.terms):
        names = {number: term.decode() for term, number in block.numbers.items()}
        best = s.Best(s.TOP)
        shard.search({t: c * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[names[t]] + 1))) for t, c in counts.items()}, best)
        got += [(item_id, rank, int(doc_id), int(score)) for rank, (doc_id, score) in enumerate(zip(best.doc_ids, best.scores), 1)]
    assert sorted(got, key=str) == want and shard.long and len(shard.long) < len(shard.lists)


def test_odd_rows(spark, make, monkeypatch):
    rows = [(1, "É é Straße ＡB a-b_c 42"), (2, None), (3, ""), (4, "!?"), (None, "a b"), (None, "a b"), (5, "a b"), (5, "a b"), (6, "b " * 70_000), *((10 + i, "copy of é") for i in range(60))]
    items = [(1, "a B"), (1, "copy"), (None, "é É é"), (2, None), (3, "-"), (4, "absent"), (5, "b\x1ca 42")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(rows, items)
    assert found(make(*rows), queries) == want
    monkeypatch.setattr(s, "BLOCK_QUERIES", 3)
    assert found(make(*rows), queries) == want


def test_empty_tables(spark, make):
    queries = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert s.search(make((1, "x")).limit(0), queries).count() == 0
    assert s.search(make((1, "x")), queries.limit(0)).count() == 0
