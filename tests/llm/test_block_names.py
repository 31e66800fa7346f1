import hashlib
import random
import re
from collections import defaultdict

from vitrine.llm import block_names as b


def check(docs):
    rows = [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]
    body = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[body(text)].append((-len(text), doc_id is None, doc_id))
    want = sorted(((doc_id, min(groups[body(text)])[2], len(groups[body(text)]), hashlib.sha256(body(text).encode()).hexdigest())
                   for doc_id, text in rows), key=str)
    got = b.exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_documents(documents):
    check(documents)


def test_long_texts_that_differ_late(make):
    # Made-up texts: same head and length, and the same blocks in another order.
    rng = random.Random(3)
    blocks = ["".join(rng.choices("abé😀", k=b.BLOCK)) for _ in range(5)]
    whole = "".join(blocks)
    swapped = "".join([blocks[0], blocks[2], blocks[1], *blocks[3:]])
    check(make((1, whole), (2, whole[:9] + " \n" + whole[9:]), (3, swapped), (4, whole[:-1] + "z"), (5, whole), (6, swapped),
               (7, None), (8, ""), (9, " \t"), (None, ""), (None, whole), (10, "x y"), (11, "xy"), (11, "xy")))


def test_empty_table(make):
    assert b.exact_duplicates(make((1, "x")).limit(0)).count() == 0
