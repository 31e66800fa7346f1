import random

from vitrine.llm import repeated_spans as r


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    words = [(row.doc_id, (row.text or "").encode().split()) for row in rows]
    first = {}
    for doc_id, w in words:
        for i in range(len(w) - 49 if doc_id is not None else 0):
            window = hash(tuple(w[i:i + 50]))
            first[window] = min(first.get(window, doc_id), doc_id)
    want = []
    for doc_id, w in words:
        keep = [True] * len(w)
        for i in range(len(w) - 49 if doc_id is not None else 0):
            if first[hash(tuple(w[i:i + 50]))] < doc_id:
                keep[i:i + 50] = [False] * 50
        want.append((doc_id, len(w), len(w) - sum(keep), b" ".join(x for x, k in zip(w, keep) if k).decode()))
    got = sorted(map(tuple, r.remove_repeated(docs).collect()), key=str)
    assert got == sorted(want, key=str)
    return sum(x[2] for x in got)


def test_documents(documents):
    assert check(documents) > 0


def test_branching_spans(make):
    # Made-up texts: spans of 49 to 120 words shared by many documents in changing surroundings.
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopq")
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 75, 120)] + [["same"] * 130]
    rows = []
    for doc_id in range(60):
        parts = [[word() for _ in range(rng.randrange(40))]]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            parts += [passage[cut:] if rng.random() < 0.4 else passage, [word() for _ in range(rng.randrange(30))]]
        rows.append((doc_id, " ".join(x for part in parts for x in part)))
    rows += [(3, rows[4][1]), (3, rows[4][1]), (None, rows[5][1]), (77, None), (78, ""), (79, "é b " * 60), (80, "é b\n" * 55)]
    assert check(make(*rows)) > 0


def test_repeats_inside_the_owning_document(make):
    # Made-up texts: the second document has the passage twice in equal surroundings, the first once in others.
    for size, removed in ((55, 110), (80, 160), (150, 300)):
        a, b, c, f, x = ([f"{name}{i}" for i in range(size)] for name in "abcfx")
        assert check(make((1, " ".join(c + x + f)), (2, " ".join(a + x + b + a + x + b)))) == removed


def test_empty_table(make):
    assert r.remove_repeated(make((1, "x")).limit(0)).count() == 0


def test_linked_pieces_become_one_path(spark, make):
    # Made-up texts: one passage of 400 words in three documents, between words of their own.
    passage = [f"p{i}" for i in range(400)]
    docs = make(*[(x, " ".join([f"a{x}-{i}" for i in range(90)] + passage + [f"b{x}-{i}" for i in range(90)])) for x in range(3)])
    keyed = docs.selectExpr("doc_id", "xxhash64(text) AS text_key", "text")
    pieces = r.distinct_pieces(r.shared_pieces(keyed, r.Stage(spark, "test"))).cache()
    inner = pieces.where("most > doc_id").count()
    paths = r.compact_paths(pieces).collect()
    assert inner > 5 and len(paths) == 1 and paths[0].doc_id == 0
    assert 90 <= paths[0].start and paths[0].start + paths[0].words <= 490 and paths[0].words > 300


def test_only_equal_words_are_removed():
    words = [b"%d" % i for i in range(60)]
    span = {"start": 5, "words": 50, "skip": 2, "passage": b" ".join(words[3:55])}
    assert r.repeated_words(words, [span]).sum() == 50
    assert not r.repeated_words(words, [span | {"skip": 1}]).any() and not r.repeated_words(words, None).any()
