import random

from vitrine.llm import order_minhash as o


def shingles(text):
    words, seen, out = text.split(), {}, set()
    width = min(len(words), 5)
    for i in range(len(words) - width + 1):
        one = tuple(words[i:i + width])
        seen[one] = seen.get(one, 0) + 1
        out.add((one, seen[one]))
    return out


def compared_classes(texts):
    """The classes that follow from comparing every pair of texts."""
    parts = {doc_id: shingles(text) for doc_id, text in texts.items()}
    ids = sorted(parts)
    parent = {x: x for x in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            short, long = sorted((len(parts[a]), len(parts[b])))
            if short >= 0.8 * long and len(parts[a] & parts[b]) >= 0.8 * len(parts[a] | parts[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in ids}


def test_classes_hold_all_similar_pairs(spark, texts, sf001):
    named = {row.doc_id: row.class_id for row in o.document_classes(spark, sf001).collect()}
    assert named == compared_classes(texts)


def test_large_group_of_copies_and_odd_rows(make):
    # Made-up texts: 300 copies of one text, each with another word changed.
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = [(i, " ".join(base[:i % 200] + [f"changed{i}"] + base[i % 200 + 1:])) for i in range(300)]
    reordered = " ".join(base[100:] + base[:100])
    odd = [(900, None), (901, ""), (902, " "), (903, "one two"), (904, "one  two"), (905, "one three"), (None, "one two"), (903, "one two"), (906, reordered), (907, "w " * 40_000)]
    named = {(row.doc_id, row.class_id) for row in o.near_duplicate_classes(make(*rows, *odd)).collect()}
    assert {b for a, b in named if a is not None and a < 300} == {0}
    assert {x for x in named if x[0] is None or x[0] >= 900} == {(900, 900), (901, 900), (902, 900), (903, 903), (904, 903), (905, 905), (None, 903), (906, 906), (907, 907)}
    assert o.near_duplicate_classes(make((1, "x")).limit(0)).count() == 0


def test_short_text_inside_one_a_word_longer(make):
    words = [f"w{i}" for i in range(9)]
    rows = [(1, " ".join(words[:8])), (2, " ".join(words)), (3, " ".join(words[1:])), (4, " ".join(words[:7])), (5, " ".join(words[::-1]))]
    found = {(row.doc_id, row.class_id) for row in o.near_duplicate_classes(make(*rows)).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)}


def test_pairs_in_a_large_family_with_boilerplate(make):
    """2,000 made-up texts share 70 to 78 % of their shingles; each has one partner that is similar."""
    rng = random.Random(5)
    common = [f"c{i}" for i in range(152)]
    rows = []
    for pair in range(1000):
        own = [f"p{pair}w{i}" for i in range(rng.randint(44, 50))]
        other = own[:-16] + [f"q{pair}w{i}" for i in range(16)]
        rows += [(2 * pair, " ".join(common + own)), (2 * pair + 1, " ".join(common + other))]
    named = {row.doc_id: row.class_id for row in o.near_duplicate_classes(make(*rows)).collect()}
    similar = [x for x in range(0, 2000, 2) if len(shingles(rows[x][1]) & shingles(rows[x + 1][1])) >= 0.8 * len(shingles(rows[x][1]) | shingles(rows[x + 1][1]))]
    assert len(similar) == 1000 and len(shingles(rows[0][1]) & shingles(rows[2][1])) < 0.8 * len(shingles(rows[0][1]) | shingles(rows[2][1]))
    assert all(named[x] == named[x + 1] == x for x in similar)


def test_pairs_that_share_only_frequent_shingles(make):
    """Made-up texts of the same 16 blocks, each without four of them: whatever a similar pair shares, many others have too."""
    rng = random.Random(7)
    blocks = [" ".join(f"b{block}w{i}" for i in range(12)) for block in range(16)]
    texts = {}
    for pair in range(200):
        chosen = sorted(rng.sample(range(16), 12))
        texts[2 * pair] = " ".join(blocks[x] for x in chosen)
        texts[2 * pair + 1] = " ".join(blocks[x] for x in chosen[:-1]) + f" end{pair}"
    expected = compared_classes(texts)
    assert len(set(expected.values())) > 40
    assert {row.doc_id: row.class_id for row in o.near_duplicate_classes(make(*texts.items())).collect()} == expected


def test_family_around_the_threshold_needs_few_pairs(make, monkeypatch):
    """400 made-up texts with up to six changed words each: two are similar if they have at most six between them."""
    rng = random.Random(3)
    base, rows = [f"w{i}" for i in range(300)], []
    for doc_id in range(400):
        words = list(base)
        for place in rng.sample(range(5, 295), 1 + doc_id % 6):
            words[place] = f"changed{doc_id}at{place}"
        rows.append((doc_id, " ".join(words)))
    formed, crowd_pairs = [], o.crowd_pairs

    def counted(*args):
        pairs = crowd_pairs(*args)
        formed.append(pairs.count())
        return pairs

    monkeypatch.setattr(o, "crowd_pairs", counted)
    found = {(row.doc_id, row.class_id) for row in o.near_duplicate_classes(make(*rows)).collect()}
    assert found == {(doc_id, 0) for doc_id in range(400)}
    assert sum(formed) < 5 * len(rows)
