import random

from vitrine.llm import template_overlap as o

QUESTION = "If Anna buys 12 apples and Anna gives 5 apples to her friend Tom , how many apples are left after 3 days ?"
QUESTIONS = "item_id long, text string"


def test_documents_with_whole_questions(spark, sf001, texts):
    plain = lambda text: " ".join((text or "").split())
    asked = [plain(row.text) for row in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    holding = {doc_id for doc_id, text in texts.items() if any(x in plain(text) for x in asked)}
    assert {row.doc_id for row in o.documents_with_questions(spark, sf001).collect()} == holding


def test_reparameterised_questions(spark, make):
    # Made-up variants of one question.
    other = QUESTION.replace("Anna", "Maria").replace("12", "340").replace("Tom", "Paul").replace("days", "hours")
    mixed = QUESTION.replace("Anna gives", "Maria gives")
    docs = make((1, "Some words before . " + other), (2, mixed), (3, QUESTION.replace("apples", "pears")), (4, None), (5, ""), (None, QUESTION), (6, QUESTION), (6, QUESTION))
    asked = spark.createDataFrame([(7, QUESTION), (8, None), (9, "short one"), (7, QUESTION), (None, QUESTION), (10, "five words are enough here")], QUESTIONS)
    found = {(row.doc_id, row.item_id): row.windows for row in o.find_questions(docs, asked).collect()}
    assert set(found) == {(1, 7), (2, 7), (6, 7)}
    assert found[2, 7] < found[1, 7] == found[6, 7]


def test_empty_tables(spark, make):
    asked = spark.createDataFrame([(7, QUESTION)], QUESTIONS)
    assert o.find_questions(make((1, QUESTION)).limit(0), asked).count() == 0
    assert o.find_questions(make((1, QUESTION)), asked.limit(0)).count() == 0


def kind(word):
    word = word.strip(o.EDGES)
    if any(x.isdigit() for x in word):
        return "number"
    if word.lower() in o.UNITS:
        return "unit"
    return "name" if word[:1].isupper() else None


def same_template(left, right):
    """Whether two windows differ in nothing but values that replace each other one to one."""
    pairs = []
    for a, b in zip(left, right):
        a, b = a.strip(o.EDGES), b.strip(o.EDGES)
        if kind(a) != kind(b) or (kind(a) is None and a != b):
            return False
        if kind(a):
            pairs.append((a, b))
    swapped = len(set(pairs)) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    return all(a == b for a, b in pairs) or (2 * len(pairs) <= len(left) and swapped)


def test_changed_questions_equal_a_plain_search(spark, make):
    # Made-up questions and texts with other values, some of them exchanged inconsistently.
    rng = random.Random(11)
    plain = "the train leaves with more people than a bus so how many seats stay free when it stops".split()
    values = ["Anna", "Tom", "Rio", "3", "12", "40", "days", "hours", "km"]
    questions = [[rng.choice(values) if rng.random() < 0.35 else rng.choice(plain) for _ in range(rng.choice((4, 6, 9, 13, 20)))] for _ in range(25)]
    docs = []
    for doc_id in range(150):
        words = list(rng.choice(questions))
        swap = dict(zip(values, rng.sample(values[:3], 3) + rng.sample(values[3:6], 3) + rng.sample(values[6:], 3)))
        words = [swap.get(x, x) for x in words]
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = rng.choice(values + plain)
        docs.append((doc_id, rng.choices(plain, k=rng.randrange(6)) + words + rng.choices(plain, k=rng.randrange(6))))
    want = set()
    for item_id, asked in enumerate(questions):
        width = min(o.WINDOW, len(asked))
        for doc_id, words in docs:
            if width >= o.LEAST_WORDS and any(same_template(asked[i:i + width], words[j:j + width])
                                              for i in range(len(asked) - width + 1) for j in range(len(words) - width + 1)):
                want.add((doc_id, item_id))
    asked = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(questions)], QUESTIONS)
    found = o.find_questions(make(*[(i, " ".join(x)) for i, x in docs]), asked)
    assert len(want) > 50 and {(row.doc_id, row.item_id) for row in found.collect()} == want
