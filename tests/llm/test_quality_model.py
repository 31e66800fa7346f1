import numpy as np

from vitrine.llm import quality_model as q


def test_held_out_accuracy(spark, documents, sf001):
    rows = q.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 50 and (rows.predicted == rows.quality).mean() > 0.93
    assert rows[rows.quality == 1].predicted.mean() > 0.97


def test_shares_add_up_and_long_texts_are_read_whole():
    text = "word " * 300_000 + "other" * 300_000
    slots, shares = q.feature_shares(text)
    assert abs(shares.sum() - 1) < 1e-3 and q.REPEATED in slots
    assert len(q.feature_shares("")[0]) == len(q.feature_shares(None)[0]) == 0


def test_odd_rows(spark, make):
    model = q.QualityModel(np.zeros(q.SLOTS, np.float32), 1.0)
    docs = make((1, None), (2, ""), (None, "x"), (2, ""))
    scored = q.score_documents(docs, model, "quality_score")
    assert scored.columns == docs.columns + ["quality_score"]
    assert {round(row.quality_score, 6) for row in scored.collect()} == {0.731059}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert q.fitted_model(docs, labels).score("anything") == 0.5


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(3)
    values = [rng.normal(size=(5, 4)), rng.random(5), rng.normal(size=(4, 2)), rng.normal(size=2)]

    def loss(vectors, shares, weights, bias, label):
        logits = shares @ vectors @ weights + bias
        return np.log(np.exp(logits).sum()) - logits[label]

    for label in (0, 1):
        for place, gradient in zip((0, 2, 3), q.gradients(*values, label)):
            for at in np.ndindex(gradient.shape):
                high, low = [x.copy() for x in values], [x.copy() for x in values]
                high[place][at] += 1e-5
                low[place][at] -= 1e-5
                assert abs((loss(*high, label) - loss(*low, label)) / 2e-5 - gradient[at]) < 1e-7


def test_a_labelled_id_counts_once_and_long_texts_stay_bounded(spark, make):
    long_text = " ".join(f"w{x}" for x in range(20_000))
    docs = make((1, "same text"), (1, "same text"), (1, "other text"), (2, long_text), (3, None), (4, "no label"))
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    found = q.labelled_features(docs, labels, "quality", 10, slots=100)
    assert list(zip(found.doc_id, found.label)) == [(1, 1), (2, 0), (3, 1)]
    assert [len(x) // 4 for x in found.slots][1:] == [100, 0]
