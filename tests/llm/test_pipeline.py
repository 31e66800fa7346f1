import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, documents, sf001):
    docs, counts = documents, []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert documents.count() > counts[0] > counts[1] > counts[2] > 0.5 * documents.count()


def test_rows_are_judged_by_their_text(spark, documents, sf001):
    asked = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    clean, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("clean", "other", "third"))
    rows = [(None, clean), (None, clean), (5, clean), (5, clean), (6, other), (6, clean), (None, third), (None, third), (None, asked), (6, asked + " x")]
    docs = spark.createDataFrame([(doc_id, text, "en", "s", 0) for doc_id, text in rows], documents.schema)
    one_each = pipeline.keep_one_of_each_class(spark, docs, sf001).select("doc_id", "text").collect()
    assert sorted(((x.doc_id, x.text) for x in one_each if asked not in x.text), key=str) == sorted([(5, clean), (6, other), (None, third)], key=str)
    kept = pipeline.keep_clean_of_benchmarks(spark, docs, sf001).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[:8], key=str)


def test_run_lists_token_files(spark, sf001):
    rows = pipeline.run(spark, sf001)
    assert rows.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and rows.count() > 0
