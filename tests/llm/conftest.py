import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with columns whose names operators use themselves."""
    def build(*rows):
        full = [(row[0], row[1], "en", row[2] if len(row) > 2 else "s", 0) for row in rows]
        return (spark.createDataFrame(full, DOCUMENTS).selectExpr(
            "*", "'x' AS row", "1 AS size", "'y' AS key", "2 AS name", "3 AS rows", "4 AS score", "5 AS target", "6 AS bin"))
    return build
