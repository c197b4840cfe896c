import pytest


@pytest.fixture
def documents(spark):
    """A function that makes a documents table from (id, text) pairs."""
    def make(rows):
        rows = [(i, text, "en", "web", len(text or "")) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make
