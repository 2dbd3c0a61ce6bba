import pytest


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of (doc_id, text) rows, with columns that operators might add themselves."""

    def make(rows, lang="en", source="a"):
        full = [(i, text, lang, source, len(text or ""), "own", 5) for i, text in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, shard string, size int"
        return spark.createDataFrame(full, schema)

    return make
