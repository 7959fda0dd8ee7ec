import pytest


@pytest.fixture()
def corpus(spark):
    """Build a documents table from (doc_id, text) pairs, with columns whose names could clash with the operators' own."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, shelf string, bucket string, part string"
        full = [(i, t, "en", "s", len(t or ""), "x", None, "p") for i, t in rows]
        return spark.createDataFrame(full, schema).repartition(3)

    return make
