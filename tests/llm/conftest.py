import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows, a clashing column."""
    words = "the river and the stone of a quiet town in winter with lamps along every narrow street"
    rows = [(i, f"{words} number {i}", "en", f"s{i % 3}", "x") for i in range(60)]
    rows += [(100, None, "en", None, None), (101, "", None, "s1", "x"), (102, "!!! ...", "de", "s1", None)]
    rows += [(103, "word " * 50_000, None, None, "x"), (None, words, "en", "s2", "x"), (None, words, "en", "s2", "x")]
    rows += [(7, f"{words} number 7", "en", "s1", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
