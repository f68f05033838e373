import pytest

ODD = [None, "", "\n", " \t ", "x", "word " * 3000, "a" * 5000, "Zürich \U0001F600 漢字", "Same text here twice over", "Same text here twice over"]


@pytest.fixture()
def odd_docs(spark):
    """Texts made up for the tests: nulls, blanks, long words, copies; columns with clashing names."""
    rows = [(i, t, 1.5, f"k{i}", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, key string, ids array<int>").coalesce(2)


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
