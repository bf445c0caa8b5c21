import pytest

#: Rows made up for these tests: nulls, empty and blank texts, ties, repeated rows and ids, a very long text.
ODD_TEXTS = [
    (1, "One two\nthree  four", "b"),
    (2, "One two three four", "a"),
    (3, "one TWO three four", "a"),
    (3, "one TWO three four", "a"),
    (3, "another text under the same id", None),
    (4, None, "a"),
    (5, "", None),
    (6, " \t\r\n ", "é"),
    (7, "word " * 30_000 + "end", "a"),
    (8, "naïve café £5 😀 " * 40, "b"),
    (None, "a text without an id", "b"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents with odd rows and columns whose names the operators use themselves."""
    rows = [(i, t, s, "x", n) for n, (i, t, s) in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
