import pytest

from tests.conftest import spark


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with copies, near copies, NULLs, empty texts, repeated rows and columns with clashing names."""
    words = [f"w{i}é" for i in range(400)]
    long = " ".join(words[:200])
    near = " ".join([*words[:100], "changed", *words[101:200]])
    shared = " ".join(words[200:240])
    rows = [
        (1, long, "en", "a"), (2, long.upper(), "en", "a"), (3, near, "en", None), (4, f"start {shared} end", "fr", "b"),
        (5, f"other words {shared} here too", "fr", "b"), (6, "", "en", "b"), (7, None, None, None), (8, "one", "de", "c"),
        (9, "One", "de", "c"), (10, " \t\n ", None, "c"), (None, "no id at all", "en", "a"), (11, "x y " * 60, "en", "a"),
        (12, long, "en", "a"), (12, long, "en", "a"),
    ]
    return spark.createDataFrame([(*r, 5, "z") for r in rows],
                                 "doc_id bigint, text string, lang string, source string, size int, spans string")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
