import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def words():
    """Invented words, the same in every run."""
    pick = random.Random(4)
    return ["".join(pick.choices("abdegilmnoprstu", k=pick.randint(3, 9))) for _ in range(4000)]


@pytest.fixture
def documents(spark):
    """Builds a table with the columns of ``documents`` from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)
    return build


@pytest.fixture
def odd_documents(documents, words):
    """Null, empty, repeated and very long texts, odd characters, and a repeated row."""
    text = " ".join(words[:200])
    return documents([(1, None), (2, ""), (3, " \n\t "), (4, text), (5, text), (5, text),
                      (6, "x"), (7, "a" * 50_000), (8, "\x00   𝒳é ß퟿"),
                      (9, " ".join(words * 20)), (None, text)])
