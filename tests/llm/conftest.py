import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def words():
    """Invented words: ``words(n, seed)`` gives n of them, joined by blanks."""
    import random

    def make(n, seed=0):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))
    return make
