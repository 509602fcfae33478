import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, n_words string, doc string, hash int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, source),
    with further columns whose names operators may use themselves."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 0, 1, "x", "y", 2) for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences that don't repeat: words of a seeded draw."""
    import random

    def make(seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abdegiklmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(n))

    return make
