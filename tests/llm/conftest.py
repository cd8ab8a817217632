import pytest

WORDS = "river stone market quiet window garden letter winter morning paper engine valley silver coffee bridge summer".split()


def prose(start: int, n: int) -> str:
    """Made-up text of n words that repeats nothing for long."""
    return " ".join(WORDS[(start * 7 + i * i + i // 5) % len(WORDS)] + str((start * 31 + i) % 97) for i in range(n))


@pytest.fixture(scope="session")
def awkward(spark):
    """Made-up documents with NULLs, empty and long texts, repeated rows, and columns named like results."""
    long = prose(3, 30_000)
    rows = [
        (1, None, None, None, 0.1),
        (2, "", "en", "a", 0.2),
        (3, " \n\t ", "en", "a", 0.3),
        (4, prose(1, 60), "en", "a", 0.4),
        (5, prose(1, 60), "en", "b", 0.5),
        (6, prose(1, 60) + " more", "fr", "b", 0.6),
        (7, long, "en", "b", 0.7),
        (8, long, "en", "b", 0.8),
        (9, "one", "en", None, 0.9),
        (9, "one", "en", None, 0.9),
        (10, "42 !! 7", "fr", "c", 1.0),
        (11, "ONE", None, "c", 1.1),
        (12, "naïve ▁ café x  y\x00🎉\n", "fr", "c", 1.2),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double").selectExpr(
        "*", "score AS kept", "score AS node", "score AS component_id"
    )


@pytest.fixture(scope="session")
def unnamed(spark, awkward):
    """The text and doc_id of ``awkward`` and of made-up documents without an id, next to an id that no double holds."""
    rows = [(None, prose(1, 60)), (None, "alone"), (None, "twice"), (None, "twice"), (2**53 + 1, "large id")]
    return awkward.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).coalesce(1)


@pytest.fixture(scope="session")
def labels(spark):
    """Made-up labels; some are NULL or belong to no document."""
    return spark.createDataFrame([(i, i % 2 if i != 3 else None, int(i == 5)) for i in range(1, 15)], "doc_id long, quality int, toxic int")
