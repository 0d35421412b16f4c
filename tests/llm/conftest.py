import pytest

# Made up for the tests: nulls, blanks, repeats, a very long text and a repeated id.
PROSE = "the quick brown fox jumps over the lazy dog while seven old owls watch from a tall grey tree near the river"
ROWS = [
    (1, PROSE, "en", "a"), (2, PROSE + " bank", "en", "a"), (3, "  " + PROSE.upper(), "en", "b"), (4, None, None, None),
    (5, "", "en", "a"), (6, " \t\n", "en", "a"), (7, "word " * 60_000, "en", None), (8, "der alte Mann und das Meer", "de", "b"),
    (8, "der alte Mann und das Meer", "de", "b"), (9, "42 + 17", None, "b"), (10, PROSE.replace("lazy", "läzy"), "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def docs(spark):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "1 AS id", "'x' AS score", "0 AS kept", "'y' AS item_id", "2 AS size")


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
