"""Small document tables for the corpus operators."""

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Make documents from (doc_id, text) rows; the extra columns have names that the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, words string, row long").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long and repeated texts."""
    return [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "one two three"), (6, "one two three"), (7, "wörd " * 30_000), (8, "\x1c<|endoftext|> é  ́x\n\n 12 ½")]
