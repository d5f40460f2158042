"""Rows with every oddity the corpus operators have to bear; all of them are made up."""

import pytest

ODD = [
    (1, "The first line of all.\nA second line here.", 1, "x", 9),
    (2, "the first LINE of all. \nsomething else entirely", 2, "y", 9),
    (2, "the first LINE of all. \nsomething else entirely", 2, "y", 9),
    (3, None, 3, None, None),
    (4, "", 4, "", 0),
    (5, " \n\t\n ", 5, "", 5),
    (None, "a row without an id\nThe first line of all.", 6, "z", 1),
    (7, "é ÉÉ ß   <|endoftext|>  x\r\n" * 3, 7, "z", 1),
    (8, "word " * 30_000, 8, "long", 1),
]
COLUMNS = "doc_id long, text string, quality int, lines string, n_chars long"


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], COLUMNS)
