"""Small invented tables with the rows that break careless code."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i}" for i in range(400))
# Made up for the tests: copies, near copies, blanks, signs of several bytes.
TEXTS = [None, "", " \n ", "One two", "ONE two", "one TWO", LONG, LONG + " end", LONG.replace("word7 ", "other "), "É à ß " * 40,
         "É à ß " * 40, "é à ß " * 40, "Of " * 200, "start " + LONG[:400], LONG[:380] + "\nlast line", "x"]


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, id string, node string").repartition(3)
