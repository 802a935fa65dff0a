import random

import pytest
from pyspark.sql import Row


def _words(seed, n, letters="abcdefg"):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))][0]


@pytest.fixture(scope="session")
def texts():
    """Texts by id: shared passages, copies, near copies, blanks of all kinds, and odd values. All are made up."""
    shared = _words(1, 60)
    base = _words(2, 300)
    near = base.split()
    near[150] = "changed"
    return {
        1: base,
        2: base,
        3: " ".join(near),
        4: _words(3, 50) + "\n" + shared + " " + _words(4, 20),
        5: shared + "\t" + _words(5, 40) + ".\n\n" + shared,
        6: "",
        7: None,
        8: "é ü  word joined \x0b end",
        9: "one",
        10: "one",
        11: "ha " * 90,
        12: _words(6, 6000),
        13: _words(7, 12) + " Licensed under the Apache License, GNU General Public\nLicense; CC-BY. " + _words(8, 3),
        14: "x" * 450,
    }


SCHEMA = "doc_id long, text string, source string, score string, chunk int, embedding string"


@pytest.fixture()
def docs(spark, texts):
    """The texts as a table with columns whose names the operators use themselves."""
    rows = [Row(i, t, None if i % 4 == 0 else f"s{i % 3}", "own", 7, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def odd_docs(spark):
    """A NULL id and rows that repeat."""
    return spark.createDataFrame([Row(None, "some text here", None, None, None, None)] + [Row(1, "again and again", "s", None, None, None)] * 2, SCHEMA)
