"""Small tables that the tests build. All texts in these tests are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, id string, n long, rank int, label string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, blanks, a very long text, repeated rows and columns whose names operators use inside."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = " ".join(rng.choices(words, k=60)) + ".\n" + " ".join(rng.choices(words, k=40)) + "."
    rows = [
        (1, base, "a"), (2, base, "b"), (3, base.replace(" ", "  ").upper(), "a"), (4, None, None), (5, "", "a"), (6, " \n\t ", "b"),
        (7, "one", "b"), (8, "one two three", "c"), (9, " ".join(rng.choices(words, k=50_000)), "a"), (None, base, "a"), (None, "no id here at all", None),
        (11, "repeated row of text", "c"), (11, "repeated row of text", "c"), (12, base.rsplit(" ", 3)[0] + " x y z", "c"), (13, "ünï çødé 日本語   text", "a"),
    ]
    return spark.createDataFrame([(i, t, s, "x", 7, 1, "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
