"""Small tables and documents for the text-corpus tests."""

from __future__ import annotations

import random

import pytest

DOC_FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with copies, near copies, empty and null texts and odd columns."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(120):
        text = " ".join(rng.choices(words, k=rng.randint(3, 160)))
        rows.append([i, text, "en", f"s{i % 4}"])
    for i in range(120, 150):
        copied = rows[i % 7 * 5][1].split(" ")
        if i % 3:
            copied[rng.randrange(len(copied))] = "edited"
        rows.append([i, " ".join(copied), None, "s0"])
    rows += [[150, None, None, None], [151, "", "en", None], [152, " \n\t ", "en", "s1"], [153, "One two", "en", "s1"]]
    rows += [[154, "ONE  two", "en", "s1"], [155, "word " * 9000, "en", "s2"]]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOC_FIELDS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOC_FIELDS)
