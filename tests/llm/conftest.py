"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, run string"
PASSAGE = "one long passage of words that is shared by many documents and never ends before the very last word"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Ids with nulls and repeats; texts that are null, empty, blank, very long, copied and nearly copied."""
    chance = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "été", "Ñandú", "the", "of", "x", "don't", "42", "#tag", "..."]

    def text(n: int) -> str:
        return "".join(chance.choice(words) + chance.choice([" ", " ", "  ", "\n", ", ", "\t"]) for _ in range(n))

    texts = [None, "", " \n ", "one", "Two words", PASSAGE, text(20_000), *(text(chance.randrange(1, 150)) for _ in range(60))]
    texts += [texts[10]] * 5 + [f"{texts[11]} {PASSAGE} {text(5)}" for _ in range(6)] + [f"{texts[12]}{word}" for word in words]
    found = [(i, t, None if i % 5 else "en", "clash", None) for i, t in enumerate(texts)]
    return [*found, found[8], found[8], (None, texts[10], None, None, None), (None, None, None, None, None), (3, None, "en", None, "x")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
