"""Small documents built for the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"
WORDS = {
    "en": "the river house under green windows morning people walked along quiet stones".split(),
    "de": "der fluß häuser unter grünen fenstern morgens leute gingen entlang stiller steine".split(),
}


def prose(seed: int, n: int = 60, lang: str = "en") -> str:
    """Made-up sentences of ``n`` words."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS[lang]) + pick.choice(["", "", "s", "ly", "ing"]) for _ in range(n)]
    return " ".join(w + (".\n" if i % 7 == 6 else "") for i, w in enumerate(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds ``documents`` rows from (doc_id, text); two more columns share names with results or inner steps."""

    def make(rows, lang="en"):
        return spark.createDataFrame([(i, t, lang, "site", len(t or ""), 0.5, "x") for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space, a null id, a repeated row, signs only and a very long text."""
    return [(1, None), (2, ""), (3, " \n\t"), (None, prose(1)), (5, prose(2)), (5, prose(2)), (6, "!!! 123 ???"), (7, prose(3, 20_000))]
