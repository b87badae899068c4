"""Made-up documents with odd rows, shared by the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest

ENGLISH = "the of and to in is that it was for on are with as this be at have from or one had by word but what some".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, total long, size string, _turn int"


def sentence(rng: random.Random, words: list[str], size: int) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "en", ","]) for _ in range(size))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, blanks, repeated texts, one long text and near copies."""
    rng = random.Random(5)
    found = [(i, sentence(rng, GERMAN if i % 3 == 0 else ENGLISH, rng.randint(5, 120)), "de" if i % 3 == 0 else "en", f"s{i % 4}") for i in range(160)]
    long = sentence(rng, ENGLISH, 400)
    found += [(200 + i, long.replace(" that", f" that{i}", 1), "en", "s0") for i in range(6)]
    found += [(300, None, None, None), (301, "", "en", None), (302, " \n\t ", "en", "s1"), (303, "?! 123 ...", None, "s1"), (304, "One", "en", "s2"),
              (305, sentence(rng, GERMAN, 30_000), "de", "s3"), (306, "two words  and\x85more　", "en", "é"), (307, "x" * 5000, "en", "é")]
    return found + [(400 + i, found[1][1], "en", "s1") for i in range(9)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, 0, 1, "x", 2) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
