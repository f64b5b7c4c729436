"""Builders of small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string"


@pytest.fixture(scope="session")
def prose():
    """Random sentences of invented words, the same for the same seed."""

    def make(seed: int, n: int = 60) -> str:
        chance = random.Random(seed)
        return " ".join("".join(chance.choice("abcdeilmnorstu") for _ in range(chance.randint(2, 8))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from (doc_id, text) or (doc_id, text, lang, source); `start` is an extra column."""

    def make(rows):
        full = [(i, t, *(more or (None, None)), len(t or ""), "kept") for i, t, *more in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank, tiny, long, repeated and non-Latin texts."""
    return [None, "", " \n\t ", "a", "ß", "日本語 テキスト", prose(1), prose(1), prose(2, 20_000), "x" * 70_000, "one two three", "\n".join(["same line here"] * 9)]
