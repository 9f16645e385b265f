"""Small document tables for the corpus jobs; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, component_id string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with extra columns whose names the jobs use themselves."""
    def build(texts, ids=None, sources=None):
        ids = list(range(len(texts))) if ids is None else ids
        sources = sources or ["s"] * len(texts)
        return spark.createDataFrame(
            [(i, t, "en", s, len(t or ""), 7, "x") for i, t, s in zip(ids, texts, sources, strict=True)], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated and very long texts, and unusual white space."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéßж") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 120))) for _ in range(25)]
    return [None, "", "  \n\t ", "one", "Two words", prose[0], prose[0], prose[0] + " end", "a b\x1cc  d\r\n\x0be",
            " ".join(rng.choice(words) for _ in range(30_000)), prose[1] + " " + prose[2], *prose]
