"""Small documents for the operators of strata.llm. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "alpha beta gamma delta river stone 漢字 naïve cloud window harbour quiet letter seven".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    made = (draw.choice(WORDS) + draw.choice(("", "", "ing", "ed", ",", ".")) for _ in range(words))
    return " ".join(made)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    long = prose(1, 3000)
    return [
        None, "", "   \n\t", "one", "two words", "a  b\tc", "a b c", "A b C", long, long, long.replace(" ", "  ", 9),
        long + " end", *(prose(s, 5 * s) for s in range(2, 40)), "!" * 5000, "x" * 9000, "same line here\n" * 50,
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Unique ids, then a repeated row, a null id, and columns whose names
    operators might use themselves."""
    rows = [(100 - i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[8], (None, "no id", "s1", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id string, copy int")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
