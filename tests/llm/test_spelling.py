"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from strata.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(counts: dict[str, int], ratio: int) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= ratio * counts[w] else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return rows


def found(spark, counts: dict[str, int], **options) -> dict:
    texts = [(" ".join([w] * n),) for w, n in counts.items()]
    rows = spelling.group_variants(spark.createDataFrame(texts, "text string"), **options).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("length", [1, 2, 4, 7])
def test_variants_match_brute_force(spark, length):
    draw = random.Random(length)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(length, length + 3))) for _ in range(150)}
    # Made-up counts, so that some forms have forms themselves and some tie.
    counts = {w: draw.choice((2, 3, 3, 20, 40, 400)) for w in sorted(words)}
    assert found(spark, counts, min_length=length) == brute_force(counts, 10)


def test_long_chain_of_forms(spark):
    words = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    counts = {w: 2 * 4**i for i, w in enumerate(words)}
    assert found(spark, counts, ratio=4) == brute_force(counts, 4)
    assert {r[1] for r in found(spark, counts, ratio=4).values()} == {"aaabbbb"}


def test_words_of_odd_texts(spark, documents, no_documents, texts):
    rows = [*texts, texts[8], "no id"]
    expected = Counter(w for t in rows for w in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " "
                                                        for c in t or "").lower().split() if len(w) >= 7)
    got = {r.word: r.n for r in spelling.word_counts(documents).collect()}
    assert got == expected
    assert spelling.group_variants(no_documents).collect() == []


def test_capitals_beyond_ascii_stay(spark):
    assert set(found(spark, {"ÉCLAIRÉS": 2, "éclairés": 3})) == {"ÉclairÉs", "éclairés"}
