"""Packing: every piece once, no gaps, close to the fewest sequences."""

from __future__ import annotations

import random
from collections import Counter
from functools import lru_cache
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing

TOKENIZER_FILE = "word_bpe_49k.json"


def planned(counts: dict[int, int], capacity: int) -> int:
    """Check a plan's contents and return its number of sequences."""
    plan = packing.plan_sequences(counts, capacity)
    held: Counter[int] = Counter()
    for room, entries in plan.by_room.items():
        for number, contents in entries:
            assert sum(length * each for length, each in contents) == capacity - room
            for length, each in contents:
                held[length] += number * each
    assert held == Counter({length: n for length, n in counts.items() if n})
    return plan.sequences()


def test_small_packings_are_optimal():
    @lru_cache(None)
    def fewest(pieces: tuple[int, ...], room: int) -> int:
        """Try every place of the longest piece next to what was started."""
        if not pieces:
            return 0
        options = [1 + fewest(pieces[1:], 10 - pieces[0])]
        for i, piece in enumerate(pieces):
            if piece <= room:
                options.append(fewest(pieces[:i] + pieces[i + 1:], room - piece))
        return min(options)

    draw = random.Random(5)
    over = 0
    for _ in range(40):
        pieces = tuple(sorted((draw.randint(1, 10) for _ in range(8)), reverse=True))
        over += planned(Counter(pieces), 10) - fewest(pieces, 0)
    assert 0 <= over <= 2


def drawn_lengths(shortest: int) -> np.ndarray:
    lengths = np.random.default_rng(7).lognormal(6.5, 0.8, 40_000).astype(int)
    return np.minimum(lengths[lengths >= shortest], 2048)


def test_natural_lengths_fill_sequences():
    lengths = drawn_lengths(1)
    counts = Counter(lengths.tolist())
    assert planned(counts, 2048) <= 1.002 * lengths.sum() / 2048
    assert planned({n: 1000 * c for n, c in counts.items()}, 2048) <= 1.002 * 1000 * lengths.sum() / 2048


@pytest.mark.parametrize("shortest", [300, 500])
def test_large_pieces_pack_better_than_by_best_fit(shortest):
    counts = Counter(drawn_lengths(shortest).tolist())
    best_fit = packing.Plan(2048)
    for length in sorted(counts, reverse=True):
        best_fit.best_fit(length, counts[length])
    assert planned(counts, 2048) <= best_fit.sequences()


def test_documents_survive_packing(spark, documents, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    special = "a <|endoftext|> of naïve text's end, isn't it? ﬁ é Ⅷ 3rd x\x0b\x1fy  "
    extra = spark.createDataFrame([(-5, special, "s", "x", 1)], documents.schema)
    placed = packing.place_pieces(packing.cut_documents(documents.union(extra), path, 64), 64).collect()

    def encoded(text: str | None) -> list[int]:
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]

    unpacked: dict = {}
    for row in sorted(placed, key=lambda r: r.piece):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length and row.start == 64 * row.piece
        unpacked.setdefault(row.doc_id, []).extend(ids)
    for row in documents.union(extra).groupBy("doc_id", "text").count().collect():
        if row["count"] == 1:
            assert unpacked[row.doc_id] == encoded(row.text)
    assert sum(r.length for r in placed) == sum(len(encoded(t)) for t in [*texts, texts[8], "no id", special])

    by_sequence: dict[int, list] = {}
    for row in placed:
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for rows in by_sequence.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 64
    joined = packing.join_sequences(spark.createDataFrame(placed)).collect()
    expected = {s: b"".join(r.ids for r in sorted(rows, key=lambda r: r.offset)) for s, rows in by_sequence.items()}
    assert {r.sequence_id: bytes(r.ids) for r in joined} == expected


def test_odd_tables(spark, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    assert packing.place_pieces(packing.cut_documents(no_documents, path)).collect() == []
    with pytest.raises(ValueError):
        packing.place_pieces(spark.createDataFrame([(11,)], "length int"), 10)
