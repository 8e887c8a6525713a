from __future__ import annotations

import base64
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from strata.llm import quality_model, quality_rules

from .conftest import prose


def repeated_by_force(words: list[bytes], size: int = 8) -> int:
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(windows)
    return len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + size)})


def test_repeated_windows():
    draw = random.Random(2)
    for length in (0, 7, 8, 9, 40, 300):
        words = [draw.choice((b"a", b"b", b"c")) for _ in range(length)]
        assert quality_rules.repeated_window_words(words) == repeated_by_force(words)


def test_measures(documents, no_documents):
    for r in documents.select("text", quality_rules.quality(F.col("text")).alias("q")).collect():
        text, q = r.text or "", r.q
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeats = repeated_by_force([w.encode() for w in words])
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeats)
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert q.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))
        assert not (q.base_failed and q.kept)
    assert quality_rules.judge_documents(no_documents).count() == 0
    assert quality_rules.keep_good(documents).columns == documents.columns


def test_compression_bands():
    draw = random.Random(4)
    limits, packer = quality_rules.DEFAULT_LIMITS, zstandard.ZstdCompressor(level=3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    invented = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9))) for _ in range(4000))
    encoded = "".join(draw.choices(letters, k=30_000)).encode()  # random text, such as encoded files
    assert quality_rules.compression(invented.encode(), limits, packer)[2]
    assert not quality_rules.compression(b"the same words again and again " * 400, limits, packer)[2]
    assert not quality_rules.compression(draw.randbytes(20_000), limits, packer)[2]
    assert quality_rules.compression(encoded, limits, packer)[0] < quality_rules.compression(invented.encode(), limits, packer)[0]
    mixed = invented.encode() + b"spam " * 20_000  # a long repetitive part in a sound text
    assert not quality_rules.compression(mixed, limits, packer)[2]


def within_bands(text: str | bytes) -> bool:
    data = text.encode() if isinstance(text, str) else text
    return quality_rules.compression(data, quality_rules.DEFAULT_LIMITS, zstandard.ZstdCompressor(level=3))[2]


def invented_text(draw: random.Random, letters: str, size: int) -> str:
    """Made-up words over an alphabet, some more common than others."""
    words = ["".join(draw.choices(letters, range(len(letters), 0, -1), k=draw.randint(2, 9))) for _ in range(2000)]
    text = " ".join(draw.choices(words, [1 / (i + 5) for i in range(2000)], k=size))
    return text.encode()[:size].decode(errors="ignore")


@pytest.mark.parametrize("size", [120, 180, 240, 370, 500, 1000, 1600, 8000, 60_000, 540_000])
def test_encoded_text_is_rejected(size):
    draw = random.Random(size)  # random data made up for the test, not real keys or files
    assert not within_bands(base64.encodebytes(draw.randbytes(size))[:size])
    keys = " ".join("".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(3, 10)))
                    for _ in range(size // 4))
    assert not within_bands(keys[:size])
    assert within_bands(invented_text(draw, "etaoinshrdlucmfwypvbgk", size))
    # Thousands of characters, drawn one by one: the least compressible writing there is.
    signs = [chr(c) for c in draw.sample(range(0x4E00, 0x9FA5), 4000)]
    assert within_bands("".join(draw.choices(signs, [(i + 12) ** -1.15 for i in range(4000)], k=size // 3)))


def test_encoded_passage_is_rejected():
    draw = random.Random(6)
    sound = invented_text(draw, "etaoinshrdlucmfwypvbgk", 60_000).encode()
    assert within_bands(sound)
    assert not within_bands(sound + base64.encodebytes(draw.randbytes(30_000)))


@pytest.mark.parametrize("junk", ["x", "the same sentence once more. "], ids=["character", "sentence"])
@pytest.mark.parametrize("sound, stray", [(84_000, 16_000), (12_000, 6_000)], ids=["two chunks", "the rest"])
def test_repetitive_passage_is_rejected(junk, sound, stray):
    text = invented_text(random.Random(8), "etaoinshrdlucmfwypvbgk", sound)
    assert within_bands(text)
    assert not within_bands(text + (junk * stray)[:stray])


@pytest.mark.parametrize("first", [0x430, 0x915, 0xE01], ids=["Cyrillic", "Devanagari", "Thai"])
@pytest.mark.parametrize("size", [700, 3000, 12_000, 60_000, 300_000])
def test_bands_fit_other_scripts(first, size):
    latin = "etaoinshrdlucmfwypvbgk"
    other = str.maketrans(latin, "".join(chr(first + i) for i in range(len(latin))))
    text = invented_text(random.Random(size), latin, size)
    assert within_bands(text) and within_bands(text.translate(other))
    assert not within_bands((text[:60] * (size // 60)).translate(other))


def test_model_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.score_documents(docs, labels)
    assert scored.count() == docs.count()
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95  # always answering 1 gives 0.85


def test_model_equals_a_direct_computation(spark):
    draw, k = np.random.default_rng(1), len(quality_model.STATISTICS)
    mixing = draw.normal(size=(2, k, k)) / 3
    rows = [draw.normal(size=(n, k)) @ mixing[label] + label for label, n in enumerate((80, 120))]
    frame = spark.createDataFrame([(r.tolist(), label) for label, own in enumerate(rows) for r in own] + [([9.0] * k, None)],
                                  "stats array<double>, label int")
    tested, logs = draw.normal(size=(30, k)), []
    for own in rows:
        covariance = np.cov(own.T, bias=True)
        spread = np.diag(covariance.diagonal() + 1e-3)
        shrunk = 0.9 * covariance + 0.1 * spread + 1e-3 * np.eye(k)
        off = tested - own.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(shrunk), off)
        logs.append(np.log((len(own) + 1) / 202) - 0.5 * np.linalg.slogdet(shrunk)[1] - 0.5 * distance)
    want = 1 / (1 + np.exp(logs[0] - logs[1]))
    assert quality_model.fit(frame).probabilities(tested) == pytest.approx(want, abs=1e-8)


def test_scores_of_odd_documents(spark, documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60, 100)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    rows = quality_model.score_documents(documents, labels).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality_model.score_documents(no_documents, labels).count() == 0
    unlabelled = quality_model.score_documents(documents, labels.where("false")).collect()
    assert all(r.score == pytest.approx(0.5) for r in unlabelled)


def test_statistics_are_finite():
    for text in (None, "", " ", "!!!", prose(3, 50)):
        stats = quality_model.text_statistics(text)
        assert len(stats) == len(quality_model.STATISTICS) and all(abs(s) < 100 for s in stats)
