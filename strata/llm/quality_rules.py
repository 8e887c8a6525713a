"""Quality rules on whole texts: word and line repetition, and compression
bands.

Natural prose compresses within a narrow band that widens with the length of
the text. Text far above its band repeats itself; text far below it is close
to random (Base64 data, key material). Hexadecimal digits compress about as
well as prose, so this does not tell them apart.

The ratio is taken over the whole document and over chunks of fixed size, the
last of which ends with the text, so a repetitive or random passage inside a
long sound text shows up too. Tolerated are passages that fill less than about
half of each chunk they touch, and stray chunks up to a twentieth of all: none
in texts below 20 chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

# Shares by which a band's floor sinks and its ceiling rises for each further
# byte a letter takes.
WIDE_FLOOR = 0.1
WIDE_CEILING = 0.6


@dataclass(frozen=True)
class Band:
    """Allowed ratio of raw to compressed bytes for texts below ``below``
    bytes (None: any length), for letters of one byte each."""

    below: int | None
    lowest: float
    highest: float

    def holds(self, ratio: float, letter_bytes: float) -> bool:
        """Letters of more bytes widen the band both ways. The same text in an
        alphabet of two or three bytes a letter compresses more times; scripts
        with thousands of characters carry more in each byte."""
        wider = letter_bytes - 1
        return self.lowest * (1 - WIDE_FLOOR * wider) <= ratio <= self.highest * (1 + WIDE_CEILING * wider)


@dataclass(frozen=True)
class CompressionLimits:
    """Bands by length for whole documents, one band for chunks, and the
    compression level they are meant for. The floors lie between random
    letters and digits, which compress up to 1.45 times, and prose. A compressed
    text carries its frame and code table, so short texts have a lower floor."""

    bands: tuple[Band, ...] = (
        Band(128, 1.05, 3.0),
        Band(192, 1.09, 3.0),
        Band(256, 1.15, 3.0),
        Band(384, 1.27, 3.2),
        Band(512, 1.33, 3.2),
        Band(1024, 1.39, 3.2),
        Band(16 * 1024, 1.5, 3.5),
        Band(256 * 1024, 1.5, 4.0),
        Band(None, 1.5, 5.0),
    )
    chunk_bytes: int = 8192
    chunk_band: Band = Band(None, 1.5, 4.5)
    # Share of a document's chunks that may lie outside the chunk band.
    stray_chunks: float = 0.05
    level: int = 3


DEFAULT_LIMITS = CompressionLimits()

RESULT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, zstd_ratio double, stray_chunk_share double, kept boolean"
)


def repeated_window_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``window`` words (a power of two) found
    at least twice. Windows get exact numbers by doubling: the pair of numbers
    of two neighbouring half windows numbers the whole one."""
    if len(words) <= window:
        return 0
    vocabulary = {word: i for i, word in enumerate(set(words))}
    number = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    half = 1
    while half < window:
        pairs = number[:-half] * (int(number.max()) + 1) + number[half:]
        _, number, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        half *= 2
    steps = np.zeros(len(words) + 1, np.int64)
    repeated = np.flatnonzero(counts[number] > 1)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + window, -1)
    return int(np.count_nonzero(np.cumsum(steps)[:-1]))


def bytes_per_letter(data: bytes) -> float:
    """UTF-8 bytes per code point; 1 for the empty text."""
    if data.isascii():
        return 1.0
    starts = np.count_nonzero(np.frombuffer(data, np.int8) >= -64)  # all but continuation bytes
    return len(data) / max(starts, 1)


def compression(data: bytes, limits: CompressionLimits, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of stray chunks, and whether both are
    within the limits. The empty text has ratio 0."""
    ratio = len(data) / len(packer.compress(data))
    band = next(b for b in limits.bands if b.below is None or len(data) < b.below)
    size, stray = limits.chunk_bytes, 0
    starts = list(range(0, len(data) - size + 1, size))
    if starts and len(data) % size:
        starts.append(len(data) - size)
    for start in starts:
        chunk = data[start:start + size]
        stray += not limits.chunk_band.holds(size / len(packer.compress(chunk)), bytes_per_letter(chunk))
    share = stray / len(starts) if starts else 0.0
    return ratio, share, band.holds(ratio, bytes_per_letter(data)) and share <= limits.stray_chunks


def measure(text: str | None, limits: CompressionLimits, packer: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split at ASCII white space only
    spaces = sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_window_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    ratio, stray, within = compression(data, limits, packer)
    return (len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
            repeats, failed, ratio, stray, not failed and within)


def quality(text: Column, limits: CompressionLimits = DEFAULT_LIMITS) -> Column:
    """Measures and verdict of a text column as one struct (see ``RESULT``).

    A null text counts as empty; empty texts fail the word minimum.
    """

    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=limits.level)
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame([measure(t, limits, packer) for t in texts], columns=names)

    return judge(text)


def judge_documents(docs: DataFrame, limits: CompressionLimits = DEFAULT_LIMITS) -> DataFrame:
    """One row per document: doc_id, the measures and ``kept``. Rows are
    judged one by one, so repeated rows and null ids keep their rows."""
    return docs.select("doc_id", quality(F.col("text"), limits).alias("judged")).select("doc_id", "judged.*")


def keep_good(docs: DataFrame, limits: CompressionLimits = DEFAULT_LIMITS) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(quality(F.col("text"), limits)["kept"])
