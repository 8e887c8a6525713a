"""SimHash near-duplicate groups found with Golay-code fuzzy hashing.

A fingerprint has 64 bits, one per majority vote of the text's shingle
hashes. Two fingerprints that differ in at most two bits are found so:

* The bits form three segments. Two differing bits leave at least one segment
  without any (pigeonhole), and put at most two into its neighbour.
* The perfect binary Golay code decodes the neighbour to its nearby codewords:
  one if the segment is within two bits of a codeword, else six. Segments that
  differ in at most two bits always share one of them.
* So links share a key made of one exact segment and one codeword index of the
  next segment: up to 18 keys a fingerprint. Fingerprints with equal keys are
  compared bit by bit.

Equal fingerprints are merged before any of this, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint
from .components import connected_components
from .row_ids import with_unique_ids

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

# Generator polynomial of the Golay code of length 23 with 12 data bits:
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011

# First bit and width of the three fingerprint segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Fingerprints of one key that a task compares with each other; those of
# fuller keys are linked through their common neighbours instead.
BUCKET_LIMIT = 2048

_HASHES_AT_ONCE = 1 << 16


def fingerprint_text(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the XXH64 hashes of the
    text's word shingles. Shorter texts hash whole; without words it is 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII case and space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, last, _HASHES_AT_ONCE):
        spans = zip(starts[i:i + _HASHES_AT_ONCE], ends[i:i + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint_text(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return prints(text)


@lru_cache(maxsize=1)
def _golay_errors() -> np.ndarray:
    """Per syndrome, the error patterns that lead to the nearby codewords: six
    columns, the first repeated where there is only one."""
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            found = patterns.setdefault(int(_syndrome(np.array([error]))[0]), [])
            if weight < 4 or found[0].bit_count() == 3:
                found.append(error)
    return np.array([(patterns[s] * 6)[:6] for s in range(1 << 11)], np.int64)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """The nearby codewords of each word, by their 12 data bits: six columns,
    with repeats where one codeword is closest."""
    return (words[:, None] ^ _golay_errors()[_syndrome(words)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint (unsigned), 18 columns with repeats."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = codeword_indices(parts[(i + 1) % 3])
        keys.append((np.int64(i) << 34 | exact << 12)[:, None] | near)
    return np.concatenate(keys, axis=1)


def key_table(prints: DataFrame) -> DataFrame:
    """(key, fp) for every fingerprint of the column fp."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.sort(fuzzy_keys(values.view(np.uint64)), axis=1)
            first = np.ones(keys.shape, bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            owner = np.broadcast_to(values[:, None], keys.shape)
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(owner[first])], ["key", "fp"])

    return prints.select("fp").mapInArrow(expand, "key bigint, fp bigint")


def link_bucket(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Compare all fingerprints of one key. The links returned connect what
    chains of close fingerprints connect: one fewer than each chain's members."""
    links, rest = [], members
    while len(rest) > 1:
        group, rest = rest[:1], rest[1:]
        while len(group) and len(rest):  # widen by everything close to the newest members
            newest, group = group[:64], group[64:]
            near = np.bitwise_count((rest[:, None] ^ newest).view(np.uint64)) <= max_bits
            reached = near.any(axis=1)
            links += zip(rest[reached].tolist(), newest[near[reached].argmax(axis=1)].tolist())
            group, rest = np.concatenate((group, rest[reached])), rest[~reached]
    return links


def close_links(keys: DataFrame, max_bits: int = MAX_BITS, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) between fingerprints that share a key and differ in at
    most ``max_bits`` bits. The members of a key with more than ``limit``
    fingerprints are returned as links to themselves instead."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, full = None, np.empty(0, np.int64), False
        for frame in frames:
            if frame.empty:
                continue
            keys, prints = frame["key"].to_numpy(), frame["fp"].to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
            partnered = np.diff(bounds) > 1
            partnered[[0, -1]] = True  # these may go on in another batch
            links: list[tuple[int, int]] = []
            for i in np.flatnonzero(partnered):
                part = prints[bounds[i]:bounds[i + 1]]
                if keys[bounds[i]] != key:
                    links += link_bucket(held, max_bits)
                    key, held, full = keys[bounds[i]], part, False
                else:
                    held = np.concatenate((held, part))
                if full or len(held) > limit:
                    links += zip(held.tolist(), held.tolist())
                    held, full = held[:0], True
            yield pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])
        yield pd.DataFrame(np.array(link_bucket(held, max_bits), np.int64).reshape(-1, 2), columns=["a", "b"])

    spread = keys.repartition("key").sortWithinPartitions("key", "fp")
    return spread.mapInPandas(search, "a bigint, b bigint")


def neighbour_links(prints: DataFrame) -> DataFrame:
    """Links for crowded keys. Two fingerprints differ in at most two bits
    exactly if some value differs from both in at most one bit; all that meet
    at such a value link to its smallest. The work is 65 rows a fingerprint,
    however many are close."""
    flips = F.array(F.lit(0).cast("bigint"), *(F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64)))
    meets = prints.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("at"))
    lowest = meets.groupBy("at").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return meets.join(lowest, "at").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links reach, its own included.

    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows keep their rows. Null ids are never the smallest; a
    component of null ids alone has a null component_id.
    """
    marked = reliable_checkpoint(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    found = reliable_checkpoint(close_links(key_table(prints)))
    crowded = found.where("a = b").select(F.col("a").alias("fp")).distinct()
    links = found.where("a != b").union(neighbour_links(crowded))
    linked = prints.join(connected_components(links).withColumnRenamed("node", "fp"), "fp", "left")
    members = linked.withColumn("root", F.coalesce("root", "fp"))
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(members.join(lowest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each component, one with the smallest doc_id, with all its
    columns. Ids may repeat or be null."""

    def drop(rows: DataFrame) -> DataFrame:
        kept = near_duplicates(rows, shingle).where("doc_id = component_id").select(F.col("doc_id").alias("id"))
        return rows.alias("d").join(kept.alias("k"), F.expr("d.doc_id = k.id"), "left_semi")

    return with_unique_ids(docs, drop)
