"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The driver reads the rank file (about a megabyte) and broadcasts it, so
executors need no copy. Long texts are encoded in pieces cut where a token
must end, which bounds the memory of one call. Token ids travel as packed
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import safe_pieces

# How the vocabulary expects text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    ids = [np.array(encoding.encode_ordinary(piece), "<u4") for piece in safe_pieces(text)]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def _ranks(rank_file: str) -> Broadcast:
    with open(rank_file, "rb") as f:
        return SparkSession.active().sparkContext.broadcast(f.read())


def encode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, packed in a binary column. A null text
    counts as empty and has no ids."""
    ranks = _ranks(rank_file)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value, pattern)
        return pa.array((encode_text(encoding, t.as_py() or "").tobytes() for t in texts), pa.binary())

    return ids(text)


def decode(ids: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The raw bytes that packed token ids stand for; null ids give empty
    bytes. Ids cut inside a character give bytes that are not UTF-8."""
    ranks = _ranks(rank_file)

    @F.arrow_udf("binary")
    def raw(packed: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value, pattern)
        return pa.array((encoding.decode_bytes(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed),
                        pa.binary())

    return raw(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("bigint")


def tokenize_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per input row: doc_id, its packed token ids, and the bytes that
    decoding them gives back. Ids may be null or repeat."""
    encoded = docs.select("doc_id", encode(F.col("text"), rank_file).alias("ids"))
    return encoded.select("doc_id", "ids", decode(F.col("ids"), rank_file).alias("decoded"))
