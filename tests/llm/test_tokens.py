from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, token_files
from strata.llm.texts import safe_pieces


def test_pieces_make_up_the_text(texts):
    for text in filter(None, texts):
        assert "".join(safe_pieces(text, 50)) == text


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_round_trip(documents, no_documents, texts, tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    with open(path, "rb") as f:
        encoding = bpe._encoding(f.read(), bpe.SPLIT_PATTERN)
    for text in filter(None, texts):  # cutting changes no token
        cut = [i for piece in safe_pieces(text, 50) for i in encoding.encode_ordinary(piece)]
        assert cut == encoding.encode_ordinary(text)
    rows = bpe.tokenize_documents(documents, path).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((r.text or "").encode() for r in documents.collect())
    want = sorted((str(r.doc_id), encoding.encode_ordinary(r.text or "")) for r in documents.collect())
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    assert bpe.tokenize_documents(no_documents, path).collect() == []


def test_token_files(spark, documents, no_documents, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(documents, f"{scratch}/all", path, end_id=7)
    got = token_files.read_token_files(spark, f"{scratch}/all", path).orderBy("start").collect()
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(got) == documents.count()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want, start = {}, 0
    for r in documents.collect():
        packed = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 7], "<u4").tobytes()
        want.setdefault(r.doc_id, set()).add(packed)
    for r in got:
        assert r.start == start and bytes(r.ids) in want[r.doc_id]
        start += len(r.ids) // 4
    token_files.write_token_files(no_documents, f"{scratch}/none", path)
    assert token_files.read_token_files(spark, f"{scratch}/none", path).count() == 0


def test_token_files_keep_every_id(spark, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    ids = [None, None, -(1 << 63), -1, 0, 0, (1 << 63) - 1]
    docs = spark.createDataFrame([(i, "text") for i in reversed(ids)], "doc_id bigint, text string")
    token_files.write_token_files(docs, scratch, path)
    assert [r.doc_id for r in token_files.read_token_files(spark, scratch, path).orderBy("start").collect()] == ids


def test_remembered_pieces_match_the_library(tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encoder = token_files.PieceIds(tokenizer)
    for text in ("It's 'tis we'll x1y2 a.b,c  d\n\n e\u00a0f\u2003g \u3000", "漢字。かな、é!? <|endoftext|>\x1c \x1d", " \t\r\n"):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_count(spark):
    packed = spark.range(1).select(F.lit(bytes(12)).alias("ids"))
    assert packed.select(bpe.token_count(F.col("ids"))).first()[0] == 3
    assert zlib.crc32(bytes(12)) == packed.select(F.crc32("ids")).first()[0]
