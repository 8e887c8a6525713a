"""Token ids as flat binary files that training jobs memory-map.

Documents are range-partitioned by id, and each partition writes one set of
files, so the files in order hold the documents in order:

* ``NAME.tokens``: all token ids, unsigned, in the smallest width that holds
  the vocabulary (16 or 32 bits);
* ``NAME.offsets``: 64-bit numbers, the token at which each document starts,
  and at the end the number of tokens;
* ``NAME.docs``: the 64-bit document ids, 0 for null ones, which come first.

``index.parquet`` lists the files with their numbers of tokens and null ids. It is
written last and names only files of tasks that succeeded, so a lost executor
leaves at worst some files that nobody reads.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Unicode white space, and letters and digits that are common as such.
_SPACE = "\t-\r \x85\xa0  -     　"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-яぁ-ゖァ-ヺ一-鿿가-힣"

# Pieces that tokenize as they do inside the text: a piece ends before white
# space, or between a letter or digit and a punctuation mark.
_PIECE = re.compile(f"[{_SPACE}]*[0-9{_LETTERS}]+(?=[{_SPACE}.,;:!?])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Pieces that the tokenizer's own splitting leaves whole.
_WORD = re.compile(f" ?[{_LETTERS}]+")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the
# others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}

# Pieces a task remembers, and the longest remembered.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 32

# Bytes of tokens read back and handed to Spark at once.
READ_BYTES = 8 << 20

_INDEX = "part int, name string, documents bigint, null_ids bigint, tokens bigint"


class PieceIds(dict):
    """Packed token ids by text piece, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.dtype = tokenizer, id_type(tokenizer)

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            named = piece.encode().decode("latin-1").translate(BYTE_NAMES)
            ids = [t.id for t in self.tokenizer.model.tokenize(named)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = np.array(ids, self.dtype).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceIds:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return PieceIds(tokenizer)


def _write_partition(batches: Iterator[pa.RecordBatch], definition: str, folder: str, end_id: int):
    """Write the files of one partition of (doc_id, text), sorted by doc_id."""
    task = TaskContext.get()
    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
    encoder = _encoder(definition)
    end = np.array([end_id], encoder.dtype).tobytes()
    store, path = pafs.FileSystem.from_uri(folder)
    at, documents, null_ids = 0, 0, 0
    with ExitStack() as files:
        tokens, offsets, ids = (files.enter_context(store.open_output_stream(f"{path}/{name}.{kind}"))
                                for kind in ("tokens", "offsets", "docs"))
        for batch in batches:
            starts = []
            for text in batch.column(1):
                packed = encoder.encode(text.as_py() or "") + end
                tokens.write(packed)
                starts.append(at)
                at += len(packed) // len(end)
            offsets.write(np.array(starts, "<i8").tobytes())
            ids.write(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            documents += len(starts)
            null_ids += batch.column(0).null_count
        offsets.write(np.array([at], "<i8").tobytes())
    if documents:
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "name": name, "documents": documents,
                                           "null_ids": null_ids, "tokens": at}],
                                         pa.schema([("part", pa.int32()), ("name", pa.string()), ("documents", pa.int64()),
                                                    ("null_ids", pa.int64()), ("tokens", pa.int64())]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every whole text, append ``end_id`` to it, and write the files
    in ascending doc_id order to ``folder``, a URI that all executors share.

    A null text counts as empty and has only the end id. Null ids come first;
    rows that repeat an id keep their rows, next to each other.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    store, path = pafs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(lambda b: _write_partition(b, definition.value, folder, end_id), _INDEX)
    written.write.parquet(f"{folder}/index.parquet")


def read_token_files(spark: SparkSession, folder: str, tokenizer_file: str) -> DataFrame:
    """The documents in the files: doc_id, start (tokens of all documents
    before it) and ids, packed as little-endian unsigned 32-bit integers."""
    dtype = id_type(Tokenizer.from_file(tokenizer_file))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    index = spark.read.parquet(f"{folder}/index.parquet")
    based = index.select("name", "null_ids", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_documents(folder, row["name"], row["base"], row["null_ids"], dtype)

    return based.repartitionByRange(max(index.count(), 1), "base").mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the store is a file system."""
    store, path = pafs.FileSystem.from_uri(f"{folder}/{name}")
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def _read_documents(folder: str, name: str, base: int, null_ids: int, dtype: str) -> Iterator[pa.RecordBatch]:
    tokens, offsets, docs = (_mapped(folder, f"{name}.{kind}", t)
                             for kind, t in (("tokens", dtype), ("offsets", "<i8"), ("docs", "<i8")))
    first = 0
    while first < len(docs):
        # As many documents as fit, one at least.
        last = int(np.searchsorted(offsets, offsets[first] + READ_BYTES // 4, "right")) - 1
        last = min(max(last, first + 1), len(docs))
        packed = [tokens[offsets[i]:offsets[i + 1]].astype("<u4").tobytes() for i in range(first, last)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(docs[first:last]), mask=np.arange(first, last) < null_ids), pa.array(base + np.array(offsets[first:last])),
             pa.array(packed, pa.binary())], ["doc_id", "start", "ids"])
        first = last
