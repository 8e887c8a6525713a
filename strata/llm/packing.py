"""Packing documents into training sequences of a fixed number of tokens.

Only the number of documents of each length matters for a good packing, and a
sequence of 2,048 tokens knows 2,048 lengths. So the driver plans with a table
of that size, whatever the number of documents, in four steps:

* Linear grouping: large pieces are divided by length into groups of equal
  count, and each is treated as if it had the largest length of its group.
* With so few sizes, a linear program finds how often to use which combination
  of sizes. It is solved by column generation: a knapsack proposes the
  combination that helps most.
* Actual lengths take the places of their groups, the longest first.
* What is left, small pieces above all, goes from long to short into the
  sequence whose free space it fits best.

Sequences of equal contents are handled together. Documents are then numbered
within their length, and the number finds the place in the plan.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..context import reliable_checkpoint
from .token_files import BYTE_NAMES

SEQUENCE_TOKENS = 2048

# Pieces above this share of a sequence are large. With many small ones about,
# the higher limit packs better, without them the lower; the better plan counts.
LARGE_SHARES = (0.25, 0.45)

# Groups of equal count for large pieces.
SIZE_GROUPS = 96

# Text pieces that tokenize alone as they do in the text: the tokenizer drops
# white space, and starts anew between a letter or digit and a punctuation mark.
_PIECE = re.compile("[0-9A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \t\r\n.,:;!?])|[^ \t\r\n]+")

# Pieces that the tokenizer only puts in lower case, and then leaves whole.
_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Pieces a task remembers, and the longest remembered.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 32

_LENGTH_SHIFT = 44


class _PieceIds(dict):
    """Token ids by text piece, packed as unsigned 32-bit numbers."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            named = piece.lower().encode().decode("latin-1").translate(BYTE_NAMES)
            ids = [t.id for t in self.tokenizer.model.tokenize(named)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _piece_ids(definition: str) -> _PieceIds:
    return _PieceIds(definition)


def cut_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = 0,
                  digests: bool = False) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and cut what is longer than a
    sequence: doc_id, piece (from 0), start (the document's tokens before it),
    length and ids, packed as little-endian unsigned 32-bit numbers. With
    ``digests``, their unsigned CRC-32 ids_crc32 stands in place of the ids.

    A null text counts as empty and has only the end id. Repeated rows and null
    ids keep their pieces. White space of other kinds than the tokenizer knows
    is left to it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    width = 4 * sequence_tokens
    last, kind = ("ids_crc32", pa.int64()) if digests else ("ids", pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = _piece_ids(definition.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(map(known.__getitem__, _PIECE.findall(text.as_py() or ""))) + end
                for at in range(0, len(ids), width):
                    part = ids[at:at + width]
                    rows.append((doc, at // width, at // 4, len(part) // 4, zlib.crc32(part) if digests else part))
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), kind)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", last])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, f"doc_id bigint, piece int, start bigint, length int, {last} {'bigint' if digests else 'binary'}")


def size_groups(counts: dict[int, int], groups: int = SIZE_GROUPS) -> list[list[tuple[int, int]]]:
    """Divide lengths, from the longest down, into groups that hold about
    equally many pieces: lists of (length, count)."""
    share = max(-(-sum(counts.values()) // groups), 1)
    found: list[list[tuple[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                found.append([])
                room = share
            taken = min(left, room)
            found[-1].append((length, taken))
            left, room = left - taken, room - taken
    return found


def best_combination(sizes: list[int], worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """How often to take each size so that the worth within the capacity is
    greatest (unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i, size in enumerate(sizes):
        if worth[i] <= 0:
            continue
        for _ in range(capacity // size):  # one more of this size each time
            better = value[:-size] + worth[i] > value[size:] + 1e-12
            if not better.any():
                break
            value[size:] = np.where(better, value[:-size] + worth[i], value[size:])
            choice[size:] = np.where(better, i, choice[size:])
    taken, room = np.zeros(len(sizes), int), capacity
    while choice[room] >= 0:
        taken[choice[room]] += 1
        room -= sizes[choice[room]]
    return float(taken @ worth), taken


def combine_sizes(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[int, np.ndarray]]:
    """Combinations of sizes and how often to use each, so that together they
    hold no more than ``counts`` and nearly all of it in as few sequences as
    possible."""
    combinations = np.diag([capacity // s for s in sizes]).astype(float)
    needed = np.array(counts, float)
    while True:
        used = np.linalg.solve(combinations, needed)
        worth = np.linalg.solve(combinations.T, np.ones(len(sizes)))
        gain, proposed = best_combination(sizes, worth, capacity)
        if gain <= 1 + 1e-7:
            break
        shift = np.linalg.solve(combinations, proposed)
        limits = np.where(shift > 1e-9, np.maximum(used, 0) / np.maximum(shift, 1e-9), np.inf)
        combinations[:, int(limits.argmin())] = proposed
    times = np.floor(used + 1e-6).astype(int)
    return [(int(n), combinations[:, i].astype(int)) for i, n in enumerate(times) if n > 0]


class Plan:
    """Sequences by free space. Those of equal contents are one entry: their
    number, and runs of (length, pieces of it)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = {}
        self.rooms: list[int] = []  # in ascending order

    def add(self, number: int, contents: tuple[tuple[int, int], ...]) -> None:
        room = self.capacity - sum(length * pieces for length, pieces in contents)
        if room not in self.by_room:
            self.by_room[room] = []
            self.rooms.insert(bisect_left(self.rooms, room), room)
        self.by_room[room].append((number, contents))

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces of one length, one after another, where they leave least
        room."""
        while count:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                number, contents = self.by_room[room].pop()
                if not self.by_room[room]:
                    del self.by_room[room], self.rooms[at]
            else:
                room, number, contents = self.capacity, -(-count // (self.capacity // length)), ()
            # A sequence that took a piece fits the next one best, until it is full.
            each = room // length
            full = min(number, count // each)
            rest = min(count - full * each, each - 1) if full < number else 0
            for sequences, pieces in ((full, each), (bool(rest), rest), (number - full - bool(rest), 0)):
                if sequences:
                    self.add(int(sequences), (*contents, (length, pieces)) if pieces else contents)
            count -= full * each + rest

    def sequences(self) -> int:
        return sum(number for entries in self.by_room.values() for number, _ in entries)

    def places(self) -> pd.DataFrame:
        """Where the pieces of each length go, by their number: from this
        number on, ``each`` pieces a sequence from ``sequence`` on, the first of
        them at ``offset``."""
        rows, sequence = [], 0
        numbered: dict[int, int] = {}
        for entries in self.by_room.values():
            for number, contents in entries:
                offset = 0
                for length, each in contents:
                    first = numbered.get(length, 0)
                    rows.append((length, first, sequence, each, offset))
                    numbered[length] = first + number * each
                    offset += length * each
                sequence += number
        return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"], dtype="int64").sort_values(
            ["length", "first"], ignore_index=True)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = SIZE_GROUPS) -> Plan:
    """Plan sequences for so many pieces of each length."""
    return min((_plan(counts, capacity, groups, share) for share in LARGE_SHARES), key=Plan.sequences)


def _plan(counts: dict[int, int], capacity: int, groups: int, large_share: float) -> Plan:
    plan, left = Plan(capacity), dict(counts)
    grouped = size_groups({n: c for n, c in counts.items() if capacity * large_share < n < capacity}, groups)
    sizes: dict[int, list[tuple[int, int]]] = {}
    for group in grouped:  # groups that share their largest length are one size
        sizes.setdefault(group[0][0], []).extend(group)
    if sizes:
        queues = [list(reversed(lengths)) for lengths in sizes.values()]  # the longest is taken from the end
        totals = [sum(count for _, count in lengths) for lengths in sizes.values()]
        for times, combination in combine_sizes(list(sizes), totals, capacity):
            places = [i for i, n in enumerate(combination) for _ in range(n)]
            while times:
                taken: dict[int, int] = {}
                for i in places:
                    taken[i] = taken.get(i, 0) + 1
                # As many sequences as the lengths next in line allow.
                same = min(times, *(max(queues[i][-1][1] // n, 1) for i, n in taken.items()))
                contents: dict[int, int] = {}
                for i in places:
                    length, count = queues[i].pop()
                    if count > same:
                        queues[i].append((length, count - same))
                    contents[length] = contents.get(length, 0) + 1
                    left[length] -= same
                plan.add(same, tuple(contents.items()))
                times -= same
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, groups: int = SIZE_GROUPS) -> DataFrame:
    """All rows and columns of ``pieces`` with their sequence_id and offset in
    it. Lengths (column ``length``) lie between 1 and ``capacity``. Offsets of a
    sequence leave no gap. No pieces, no rows."""
    numbered = pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    stored = reliable_checkpoint(numbered)
    # Number the pieces of a length: first within their part, then over all parts.
    in_part = Window.partitionBy("_part", "length")
    per_part = stored.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_pieces"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = reliable_checkpoint(per_part.withColumn("_before", F.coalesce(F.sum("_pieces").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in starts.groupBy("length").agg(F.sum("_pieces").alias("n")).collect()}
    if any(not n or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = plan_sequences(counts, capacity, groups).places()
    keys = (places["length"].to_numpy() << _LENGTH_SHIFT) + places["first"].to_numpy()
    table = places[["first", "sequence", "each", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        first, sequence, each, offset = table[np.searchsorted(keys, (length << _LENGTH_SHIFT) + number, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (number - first) // each,
                             "offset": offset + (number - first) % each * length})

    ranked = stored.withColumn("_nth", F.row_number().over(in_part.orderBy("_row")) - 1)
    found = ranked.join(starts, ["_part", "length"]).withColumn("_place", place("length", F.col("_before") + F.col("_nth")))
    return found.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def join_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, and the packed ids of its pieces
    one after another."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    empty = F.lit(b"")
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", empty, lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
