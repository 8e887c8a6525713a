"""How document filters interact when they run one after another.

What a filter removes depends on the filters before it. Per part of the corpus,
documents are counted by the set of filters they fail, and the counts become a
decision diagram with one level per filter: a node splits its documents into
those that pass the filter and those that fail it, and equal nodes are shared.
Swapping two adjacent levels changes the order of two filters, so all orders
follow from one another without another look at any document. In each order, the
path on which every filter is passed tells what is kept and removed at each step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint

# Filters on the text itself, in the order of their bits: too short, repetitive,
# too many capitals, markup. The last, copies, needs all other texts.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKUP = b"#$%&*|"
COPY = 1 << 4

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def text_failures(text: str) -> int:
    """Bits of the text filters that a text fails."""
    raw = text.encode()
    words = raw.split()  # bytes: ASCII white space only
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * len(text)) << 2
        | (len(raw) > len(raw.translate(None, MARKUP))) << 3
    )


def document_failures(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, source and ``failed``, the bits of all
    filters that it fails.

    A null text counts as empty. A document is a copy if a smaller doc_id has
    the same text; a null id counts as larger than any other, and of rows that
    share the smallest id none is a copy.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                failed.append(int(text_failures(text)))
                digests.append(hashlib.sha256(text.encode()).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "source", "failed", "digest"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text")
    judged = reliable_checkpoint(rows.mapInArrow(judge, "doc_id bigint, source string, failed int, digest binary"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    # With a second key both sides are shuffled, so that a very large group of
    # copies can be split.
    key = F.xxhash64("digest")
    joined = judged.withColumn("key", key).join(first.withColumn("key", key), ["key", "digest"])
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.col("first_id").isNotNull())
    return joined.select("doc_id", "source", F.when(copy, F.col("failed") + COPY).otherwise(F.col("failed")).alias("failed"))


class Node(NamedTuple):
    """Documents that pass and that fail the filter of this level; ``counts``
    has those of both. Below the last level there are only counts."""

    passed: Node | None
    failed: Node | None
    counts: tuple[int, ...]


class Diagram:
    """Decision diagram over counts by failure mask."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        none = (0,) * len(next(iter(counts.values())))
        self._nodes: dict[tuple[int, int], Node] = {}
        leaves: dict[tuple[int, ...], Node] = {}
        nodes = [leaves.setdefault(c, Node(None, None, c)) for c in (counts.get(m, none) for m in range(1 << filters))]
        while len(nodes) > 1:  # the lower half of the masks lacks the highest bit left
            half = len(nodes) // 2
            nodes = [self._join(p, f) for p, f in zip(nodes[:half], nodes[half:])]
        self.root = nodes[0]
        self.order = list(range(filters))

    def _join(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self._nodes:
            self._nodes[key] = Node(passed, failed, tuple(map(sum, zip(passed.counts, failed.counts))))
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one."""

        def below(node: Node, levels: int) -> Node:
            if levels:
                return self._join(below(node.passed, levels - 1), below(node.failed, levels - 1))
            (a, b, _), (c, d, _) = node.passed, node.failed
            return self._join(self._join(a, c), self._join(b, d))

        self.root = below(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Node, Node]]:
        """Along the path that passes everything: the filter, what it keeps and
        what it removes."""
        node = self.root
        for filter_ in self.order:
            yield filter_, node.passed, node.failed
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next so that n things run through all their
    orders: the last thing moves to the front and back, and between its journeys
    the others go one order further."""
    others, forward = adjacent_swaps(n - 1) if n > 2 else iter(()), True
    while n > 1:
        yield from range(n - 2, -1, -1) if forward else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + forward
        forward = not forward


def all_orders(masks: pd.DataFrame, filters: str, counted: list[str]) -> pd.DataFrame:
    """Steps of every order of the filters over one part's counts by mask."""
    diagram = Diagram({m: tuple(map(int, c)) for m, *c in masks[["failed", *counted]].itertuples(index=False)}, len(filters))
    rows = []

    def note() -> None:
        order = "".join(filters[i] for i in diagram.order)
        rows.extend((order, step, filters[f], kept.counts[0], *removed.counts)
                    for step, (f, kept, removed) in enumerate(diagram.steps(), 1))

    note()
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        note()
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", *(f"{c}_lost" for c in counted[1:])])
    by_filter = steps.groupby("filter")["removed"]
    # First in line, a filter removes all that fail it; last, those that fail nothing else.
    steps["redundant"] = by_filter.transform("max") - steps["removed"]
    steps["unique_fails"] = by_filter.transform("min")
    steps["shapley"] = by_filter.transform("sum")
    return steps


def audit(failures: DataFrame, filters: str = FILTERS, marks: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes at each place in every order of the filters.

    ``failures`` has a part, ``failed`` (bits by position in ``filters``) and
    boolean ``marks`` for each document. Returns, for each part, order and
    step: kept, removed, redundant (fails the filter, but an earlier one has
    removed it), unique_fails (fails this filter only), ``<mark>_lost`` (marked
    documents removed here) and shapley (removed by the filter, over all
    orders). No documents, no rows. A part sends at most one row per set of
    filters, however many documents it has.
    """
    sums = [F.count_if(F.coalesce(F.col(m), F.lit(False))).alias(m) for m in marks]
    masks = failures.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("documents"), *sums)
    counted = ["documents", *marks]
    lost = "".join(f", {m}_lost bigint" for m in marks)

    def run(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return all_orders(rows, filters, counted).assign(part=part[0])

    return masks.groupBy("part").applyInPandas(
        run, "part string, filter_order string, step int, filter string, kept bigint, removed bigint, redundant bigint, "
             f"unique_fails bigint{lost}, shapley bigint")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters over all documents, by source (null: empty string).
    A document is good or toxic if any of its labels says so; other documents
    are neither."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = document_failures(docs).join(marks, "doc_id", "left")
    return audit(failures.withColumn("part", F.coalesce("source", F.lit(""))), FILTERS, ("good", "toxic"))
