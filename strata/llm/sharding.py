"""Placing rows on shards with a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every child draws
a number from the row's key, scaled by the child's weight, and the smallest
draw wins, so a child gets its weight's share. A draw depends on nothing but
the key, the child and the child's weight: a new child or a larger weight only
wins rows over to itself, and rows in subtrees whose weights stay put don't
move among each other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import whole_text

# Bytes that storing a row costs besides its text.
ROW_BYTES = 8

# Parts of a shard that are numbered on their own. At 100 billion rows on 24
# shards a part holds about a million.
SLOT_PARTS = 4096


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A node without a weight of its own weighs what
    its children weigh together."""

    name: str
    children: tuple["Node", ...] = ()
    own_weight: float | None = None
    shard: int | None = None

    @property
    def weight(self) -> float:
        if self.own_weight is not None:
            return self.own_weight
        return sum(c.weight for c in self.children)


def _region(number: int, shards: range, per_rack: int) -> Node:
    racks = []
    for first in range(shards.start, shards.stop, per_rack):
        rack = f"region-{number}/rack-{len(racks)}"
        leaves = (Node(f"shard-{s}", own_weight=1.0, shard=s) for s in range(first, min(first + per_rack, shards.stop)))
        racks.append(Node(rack, tuple(leaves)))
    return Node(f"region-{number}", tuple(racks))


def plan_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Node:
    """A tree of equal shards 0 to ``shards`` - 1, filled rack by rack."""
    size = racks * per_rack
    return Node("root", tuple(_region(i, range(at, min(at + size, shards)), per_rack)
                              for i, at in enumerate(range(0, shards, size))))


def add_region(tree: Node, shards: range, per_rack: int = 4) -> Node:
    """The tree with more shards in a region of their own. No other weight
    changes, so rows only move onto the new shards."""
    return replace(tree, children=(*tree.children, _region(len(tree.children), shards, per_rack)))


def _literal(nodes: tuple[Node, ...]) -> Column:
    """Children as an array of structs, nested down to the shards."""
    return F.array(*(
        F.struct(F.lit(n.name).alias("name"), F.lit(float(n.weight)).alias("weight"),
                 (F.lit(n.shard) if n.shard is not None else _literal(n.children)).alias("below"))
        for n in nodes if n.weight > 0))


def _descend(key: Column, children: Column) -> Column:
    """The child with the smallest draw -ln(u) / weight; ties go by name."""
    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(u) / child["weight"]).alias("draw"), child["name"].alias("name"),
                        child["below"].alias("below"))

    return F.array_min(F.transform(children, draw))["below"]


def place(key: Column, tree: Node) -> Column:
    """The shard of a key. All null keys share one shard."""
    racks = _descend(key, _literal(tree.children))
    return _descend(key, _descend(key, racks))


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """One row per input row: doc_id, size, text_crc32, shard, slot (gapless
    from 0 in each shard) and, with a second tree, grown_shard, its place there.

    A null text counts as empty. Rows that repeat an id share its shard and
    get slots of their own. Texts are measured where they are read and never
    shuffled.
    """
    text = whole_text()
    part = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(SLOT_PARTS)).alias("part")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("shard"),
        (place(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"), part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("number", F.row_number().over(within)).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("number") - 1).cast("bigint").alias("slot"), "grown_shard"))
