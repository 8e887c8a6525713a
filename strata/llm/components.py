"""Connected components of a link table, without collecting any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node it can
    reach.

    ``links`` has the columns a and b, in any order and with repeats; rows
    with a null or with a = b are ignored. Rounds alternate two steps that
    keep connectivity: link the larger neighbours of each node to its smallest
    neighbour, then its smaller ones. When nothing changes, every component is
    a star around its root. The link count never grows and each round writes a
    checkpoint.
    """
    edges = _downward(links)
    state = None
    while True:
        edges = reliable_checkpoint(_link_smaller(_link_larger(edges)))
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node a to the smaller node b."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return _downward(edges.select(F.col("b").alias("a"), F.col("a").alias("up")).join(lowest, "a")
                     .select(F.col("up").alias("a"), F.col("low").alias("b")))


def _link_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(moved.union(lowest.select("a", "low")))
