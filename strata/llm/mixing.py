"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size wants 1.4 copies of each document:
one for all, and a second one with probability 0.4. Rounding each document on
its own would miss the target by chance. Pivotal rounding pairs them instead:
from the longest down, each document plays against all shorter ones together.
Probability moves between the two sides at random until the document is settled
at none or one, and so that the expected words of both sides stay the same in
sum. Every document keeps its expected copies exactly, whatever its length, and
what a long one brings too much, the shorter ones bring less.

Large sources play in bounded groups. Each leaves its shortest document
unsettled; these residuals play again in groups, level by level, until a source
is down to one group, which settles all.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..context import reliable_checkpoint
from .row_ids import with_unique_ids
from .texts import whole_text, word_count

# Weights given to the sources in the order of their names, over and over.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)

# No source is used more often than this.
MAX_REPEATS = 3.0

# Documents that play in one group, about.
GROUP_ROWS = 5_000

# Source tables up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words of each source: source, source_size, target.

    All targets add up to all sizes. Each is in proportion to its weight, but
    stops at ``max_repeats`` times its source's size; the excess goes to the
    others by weight. With level x per unit of weight, the targets are
    min(cap, x * weight), and the right level is the largest of those that
    follow from taking the first 0, 1, 2, ... sources by cap per weight as
    capped. Windows here run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))]
    table = sizes.withColumn("weight", pick).withColumn("cap", F.col("source_size") * F.lit(max_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / onward
    return table.withColumn("level", level).select(
        "source", "source_size",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def play(chance: np.ndarray, draws: np.ndarray, sizes: np.ndarray, settled: int) -> np.ndarray:
    """Settle the first documents, which are the longest, at 0 or 1 by their
    even draws from [0, 1)."""
    chance = chance.astype(float)
    for i in range(settled):
        p = chance[i]
        chance[i] = draws[i] < p
        others = chance[i + 1:]
        if not 0 < p < 1 or not sizes[i] or not len(others):
            continue
        # What each of the others can give if this one is taken, and take if not.
        room = np.minimum(others / (1 - p), (1 - others) / p)
        words = room @ sizes[i + 1:]
        if words:
            others += (p - chance[i]) * min(sizes[i] / words, 1) * room
            np.clip(others, 0, 1, out=others)
    return chance


def settle(group: pd.DataFrame) -> pd.DataFrame:
    """Settle a group's documents, all but the shortest if its source has more
    groups."""
    group = group.sort_values(["size", "doc_id", "draw"], ascending=False, ignore_index=True)
    chance, draws, sizes = (group[c].to_numpy(float) for c in ("chance", "draw", "size"))
    settled = len(group) - (group["parts"].iloc[0] > 1)
    return group.assign(chance=play(chance, draws, sizes, settled), settled=np.arange(len(group)) < settled)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: float = MAX_REPEATS,
                group_rows: int = GROUP_ROWS, seed: int = 0) -> DataFrame:
    """One row per input row: doc_id, source, size (words), source_size,
    target (both of its source) and copies, how often the mix takes it.

    No document is taken more than ``max_repeats`` times, rounded up. Reruns
    agree; another ``seed`` gives another mix. A null source is a source of its
    own, a null text has no words, and a source without words has target 0 and
    no copies.
    """
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count(whole_text()).alias("size")))
    sources = reliable_checkpoint(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / group_rows).alias("parts")))
    plan = source_targets(sources, weights, max_repeats).alias("t").join(
        sources.alias("s"), F.expr("s.source <=> t.source")).select("t.*", "s.parts")
    groups, most = sources.agg(F.count(F.lit(1)), F.max("parts")).first()
    if groups <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # An even draw from [0, 1) that a document gets again in every rerun.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "size", "d.source", F.lit(seed)), 11) / F.lit(float(1 << 53))
    players = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "doc_id", "d.source", "size", "source_size", "target", F.floor(factor).cast("int").alias("whole"),
        (factor - F.floor(factor)).alias("chance"), draw.alias("draw"), "parts",
        F.pmod(F.xxhash64("doc_id", "size"), "parts").alias("part"), F.lit(False).alias("settled"))
    done = []
    while True:
        played = players.groupBy("source", "part").applyInPandas(settle, players.schema)
        if (most or 1) == 1:
            break
        # The document that each part leaves unsettled plays on the next level.
        played = reliable_checkpoint(played)
        done.append(played.where("settled"))
        most = -(-most // group_rows)
        players = played.where("NOT settled").withColumns(
            {"parts": F.ceil(F.col("parts") / group_rows), "part": F.floor(F.col("part") / group_rows)})
    return reduce(DataFrame.union, done, played).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
             max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as it is
    taken. Ids may repeat or be null."""

    def take(rows: DataFrame) -> DataFrame:
        # Groups are sorted by id in pandas, which cannot order structs.
        key = F.col("doc_id")
        if isinstance(rows.schema["doc_id"].dataType, StructType):
            key = key.cast("string")
        taken = mix_sources(rows.withColumn("doc_id", key), weights, max_repeats).where("copies > 0")
        repeated = taken.select(F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        return rows.alias("d").join(repeated.alias("t"), key == F.col("t.id")).select("d.*")

    return with_unique_ids(docs, take)
