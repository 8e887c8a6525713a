"""How far the values of a field moved from one snapshot to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDERED_FIELDS = ("value", "quantity")
NAMED_FIELDS = ("category", "region", "status")


def _magnitude(number: Column) -> Column:
    """A coarse whole number that never falls as the number rises: 64 steps for
    each doubling."""
    size = F.log2(F.least(F.abs(number), F.lit(1e300)) + 1) * 64
    return F.when(number < 0, -F.ceil(size)).otherwise(F.floor(size)).cast("int")


def value_drift(silver: DataFrame, runs: DataFrame, ordered: tuple[str, ...] = ORDERED_FIELDS,
                named: tuple[str, ...] = NAMED_FIELDS) -> DataFrame:
    """Per run but the first, and per field: run_id, previous_run_id, field,
    null_share_change and distance to the run before.

    ``silver`` has the rows of all runs with their number ``seq``; ``runs`` names
    the runs (seq, run_id, previous_run_id). The distance of numbers is the
    greatest difference between the shares of values up to any x; that of names
    is half the sum of all differences. Both use every value, lie between 0 and
    1, and are null if either run has no value.

    A row counts as new in its own run's comparison and as old in the next.
    Numbers are summed up within a magnitude and then over magnitudes, so one
    task never holds all values of a field."""
    cells = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("number"), F.lit(None).cast("string").alias("name"))
                      for f in ordered),
                    *(F.struct(F.lit(f).alias("field"), F.lit(None).cast("double").alias("number"), F.col(f).alias("name")) for f in named))
    counts = silver.select("seq", F.inline(cells)).groupBy("seq", "field", "number", "name").agg(F.count(F.lit(1)).alias("n"))
    roles = F.array(F.struct(F.col("seq").alias("pair"), F.col("n").alias("new"), F.lit(0).cast("bigint").alias("old")),
                    F.struct((F.col("seq") + 1).alias("pair"), F.lit(0).cast("bigint").alias("new"), F.col("n").alias("old")))
    both = counts.select("field", "number", "name", F.inline(roles)).groupBy("pair", "field", "number", "name").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old")).withColumn("size", _magnitude(F.col("number")))
    filled = F.col("number").isNotNull() | F.col("name").isNotNull()
    totals = both.groupBy("pair", "field").agg(
        *(F.sum(side).alias(f"all_{side}") for side in ("new", "old")),
        *(F.sum(F.when(filled, F.col(side)).otherwise(0)).alias(f"some_{side}") for side in ("new", "old")))

    per_size = both.where("number IS NOT NULL").groupBy("pair", "field", "size").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    earlier = Window.partitionBy("pair", "field").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_size.select("pair", "field", "size", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in ("new", "old")))
    upto = Window.partitionBy("pair", "field", "size").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = both.where("number IS NOT NULL").join(starts, ["pair", "field", "size"]).select(
        "pair", "field", *((F.sum(s).over(upto) + F.col(f"{s}_before")).alias(s) for s in ("new", "old")))

    apart = F.abs(F.col("new") / F.col("some_new") - F.col("old") / F.col("some_old"))
    found = [rows.join(F.broadcast(totals), ["pair", "field"]).where("some_new > 0 AND some_old > 0").groupBy("pair", "field").agg(distance.alias("distance"))
             for rows, distance in ((numbers, F.max(apart)), (both.where("name IS NOT NULL"), F.sum(apart) / 2))]
    nulls = lambda side: 1 - F.col(f"some_{side}") / F.col(f"all_{side}")
    shares = totals.where("all_new > 0 AND all_old > 0").join(reduce(DataFrame.union, found), ["pair", "field"], "left")
    return shares.join(runs, F.col("pair") == F.col("seq")).select(
        "run_id", "previous_run_id", "field", (nulls("new") - nulls("old")).alias("null_share_change"), "distance")
