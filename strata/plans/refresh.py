"""Keeping stored gold and extracts up to date without starting over.

Both jobs take one snapshot after another and keep all their state in the lake,
so an interrupted run is simply repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import RunContext, reliable_checkpoint
from ..functions import as_timestamp
from ..operators import gold
from ..operators.silver import to_silver
from ..sources.lake import Lake
from .medallion import commit_silver, stamp_extract, write_rollups
from .parallel import run_all

# Lake dataset with the keys that a refresh changed, and their new values.
CHANGES = "gold_changes"


def changed_groups(before: DataFrame, after: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(order_date, region, category) of all rows that only one side has, or
    has more often. Nulls are equal.

    Each group's rows are added up as two 64-bit hashes per row, in halves so that
    no sum overflows. So whole rows are never shuffled, and unequal groups only look
    equal if all four sums agree by chance."""
    nulls = [F.col(c).isNull() for c in columns]  # a hash passes over nulls, wherever they stand
    hashes = [F.xxhash64(F.lit(salt), *nulls, *columns).alias(f"h{salt}") for salt in (1, 2)]
    keys = ("order_date", "region", "category")
    sides = before.select(*keys, F.lit(-1).alias("side"), *hashes).union(after.select(*keys, F.lit(1), *hashes))
    halves = [half for h in ("h1", "h2") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    sums = [F.sum(F.col("side") * half) for half in (F.lit(1), *halves)]
    return sides.groupBy(*keys).agg(F.greatest(*(F.abs(s) for s in sums)).alias("differs")).where("differs != 0").drop("differs")


def refresh_gold(bronze: DataFrame, previous_run: str | None, lake: Lake, ctx: RunContext, columns: tuple[str, ...],
                 dataset: str = "demo", source: dict | None = None) -> None:
    """Commit the context run's silver and six rollups, given the run before it.

    Only keys whose cleaned rows (``columns``) changed are computed; the stored
    values of all others are carried over, and keys without rows go. The changes
    are committed with the rollups, so a run that has them is complete and left
    alone."""
    if not lake.manifests("gold", CHANGES).where(F.col("run_id") == ctx.run_id).isEmpty():
        return
    commit_silver(to_silver(bronze, ctx), lake, ctx, dataset, source, allow_empty=True)
    silver = gold.with_measures(lake.read_uncommitted_run("silver", dataset, ctx), ctx)
    before = lake.read_run("silver", dataset, previous_run) if previous_run else silver.where("false")
    groups = reliable_checkpoint(changed_groups(before, silver, columns))

    def refreshed(name: str) -> tuple[DataFrame, DataFrame]:
        """The keys of a rollup that changed, and its new rows."""
        keys = gold.row_keys(name)
        first = next(iter(keys))  # names the group; a week's Monday only repeats it
        touched = groups.select(*(e.alias(k) for k, e in keys.items())).where(F.col(first).isNotNull()).distinct()
        rows = silver.withColumn("_key", keys[first]).join(touched.select(F.col(first).alias("_key")), "_key", "left_semi")
        frame = gold.ROLLUPS[name](rows, ctx)
        if previous_run:
            stored = lake.read_run("gold", name, previous_run).join(touched, list(keys), "left_anti")
            frame = stored.select(*frame.columns).union(frame)
        return touched, frame

    def changes(name: str, keys: DataFrame) -> DataFrame:
        stored = lake.read_uncommitted_run("gold", name, ctx)
        unique = "unique_customers" if "unique_customers" in stored.columns else "CAST(NULL AS BIGINT)"
        lost = "0" if "unique_customers" in stored.columns else "NULL"
        return keys.join(stored, keys.columns, "left").selectExpr(
            f"'{name}' AS rollup", f"CAST({keys.columns[0]} AS STRING) AS rollup_key", "COALESCE(order_count, 0L) AS order_count",
            "COALESCE(total_revenue, 0D) AS total_revenue", f"CAST(COALESCE({unique}, {lost}) AS BIGINT) AS unique_customers")

    # Planning takes longer than the work where little changed, so rollups are planned side by side.
    plans = dict(zip(gold.ROLLUPS, run_all([partial(refreshed, name) for name in gold.ROLLUPS])))
    counts = write_rollups({name: frame for name, (_, frame) in plans.items()}, lake, ctx)
    changed = run_all([partial(changes, name, touched) for name, (touched, _) in plans.items()])
    counts[CHANGES] = lake.write_snapshot(reduce(DataFrame.union, changed), "gold", CHANGES, ctx)
    lake.commit_many("gold", {name: (None, n) for name, n in counts.items()}, ctx, source)


def extract_new_rows(source_rows: DataFrame, lake: Lake, ctx: RunContext, columns: tuple[str, ...], dataset: str = "demo",
                     overlap: dt.timedelta = dt.timedelta(hours=48), source_table: str = "query") -> dict:
    """Extract the source rows created since the last extract, or up to
    ``overlap`` before it, and store those not stored yet.

    The mark is the greatest creation time stored so far, so it moves with the
    rows themselves. Equal rows count once, nulls are equal. Returns the mark and
    the counts of rows read, stored, late (created before the mark) and missed:
    in the source, but neither read nor stored. Repeating a run replaces its
    rows."""
    created = as_timestamp(F.col("created_at"), dict(source_rows.dtypes)["created_at"])
    mark = None
    stored = source_rows.select(*columns).where("false")
    if not lake.manifests("bronze", dataset).where(F.col("run_id") != ctx.run_id).isEmpty():
        stored = lake.read_all_committed("bronze", dataset).where(F.col("run_id") != ctx.run_id)
        mark = stored.agg(F.max("_created")).first()[0]
    # Grouping both sides by all columns finds equal rows, nulls included.
    sides = source_rows.select(*columns, F.lit(False).alias("known")).union(stored.select(*columns, F.lit(True)))
    rows = sides.groupBy(*columns).agg(F.max("known").alias("known"), F.min("known").alias("gone")).where("NOT gone")
    after_mark = F.lit(True) if mark is None else F.col("created").isNull() | (F.col("created") >= F.lit(mark - overlap))
    marked = reliable_checkpoint(rows.withColumn("created", created).withColumn("read", after_mark))
    late = F.lit(False) if mark is None else F.coalesce(F.col("created") < F.lit(mark), F.lit(False))
    new = F.col("read") & ~F.col("known")
    counts = marked.agg(F.count_if("read").alias("read_rows"), F.count_if(new).alias("stored_rows"),
                        F.count_if(new & late).alias("late_rows"), F.count_if(~F.col("read") & ~F.col("known")).alias("missed_rows")).first()
    extract = stamp_extract(marked.where(new).select(*columns, F.col("created").alias("_created")), ctx, source_table)
    written = lake.write_snapshot(extract, "bronze", dataset, ctx)
    lake.commit("bronze", dataset, ctx, extract.columns, written, {"table": source_table})
    return {"mark": mark, **counts.asDict()}
