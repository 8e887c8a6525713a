"""Snapshot bookkeeping: which runs are committed, which is latest, and
reads of one or more runs.

A run of a dataset is *committed* when its manifest exists; manifests are
written last, so a run without one (still writing, or crashed) is invisible.
Resolution runs on the small manifest table and hands the chosen run ids back
as literal filters, so the big snapshot scan prunes partitions and row groups
instead of joining.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Committed runs above this count are not broadcast to the row scan.
RUN_BROADCAST_LIMIT = 100_000

# Column names of the snapshot tables as stored (date and run of each row).
SNAPSHOT_DATE = "snapshot_dt"
SNAPSHOT_RUN = "run_id"


@dataclass(frozen=True)
class RunRef:
    """One committed run of one dataset."""

    dt: dt.date
    run_id: str
    exported_at: dt.datetime | None = None


def committed_runs(manifests: DataFrame, layer: str | None = None, dataset: str | None = None) -> DataFrame:
    """One row per committed ``(layer, dataset, dt, run_id)``; a manifest
    rewritten on retry counts once, with its latest ``exported_at``."""
    m = manifests
    if layer is not None:
        m = m.where(F.col("layer") == layer)
    if dataset is not None:
        m = m.where(F.col("dataset") == dataset)
    return m.groupBy("layer", "dataset", "dt", "run_id").agg(F.max("exported_at").alias("exported_at"))


def _latest_first():
    return [F.col("dt").desc(), F.col("exported_at").desc_nulls_last(), F.col("run_id").desc()]


def latest_run_per_dataset(manifests: DataFrame) -> DataFrame:
    """Per ``(layer, dataset)``: the committed run with the greatest ``dt``,
    then latest ``exported_at``, then greatest ``run_id``."""
    runs = committed_runs(manifests)
    w = Window.partitionBy("layer", "dataset").orderBy(*_latest_first())
    return (
        runs.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("layer", "dataset", "dt", "run_id", "exported_at")
    )


def newest_runs(manifests: DataFrame, layer: str, dataset: str, n: int = 1, on_date: dt.date | None = None) -> list[RunRef]:
    """The ``n`` newest committed runs of a dataset, newest first; only runs
    of ``on_date`` if given. Reads manifests only (a handful of rows)."""
    runs = committed_runs(manifests, layer, dataset)
    if on_date is not None:
        runs = runs.where(F.col("dt") == F.lit(on_date))
    rows = runs.orderBy(*_latest_first()).limit(n).collect()
    return [RunRef(r["dt"], r["run_id"], r["exported_at"]) for r in rows]


def partition_dates(manifests: DataFrame, layer: str, dataset: str) -> DataFrame:
    """Distinct dates with at least one committed run, newest first."""
    return committed_runs(manifests, layer, dataset).select("dt").distinct().orderBy(F.col("dt").desc())


def rows_of_runs(snapshots: DataFrame, runs: list[RunRef], date_col: str = SNAPSHOT_DATE, run_col: str = SNAPSHOT_RUN) -> DataFrame:
    """Rows of the given runs, by literal predicates on date and run id so the
    scan prunes; no runs gives an empty frame with the same schema."""
    if not runs:
        return snapshots.where(F.lit(False))
    cond = None
    for r in runs:
        c = (F.col(date_col) == F.lit(r.dt)) & (F.col(run_col) == F.lit(r.run_id))
        cond = c if cond is None else (cond | c)
    return snapshots.where(cond)


def read_latest(snapshots: DataFrame, manifests: DataFrame, layer: str = "bronze", dataset: str = "demo") -> DataFrame:
    """Every row of the newest committed run, repeats kept; empty if none."""
    return rows_of_runs(snapshots, newest_runs(manifests, layer, dataset, 1))


def read_as_of(snapshots: DataFrame, manifests: DataFrame, on_date: dt.date, layer: str = "bronze", dataset: str = "demo") -> DataFrame:
    """Time travel: the newest committed run taken exactly on ``on_date``;
    no fallback to other dates."""
    return rows_of_runs(snapshots, newest_runs(manifests, layer, dataset, 1, on_date))


def union_runs(snapshots: DataFrame, manifests: DataFrame, on_date: dt.date, layer: str = "bronze", dataset: str = "demo") -> DataFrame:
    """All committed runs of one date, concatenated without deduplication."""
    runs = committed_runs(manifests, layer, dataset).where(F.col("dt") == F.lit(on_date)).collect()
    return rows_of_runs(snapshots, [RunRef(r["dt"], r["run_id"]) for r in runs])


def read_run(snapshots: DataFrame, manifests: DataFrame, run_id: str | None, layer: str = "bronze", dataset: str = "demo") -> DataFrame:
    """One named committed run, searching all dates; blank, unknown or
    uncommitted ids give no rows."""
    if run_id is None or not run_id.strip():
        return snapshots.where(F.lit(False))
    runs = committed_runs(manifests, layer, dataset).where(F.col("run_id") == F.lit(run_id)).collect()
    return rows_of_runs(snapshots, [RunRef(r["dt"], r["run_id"]) for r in runs])


def committed_rows(snapshots: DataFrame, manifests: DataFrame, layer: str = "bronze", dataset: str = "demo",
                   date_col: str = SNAPSHOT_DATE, run_col: str = SNAPSHOT_RUN) -> DataFrame:
    """Rows of every committed run. A semi join against the committed runs,
    which are broadcast up to ``RUN_BROADCAST_LIMIT``."""
    runs = small_side(committed_runs(manifests, layer, dataset).select(
        F.col("dt").alias("_m_dt"), F.col("run_id").alias("_m_run")))
    cond = (F.col(date_col) == F.col("_m_dt")) & (F.col(run_col) == F.col("_m_run"))
    return snapshots.join(runs, cond, "left_semi")


def new_rows(new: DataFrame, old: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``new`` whose key is not among ``old``'s non-null keys; null
    keys always count as new.

    Null-key rows bypass the join: they can never match, and shuffled by key
    they would all land in the one partition that null hashes to. The old
    side is reduced to distinct keys (combined map-side) first, so a key
    with very many old rows sends one row to the join, not all of them.
    """
    old_keys = old.select(F.col(key).alias("_old_key")).where(F.col("_old_key").isNotNull()).distinct()
    keyed = new.where(F.col(key).isNotNull())
    unmatched = keyed.join(old_keys, keyed[key] == old_keys["_old_key"], "left_anti")
    return unmatched.unionByName(new.where(F.col(key).isNull()))


def snapshot_new_rows(snapshots: DataFrame, manifests: DataFrame, layer: str = "bronze", dataset: str = "demo", key: str = "id") -> DataFrame:
    """Rows of the newest committed run whose key the previous run lacked."""
    runs = newest_runs(manifests, layer, dataset, 2)
    if not runs:
        return snapshots.where(F.lit(False))
    newer = rows_of_runs(snapshots, runs[:1])
    older = rows_of_runs(snapshots, runs[1:2])
    return new_rows(newer, older, key)


def snapshot_delta(snapshots: DataFrame, manifests: DataFrame, layer: str = "bronze", dataset: str = "demo") -> DataFrame:
    """Row counts of the two newest committed runs and their difference, in
    one pruned pass."""
    runs = newest_runs(manifests, layer, dataset, 2)
    spark = snapshots.sparkSession
    if not runs:
        return spark.createDataFrame([(0, 0, 0)], "new_rows bigint, old_rows bigint, difference bigint")

    def is_run(r: RunRef):
        return (F.col(SNAPSHOT_DATE) == F.lit(r.dt)) & (F.col(SNAPSHOT_RUN) == F.lit(r.run_id))

    new_c = F.count_if(is_run(runs[0]))
    old_c = F.count_if(is_run(runs[1])) if len(runs) > 1 else F.lit(0).cast("bigint")
    counted = rows_of_runs(snapshots, runs).select(SNAPSHOT_DATE, SNAPSHOT_RUN).agg(
        new_c.alias("new_rows"), old_c.alias("old_rows")
    )
    return counted.select(
        F.col("new_rows").cast("bigint").alias("new_rows"),
        F.col("old_rows").cast("bigint").alias("old_rows"),
        (F.col("new_rows") - F.col("old_rows")).cast("bigint").alias("difference"),
    )


def run_sequence(manifests: DataFrame, layer: str = "bronze", dataset: str = "demo") -> DataFrame:
    """Every committed run, oldest first (date, then export time with missing
    times first, then run id): seq from 1, snapshot_dt, run_id, exported_at,
    and previous_run_id, previous_dt and next_exported_at of its neighbours.
    The window covers one row per run."""
    order = Window.orderBy(F.col("dt").asc(), F.col("exported_at").asc_nulls_first(), F.col("run_id").asc())
    return committed_runs(manifests, layer, dataset).select(
        F.row_number().over(order).alias("seq"),
        F.col("dt").alias(SNAPSHOT_DATE),
        F.col("run_id").alias(SNAPSHOT_RUN),
        "exported_at",
        F.lag("run_id").over(order).alias("previous_run_id"),
        F.lag("dt").over(order).alias("previous_dt"),
        F.lead("exported_at").over(order).alias("next_exported_at"),
    )


def small_side(runs: DataFrame) -> DataFrame:
    """A table with one row per run, marked for broadcast after counting it:
    every run is a heavy key, so a shuffled join would put whole runs into
    single tasks."""
    return F.broadcast(runs) if runs.count() <= RUN_BROADCAST_LIMIT else runs


def snapshot_changes(snapshots: DataFrame, manifests: DataFrame, columns: tuple[str, ...], layer: str = "bronze",
                     dataset: str = "demo", key: str = "id") -> DataFrame:
    """Per committed run: how its rows changed against the run before it.

    A key's rows in a run are compared as a multiset of row versions (the
    ``columns`` of each row, lineage excluded): ``added_ids`` are keys only
    in the run, ``removed_ids`` only in the previous run, ``changed_ids`` in
    both with different versions or copies, ``unchanged_ids`` in both alike.
    Rows with a null key are counted apart. The oldest run has no previous
    run, so all its keys are added.

    Each row is read once and cast into two roles, "new" for its own run and
    "old" for the next one; three aggregations (per key version, per key,
    per run) then give every count, so no two snapshots are joined and a key
    with many rows is combined map-side.
    """
    runs = small_side(run_sequence(manifests, layer, dataset))
    tagged = snapshots.join(runs.select("seq", SNAPSHOT_DATE, SNAPSHOT_RUN), [SNAPSHOT_DATE, SNAPSHOT_RUN])
    cols = [c for c in columns if c in snapshots.columns]
    version = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    roles = F.array(
        F.struct(F.col("seq").alias("pair"), F.lit(1).alias("new"), F.lit(0).alias("old")),
        F.struct((F.col("seq") + 1).alias("pair"), F.lit(0).alias("new"), F.lit(1).alias("old")),
    )
    cast = tagged.select(F.col(key).alias("_key"), version.alias("_v"), F.inline(roles))
    per_version = cast.groupBy("pair", "_key", "_v").agg(F.sum("new").alias("n_new"), F.sum("old").alias("n_old"))
    per_key = per_version.groupBy("pair", "_key").agg(
        F.sum("n_new").alias("rows"),
        F.max(F.col("n_new") > 0).alias("has_new"),
        F.max(F.col("n_old") > 0).alias("has_old"),
        F.max(F.col("n_new") != F.col("n_old")).alias("differs"),
    )
    keyed = F.col("_key").isNotNull()
    new, old, differs = F.col("has_new"), F.col("has_old"), F.col("differs")
    per_run = per_key.groupBy("pair").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(~keyed, F.col("rows")).otherwise(0)).alias("null_key_rows"),
        F.count_if(keyed & new & ~old).alias("added_ids"),
        F.count_if(keyed & old & ~new).alias("removed_ids"),
        F.count_if(keyed & new & old & differs).alias("changed_ids"),
        F.count_if(keyed & new & old & ~differs).alias("unchanged_ids"),
    )
    counts = ["row_count", "null_key_rows", "added_ids", "removed_ids", "changed_ids", "unchanged_ids"]
    joined = runs.join(per_run, F.col("seq") == F.col("pair"), "left")
    return joined.select(
        "run_id", "snapshot_dt", "previous_run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
