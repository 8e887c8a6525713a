"""The sales pipeline: extract -> bronze -> silver -> six gold rollups ->
serving tables, with a run ledger row for every run.

Each layer is written to the lake and read back from Parquet before the next
step, which cuts lineage (a lost executor recomputes from the last written
layer, not from the source) and means the cleaning plan runs once even though
six rollups consume it. Checks are observed as aggregates during each write
(no extra pass) and decided before the snapshot's manifest is committed, so a
failed check leaves the run invisible to readers.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import RunContext, reliable_checkpoint
from ..operators import checks, gold
from ..operators.silver import EXTRACTED_AT, RUN_ID, SOURCE_TABLE, to_silver
from ..operators.snapshots import RunRef, committed_runs, rows_of_runs
from ..sources.lake import Lake
from ..sources.serving import SALES_SERVING, ServingStore
from .parallel import run_all

SALES_PIPELINE = "etl_sales_to_lake"

RUN_COLUMNS = (
    "run_id", "pipeline_name", "status", "started_at", "ended_at", "rows_extracted", "rows_silver",
    "rows_gold_daily", "rows_gold_region", "rows_gold_category", "error_message",
)


class CheckFailed(RuntimeError):
    """A data check found violations; the snapshot is left uncommitted."""


@dataclass
class RunRecord:
    run_id: str
    pipeline_name: str
    started_at: dt.datetime
    status: str = "running"
    ended_at: dt.datetime | None = None
    counts: dict[str, int] = field(default_factory=dict)
    error_message: str = ""

    def row(self, created_at: dt.datetime) -> tuple:
        c = self.counts
        return (
            self.run_id, self.pipeline_name, self.status, self.started_at, self.ended_at,
            c.get("rows_extracted", 0), c.get("rows_silver", 0), c.get("rows_gold_daily", 0),
            c.get("rows_gold_region", 0), c.get("rows_gold_category", 0), self.error_message, created_at,
        )


def log_pipeline_run(serving: ServingStore, record: RunRecord, ctx: RunContext) -> None:
    """Append the run's ledger row (replacing an earlier row of the same
    run id)."""
    spec = serving.specs["pipeline_runs"]
    df = serving.spark.createDataFrame([record.row(ctx.now)], spec.schema)
    serving.append("pipeline_runs", df, ctx.run_id)


def _fail_on(violations: dict[str, int], what: str) -> None:
    bad = {k: v for k, v in violations.items() if v}
    if bad:
        raise CheckFailed(f"{what} checks failed: " + ", ".join(f"{k}={v}" for k, v in bad.items()))


def stamp_extract(extract: DataFrame, ctx: RunContext, source_table: str) -> DataFrame:
    """Bronze rows: the extract plus lineage. Lineage already present on the
    extract (from an earlier snapshot) is kept; the run id is the context's."""
    cols = extract.columns
    return extract.withColumns(
        {
            RUN_ID: F.lit(ctx.run_id),
            SOURCE_TABLE: F.col(SOURCE_TABLE) if SOURCE_TABLE in cols else F.lit(source_table),
            EXTRACTED_AT: F.col(EXTRACTED_AT) if EXTRACTED_AT in cols else ctx.now_literal(),
        }
    )


def commit_silver(silver: DataFrame, lake: Lake, ctx: RunContext, dataset: str, source: dict | None,
                  allow_empty: bool = False) -> int:
    """Write a silver snapshot, check it and commit it; returns its rows."""
    missing_lineage, rules = checks.layer_check_metrics(silver)
    counts = lake.write_observed(silver, "silver", dataset, ctx, rules)
    _fail_on({"not_empty": int(counts["rows"] == 0 and not allow_empty), "lineage_columns": missing_lineage,
              **{k: counts[k] for k in rules}}, "silver")
    lake.commit("silver", dataset, ctx, silver.columns, counts["rows"], source)
    return counts["rows"]


def commit_gold(silver: DataFrame, lake: Lake, ctx: RunContext, source: dict | None,
                names: tuple[str, ...] = gold.GOLD_DATASETS) -> dict[str, int]:
    """Build the named rollups of a silver snapshot and commit them; returns
    the rows of each."""
    rows = write_rollups(gold.build_gold(silver, ctx, names), lake, ctx)
    lake.commit_many("gold", {name: (None, n) for name, n in rows.items()}, ctx, source)
    return rows


def write_rollups(frames: dict[str, DataFrame], lake: Lake, ctx: RunContext) -> dict[str, int]:
    """Write rollups side by side and check them; returns the rows of each."""

    def write(name: str, df: DataFrame):
        rules = checks.gold_check_metrics(name, df)
        return name, rules, lake.write_observed(df, "gold", name, ctx, rules)

    rows, violations = {}, {}
    for name, rules, got in run_all([partial(write, n, df) for n, df in frames.items()]):
        rows[name] = got["rows"]
        violations.update({k: got[k] for k in rules})
    _fail_on(violations, "gold")
    return rows


def run_medallion(
    extract: DataFrame,
    lake: Lake,
    serving: ServingStore | None,
    ctx: RunContext,
    source: dict,
    dataset: str = "demo",
    transforms: tuple = (),
    pipeline_name: str = SALES_PIPELINE,
    rename: dict[str, str] | None = None,
) -> RunRecord:
    """Run the whole sales job for one extract and return its ledger record.

    ``source`` names the extract's origin (database, schema, table, query)
    for the manifests; ``transforms`` are extra ``DataFrame -> DataFrame``
    steps applied to silver before the rollups; ``rename`` maps source
    column names onto the ones the cleaning rules know (bronze keeps the
    source's names). The ledger row is written whatever happens, with status
    ``failed`` and the error on failure.
    """
    spark = lake.spark
    record = RunRecord(ctx.run_id, pipeline_name, ctx.now)
    t0 = time.monotonic()
    source_table = ".".join(p for p in (source.get("schema"), source.get("table")) if p) or "query"
    try:
        bronze = stamp_extract(extract, ctx, source_table)
        counts = lake.write_observed(bronze, "bronze", dataset, ctx)
        record.counts["rows_extracted"] = counts["rows"]
        missing = [c for c in (RUN_ID, SOURCE_TABLE, EXTRACTED_AT) if c not in bronze.columns]
        _fail_on({"not_empty": int(counts["rows"] == 0), "lineage_columns": len(missing)}, "bronze")
        written = lake.read_uncommitted_run("bronze", dataset, ctx)
        lake.commit("bronze", dataset, ctx, written.columns, counts["rows"], source)

        silver = to_silver(written, ctx, rename=rename)
        for t in transforms:
            silver = silver.transform(t)
        record.counts["rows_silver"] = commit_silver(silver, lake, ctx, dataset, source)
        gold_rows = commit_gold(lake.read_uncommitted_run("silver", dataset, ctx), lake, ctx, source)
        record.counts["rows_gold_daily"] = gold_rows["gold_daily"]
        record.counts["rows_gold_region"] = gold_rows["gold_by_region"]
        record.counts["rows_gold_category"] = gold_rows["gold_by_category"]

        if serving is not None:
            load_serving(lake, serving, ctx.run_id, dataset)
        record.status = "success"
    except Exception as exc:  # logged to the run ledger, then re-raised
        record.status = "failed"
        record.error_message = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        record.ended_at = ctx.now + dt.timedelta(seconds=time.monotonic() - t0)
        if serving is not None:
            log_pipeline_run(serving, record, ctx)
    return record


def _serving_sources(dataset: str) -> dict[str, tuple[str, str]]:
    return {t: (layer, dataset if layer == "silver" else ds) for t, (layer, ds) in SALES_SERVING.items()}


def load_serving(lake: Lake, serving: ServingStore, run_id: str, dataset: str = "demo") -> None:
    """Append one committed run's silver and gold datasets to the serving
    tables, creating missing tables."""
    run_all([
        partial(lambda t, layer, ds: serving.append(t, lake.read_run(layer, ds, run_id), run_id), table, layer, ds)
        for table, (layer, ds) in _serving_sources(dataset).items()
    ])


def load_history(silver: DataFrame, serving: ServingStore, ctx: RunContext) -> None:
    """Load many runs into the serving tables at once. ``silver`` holds the
    cleaned rows of all runs with their run_id and snapshot_dt; every table is
    written by one job whatever the number of runs."""
    by = ("run_id", "snapshot_dt")
    silver = reliable_checkpoint(silver)
    frames = {"demo": silver, **gold.build_gold(silver, ctx, by=by)}

    def load(table: str, df: DataFrame) -> None:
        stamps = {RUN_ID: F.col("run_id"), **({"report_date": F.col("snapshot_dt")} if "report_date" in df.columns else {})}
        serving.append(table, df.withColumns(stamps))

    run_all([partial(load, table, frames[ds]) for table, (_, ds) in SALES_SERVING.items()])


def compact_serving(serving: ServingStore) -> DataFrame:
    """Merge the small files of the sales tables. Returns ``(table_name,
    row_count, files_before, files_after)``."""

    def compact(table: str) -> tuple[str, int, int, int]:
        before, after = serving.compact(table)
        return table, serving.read(table).count(), before, after

    found = run_all([partial(compact, table) for table in SALES_SERVING])
    return serving.spark.createDataFrame(found, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def missing_datasets(manifests: DataFrame, dataset: str = "demo") -> DataFrame:
    """Silver and gold datasets (layer, dataset, dt, run_id) that committed
    bronze runs lack."""
    keys = ["layer", "dataset", "dt", "run_id"]
    needed = F.array(*(F.struct(F.lit(layer).alias("layer"), F.lit(name).alias("dataset"))
                       for layer, name in _serving_sources(dataset).values()))
    wanted = committed_runs(manifests, "bronze", dataset).select("dt", "run_id", F.inline(needed))
    return wanted.select(*keys).join(committed_runs(manifests).select(*keys), keys, "left_anti")


def repair_gaps(bronze: DataFrame, manifests: DataFrame, lake: Lake, ctx: RunContext, dataset: str = "demo",
                source: dict | None = None) -> DataFrame:
    """Build the silver and gold that committed bronze runs lack, under each
    run's own date and id. ``bronze`` holds the rows of all runs with their
    snapshot_dt and run_id; ``manifests`` adds to those of ``lake``. Snapshots
    already committed stay as they are. Runs are built one after another, each
    from its own rows only. Returns one row per dataset built."""
    columns = ["layer", "dataset", "dt", "run_id", "exported_at"]
    known = manifests.select(*columns).union(lake.manifests().select(*columns))
    gaps = missing_datasets(known, dataset).groupBy("dt", "run_id").agg(
        F.collect_set(F.struct("layer", "dataset")).alias("missing")).orderBy("dt", "run_id")
    built = []
    for gap in gaps.collect():
        run = RunContext(gap["run_id"], ctx.now, gap["dt"])
        missing = {tuple(m) for m in gap["missing"]}
        rows = rows_of_runs(bronze, [RunRef(run.run_date, run.run_id)]).drop("snapshot_dt", "run_id")
        silver = to_silver(rows, run)
        if ("silver", dataset) in missing:
            count = commit_silver(silver, lake, run, dataset, source, allow_empty=True)
            built.append(("silver", dataset, run.run_date, run.run_id, count))
            silver = lake.read_uncommitted_run("silver", dataset, run)
        else:
            silver = reliable_checkpoint(silver)
        names = tuple(name for name in gold.GOLD_DATASETS if ("gold", name) in missing)
        if names:
            counts = commit_gold(silver, lake, run, source, names)
            built += [("gold", name, run.run_date, run.run_id, n) for name, n in counts.items()]
    return lake.spark.createDataFrame(built, "layer string, dataset string, dt date, run_id string, row_count bigint")


def rebuild_serving(lake: Lake, serving: ServingStore, dataset: str = "demo") -> DataFrame:
    """Empty the serving tables and reload them from the newest run that
    committed all of their datasets, so they never mix runs. Without such a
    run the tables stay as they are and an error is raised. Returns
    ``(table_name, row_count)``."""
    run = lake.latest_complete_run(list(_serving_sources(dataset).values()))
    if run is None:
        raise LookupError(f"no run of {dataset} has committed both silver and gold")

    def reload(table: str, layer: str, ds: str) -> tuple[str, int]:
        serving.replace_all(table, lake.read_run(layer, ds, run.run_id))
        return table, serving.read(table).count()

    counts = run_all([partial(reload, table, layer, ds) for table, (layer, ds) in _serving_sources(dataset).items()])
    return serving.spark.createDataFrame(counts, "table_name string, row_count bigint")


def reprocess(bronze_rows: DataFrame, lake: Lake, ctx: RunContext, dataset: str = "demo", source: dict | None = None) -> DataFrame:
    """Backfill: rebuild silver from an older bronze snapshot under the
    context's run id and date. Earlier silver snapshots are untouched.
    Returns the new committed silver snapshot."""
    commit_silver(to_silver(bronze_rows, ctx), lake, ctx, dataset, source)
    return lake.read_run("silver", dataset, ctx.run_id).drop("snapshot_dt", "run_id")


def ledger_row(serving: ServingStore, run_id: str) -> DataFrame:
    """The run's row in the ``pipeline_runs`` ledger."""
    return serving.read("pipeline_runs").where(F.col("run_id") == run_id).select(*RUN_COLUMNS)
