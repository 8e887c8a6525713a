"""Runnable jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame, reading
the tables it needs from ``tables_dir`` (one Parquet dataset per table).
The run context (run id, clock, run date) comes from
:func:`strata.context.current_context`; parameters such as an as-of date
come from :mod:`strata.plans.params`.
"""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import RunContext, current_context
from ..operators import (active_customers, catalog, checks, drift, gold, history, lookup, outages, snapshots, upload_reports,
                         uploads)
from ..operators.silver import EXTRACTED_AT, RUN_ID, SOURCE_TABLE, to_silver
from ..sources.tables import SALES_SOURCE_COLUMNS, read_table, table_path
from . import monitoring, reports
from .params import get_param

if TYPE_CHECKING:
    from ..sources.serving import ServingStore

BRONZE_LAYER = "bronze"
SALES_DATASET = "demo"


# ---------------------------------------------------------------- inputs


def sales_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The bronze sales snapshots and the manifests that commit them."""
    return read_table(spark, tables_dir, "sales_snapshots"), read_table(spark, tables_dir, "snapshot_manifests")


def as_bronze(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows as a bronze extract: the source columns plus the
    extract's lineage (its run, source table and extraction time)."""
    return rows.select(
        *[F.col(k) for k in keep],
        *SALES_SOURCE_COLUMNS,
        F.col("run_id").alias(RUN_ID),
        F.col("source_table").alias(SOURCE_TABLE),
        F.col("extracted_at").alias(EXTRACTED_AT),
    )


def latest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.read_latest(snaps, mans, BRONZE_LAYER, SALES_DATASET)


def latest_silver(spark: SparkSession, tables_dir: str, ctx: RunContext) -> DataFrame:
    return to_silver(as_bronze(latest_bronze(spark, tables_dir)), ctx)


def latest_gold(spark: SparkSession, tables_dir: str, ctx: RunContext) -> dict[str, DataFrame]:
    return gold.build_gold(latest_silver(spark, tables_dir, ctx), ctx)


def _date_param(spark: SparkSession, name: str, given: dt.date | str | None) -> dt.date:
    value = get_param(spark, name, given)
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- silver and gold


def silver_sales_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest committed bronze sales snapshot, cleaned into typed silver."""
    return latest_silver(spark, tables_dir, current_context(spark))


def _gold(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        ctx = current_context(spark)
        return gold.build_gold(latest_silver(spark, tables_dir, ctx), ctx, (name,))[name]

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} rollup of the latest committed sales snapshot."
    return job


gold_daily = _gold("gold_daily")
gold_weekly = _gold("gold_weekly")
gold_monthly = _gold("gold_monthly")
gold_yearly = _gold("gold_yearly")
gold_by_region = _gold("gold_by_region")
gold_by_category = _gold("gold_by_category")


# ---------------------------------------------------------------- business reports


def kpi_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_total_revenue(gold_daily(spark, tables_dir))


def kpi_total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_total_orders(gold_daily(spark, tables_dir))


def kpi_avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_avg_order_value(gold_daily(spark, tables_dir))


def revenue_by_category_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_category(gold_by_category(spark, tables_dir), 50)


def orders_by_region_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orders_by_region(gold_by_region(spark, tables_dir), 20)


def revenue_by_region_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_region(gold_by_region(spark, tables_dir), 20)


def daily_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_revenue_trend(gold_daily(spark, tables_dir), 500)


def daily_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_sales_table(gold_daily(spark, tables_dir), 100)


def recent_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = current_context(spark)
    return reports.recent_daily_revenue(gold_daily(spark, tables_dir), ctx.run_date, 7)


def weekly_revenue_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_revenue(gold_weekly(spark, tables_dir), 12)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(gold_monthly(spark, tables_dir))


def yearly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_revenue(gold_yearly(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_categories(gold_by_category(spark, tables_dir))


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_status_mix(silver_sales_clean(spark, tables_dir))


def rollup_grain_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the four time grains of one run; they must be equal."""
    return reports.grain_totals(latest_gold(spark, tables_dir, current_context(spark)))


def approx_monthly_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per month with HyperLogLog++ sketches
    (relative standard deviation 1%): constant memory per group and
    mergeable partial aggregates, so no per-customer shuffle."""
    silver = silver_sales_clean(spark, tables_dir).where(F.col("order_date").isNotNull())
    return silver.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.approx_count_distinct("customer_email", 0.01).cast("double").alias("unique_customers_estimate")
    )


# ---------------------------------------------------------------- per-run history


def _committed_daily_by_run(spark: SparkSession, tables_dir: str, ctx: RunContext) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    rows = snapshots.committed_rows(snaps, mans, BRONZE_LAYER, SALES_DATASET)
    keep = ("run_id", "snapshot_dt")
    silver = to_silver(as_bronze(rows, keep), ctx, keep=keep, count=snaps.count())
    return gold.gold_daily(gold.with_measures(silver, ctx), ctx, by=keep)


def snapshot_history_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue as each committed snapshot saw it."""
    daily = _committed_daily_by_run(spark, tables_dir, current_context(spark))
    return daily.select("run_id", "snapshot_dt", "order_date", "order_count", "total_revenue")


def kpis_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs summed over every committed run, as a dashboard with no
    run filter shows them."""
    _, mans = sales_tables(spark, tables_dir)
    runs = snapshots.committed_runs(mans, BRONZE_LAYER, SALES_DATASET).count()
    return reports.kpis_over_runs(_committed_daily_by_run(spark, tables_dir, current_context(spark)), runs)


# ---------------------------------------------------------------- snapshot reads


def latest_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_bronze(spark, tables_dir)


def snapshot_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, mans = sales_tables(spark, tables_dir)
    return snapshots.partition_dates(mans, BRONZE_LAYER, SALES_DATASET)


def snapshot_as_of_date(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.read_as_of(snaps, mans, _date_param(spark, "as_of_date", as_of), BRONZE_LAYER, SALES_DATASET)


def snapshot_by_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.read_run(snaps, mans, get_param(spark, "run_id", run_id), BRONZE_LAYER, SALES_DATASET)


def latest_run_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, mans = sales_tables(spark, tables_dir)
    return snapshots.latest_run_per_dataset(mans)


def union_runs_of_date(spark: SparkSession, tables_dir: str, on_date: dt.date | str | None = None) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.union_runs(snaps, mans, _date_param(spark, "as_of_date", on_date), BRONZE_LAYER, SALES_DATASET)


def snapshot_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.snapshot_new_rows(snaps, mans, BRONZE_LAYER, SALES_DATASET)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed bronze snapshot: ids added, removed, changed and
    unchanged against the snapshot before it."""
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.snapshot_changes(snaps, mans, SALES_SOURCE_COLUMNS, BRONZE_LAYER, SALES_DATASET)


def snapshot_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps, mans = sales_tables(spark, tables_dir)
    return snapshots.snapshot_delta(snaps, mans, BRONZE_LAYER, SALES_DATASET)


# ---------------------------------------------------------------- lake catalogue and audits


def lake_object_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_listing(read_table(spark, tables_dir, "lake_listing"))


def lake_orphan_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What crashed or unfinished runs left in the lake."""
    return catalog.orphan_objects(read_table(spark, tables_dir, "lake_listing"))


def layer_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.layer_inventory(read_table(spark, tables_dir, "lake_listing"))


def lineage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.lineage_audit(read_table(spark, tables_dir, "sales_snapshots"))


def layer_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.layer_checks(silver_sales_clean(spark, tables_dir))


def gold_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.gold_checks(latest_gold(spark, tables_dir, current_context(spark)), spark)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.null_profile(silver_sales_clean(spark, tables_dir))


def region_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.region_value_stats(silver_sales_clean(spark, tables_dir))


SERVING_TABLES = (
    "silver_demo",
    "gold_demo_daily",
    "gold_demo_weekly",
    "gold_demo_monthly",
    "gold_demo_yearly",
    "gold_demo_by_region",
    "gold_demo_by_category",
    "pipeline_runs",
    "csv_clean_rows",
    "csv_quality_metrics",
    "csv_upload_events",
)


def serving_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the expected serving tables of a deployment whose
    serving catalogue holds the run, quality and upload ledgers."""
    catalog_tables = {
        "pipeline_runs": read_table(spark, tables_dir, "pipeline_runs"),
        "csv_quality_metrics": read_table(spark, tables_dir, "quality_metrics"),
        "csv_upload_events": read_table(spark, tables_dir, "upload_events"),
    }
    return checks.table_row_counts(spark, catalog_tables, SERVING_TABLES)


def region_code_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "priced_orders").select("id", "region_code")
    codes = read_table(spark, tables_dir, "region_codes")
    return lookup.enrich(orders, codes, "region_code", "region_name")


# ---------------------------------------------------------------- monitoring


def _ledger(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def total_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.total_runs(_ledger(spark, tables_dir, "pipeline_runs"))


def last_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.last_run_status(_ledger(spark, tables_dir, "pipeline_runs"))


def last_csv_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.last_csv_raw_rows(_ledger(spark, tables_dir, "quality_metrics"))


def last_csv_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.last_csv_quality_score(_ledger(spark, tables_dir, "quality_metrics"))


def csv_files_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.csv_files_processed(_ledger(spark, tables_dir, "upload_events"))


def csv_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.csv_failed_files(_ledger(spark, tables_dir, "upload_events"))


def csv_quality_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    since, until = monitoring.window_bounds(current_context(spark).now)
    return monitoring.csv_quality_over_time(_ledger(spark, tables_dir, "quality_metrics"), since, until)


def csv_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    since, until = monitoring.window_bounds(current_context(spark).now)
    return monitoring.csv_status_mix(_ledger(spark, tables_dir, "upload_events"), since, until)


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    since, until = monitoring.window_bounds(current_context(spark).now)
    return monitoring.pipeline_throughput(_ledger(spark, tables_dir, "pipeline_runs"), since, until)


def recent_upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.recent_upload_events(_ledger(spark, tables_dir, "upload_events"), 30)


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.recent_pipeline_runs(_ledger(spark, tables_dir, "pipeline_runs"), current_context(spark).now, 30)


def recent_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.recent_failed_runs(_ledger(spark, tables_dir, "pipeline_runs"), 5)


def failed_uploads_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.failed_uploads(_ledger(spark, tables_dir, "upload_events"))


def csv_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.csv_quality_summary(_ledger(spark, tables_dir, "quality_metrics"), 20)


def run_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.pipeline_success_rate(_ledger(spark, tables_dir, "pipeline_runs"), current_context(spark).now, 7)


def time_since_last_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.time_since_last_success(_ledger(spark, tables_dir, "pipeline_runs"), current_context(spark).now)


# Uploads are ingested as they arrive; runs without new files aren't logged.
SCHEDULES = (outages.Schedule("etl_sales_to_lake", 360, True), outages.Schedule("etl_csv_upload_to_reporting", 5, False))


def schedule_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each pipeline was down against its schedule."""
    return outages.find_outages(_ledger(spark, tables_dir, "pipeline_runs"), SCHEDULES, current_context(spark).now)


def run_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.run_status_mix(_ledger(spark, tables_dir, "pipeline_runs"))


# ---------------------------------------------------------------- pipelines writing a lake


def _workspace(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder under the shared work root for one job over one input."""
    import hashlib
    import os

    from ..context import work_root

    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{name}-{digest}"


def sales_lake(spark: SparkSession, tables_dir: str, name: str = "sales"):
    from ..sources.lake import Lake
    from ..sources.serving import ServingStore

    root = _workspace(spark, tables_dir, name)
    return Lake(spark, f"{root}/lake"), ServingStore(spark, f"{root}/serving")


SALES_SOURCE = {"database": "salesdb", "schema": "public", "table": "Demo", "query": None}
PRICED_SOURCE = {"database": "salesdb", "schema": "public", "table": "sales_orders", "query": None}


def _latest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest committed source snapshot as an extract: source columns plus
    the source table and extraction time it was taken with."""
    rows = latest_bronze(spark, tables_dir)
    return rows.select(
        *SALES_SOURCE_COLUMNS, F.col("source_table").alias(SOURCE_TABLE), F.col("extracted_at").alias(EXTRACTED_AT)
    )


def medallion_sales_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sales job over the latest source snapshot; returns the run's
    ledger row."""
    from . import medallion

    ctx = current_context(spark)
    lake, serving = sales_lake(spark, tables_dir)
    medallion.run_medallion(_latest_extract(spark, tables_dir), lake, serving, ctx, SALES_SOURCE, "demo")
    return medallion.ledger_row(serving, ctx.run_id)


def priced_sales_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales job on the unit-price table shape; returns its committed
    daily rollup."""
    from . import medallion

    ctx = current_context(spark)
    lake, serving = sales_lake(spark, tables_dir, "priced")
    extract = read_table(spark, tables_dir, "priced_orders")
    medallion.run_medallion(extract, lake, serving, ctx, PRICED_SOURCE, "sales_orders")
    daily = lake.read_run("gold", "gold_daily", ctx.run_id)
    return daily.drop("snapshot_dt", "run_id")


def silver_backfill_for_date(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild silver from the bronze snapshot of a past date under a new run
    id; returns the new silver snapshot."""
    from . import medallion

    ctx = current_context(spark)
    snaps, mans = sales_tables(spark, tables_dir)
    day = _date_param(spark, "as_of_date", as_of)
    rows = snapshots.read_as_of(snaps, mans, day, BRONZE_LAYER, SALES_DATASET)
    lake, _ = sales_lake(spark, tables_dir, "backfill")
    return medallion.reprocess(as_bronze(rows), lake, ctx, "demo", SALES_SOURCE)


def serving_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lake with one sales run, then empty and reload the serving
    tables from its committed latest silver and gold."""
    from . import medallion

    ctx = current_context(spark)
    lake, serving = sales_lake(spark, tables_dir)
    medallion.run_medallion(_latest_extract(spark, tables_dir), lake, serving, ctx, SALES_SOURCE, "demo")
    return medallion.rebuild_serving(lake, serving, "demo")


# ---------------------------------------------------------------- uploads


def _upload_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_objects")


def _listed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload objects that the listing accepts (CSV keys), with content."""
    objects = _upload_objects(spark, tables_dir)
    return objects.where(F.lower(F.col("source_key")).endswith(".csv"))


def upload_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.list_uploads(_upload_objects(spark, tables_dir), uploads.UPLOAD_PREFIX, allow_anywhere=True)


def pending_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.pending_uploads(upload_listing(spark, tables_dir), read_table(spark, tables_dir, "upload_events"))


def upload_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.prioritize(pending_uploads(spark, tables_dir))


UPLOAD_BATCHES = 8


def upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending uploads in batches of about equal bytes, in processing order."""
    return uploads.batch_uploads(upload_priority(spark, tables_dir), UPLOAD_BATCHES).select(
        "source_key", "etag", "source_size", "priority", "batch")


def csv_upload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = uploads.parse_and_materialize(_listed_objects(spark, tables_dir))
    return uploads.records(parsed).select("source_key", "etag", "record_number", "header", "cells")


def csv_header_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.header_names(uploads.parse_and_materialize(_listed_objects(spark, tables_dir)).files).drop("etag")


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = uploads.parse_and_materialize(_listed_objects(spark, tables_dir))
    cell_rows = uploads.cells(uploads.records(parsed))
    return uploads.column_types(parsed.files, cell_rows, parsed.small).select("source_key", "column_name", "inferred_type")


def csv_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rows, _ = uploads.clean_uploads(_listed_objects(spark, tables_dir))
    return rows.select("source_key", "source_etag", "row_number", "row_json")


def csv_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, metrics = uploads.clean_uploads(_listed_objects(spark, tables_dir))
    return metrics


def phone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rows, _ = uploads.clean_uploads(_listed_objects(spark, tables_dir))
    return uploads.phone_rows(rows, "phone")


def csv_upload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingest run over every pending upload, against the given upload
    ledger; returns the upload events the run appended."""
    from .ingest import ingest_uploads

    ctx = current_context(spark)
    lake, serving = sales_lake(spark, tables_dir, "uploads")
    history = read_table(spark, tables_dir, "upload_events")
    return ingest_uploads(_upload_objects(spark, tables_dir), lake, serving, ctx, history)


def raw_sales_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the latest source snapshot as is: CSV copy, manifest and the
    all-text staging table; returns the staged rows."""
    from ..sources.archive import archive_raw

    ctx = current_context(spark)
    extract = latest_bronze(spark, tables_dir).select(*SALES_SOURCE_COLUMNS)
    root = _workspace(spark, tables_dir, "raw-archive")
    return archive_raw(extract, root, "demo", ctx, SALES_SOURCE)


def archive_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the latest source snapshot as one CSV file, then rebuild a
    bronze snapshot from that file alone; returns the restored rows."""
    from ..sources import archive

    ctx = current_context(spark)
    folder = archive.archive_folder(_workspace(spark, tables_dir, "restore"), SALES_DATASET, ctx)
    extract = latest_bronze(spark, tables_dir).select(*SALES_SOURCE_COLUMNS)
    archive.write_archive(extract, folder, ctx, SALES_SOURCE, single_file=True)
    lake, _ = sales_lake(spark, tables_dir, "restore")
    return archive.restore_archive(folder, lake, SALES_DATASET, ctx, {"id": "bigint"})


def upload_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.upload_failure_reasons(_ledger(spark, tables_dir, "upload_events"))


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.run_duration_stats(_ledger(spark, tables_dir, "pipeline_runs"))


def daily_run_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.daily_run_volume(_ledger(spark, tables_dir, "pipeline_runs"))


def serving_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest run and its age for each serving ledger and each committed
    lake dataset."""
    return monitoring.serving_freshness(
        _ledger(spark, tables_dir, "pipeline_runs"),
        _ledger(spark, tables_dir, "quality_metrics"),
        _ledger(spark, tables_dir, "upload_events"),
        read_table(spark, tables_dir, "snapshot_manifests"),
        current_context(spark).now,
    )


def upload_file_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload key: versions, attempts, outcomes, rows loaded and the
    latest attempt's status and error."""
    return monitoring.upload_file_history(_ledger(spark, tables_dir, "upload_events"))


def csv_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file and column: name, inferred type, cells, nulls,
    estimated distinct values and value lengths."""
    return uploads.column_profile(uploads.parse_and_materialize(_listed_objects(spark, tables_dir)))


# ---------------------------------------------------------------- several snapshots


def _silver_of_runs(spark: SparkSession, tables_dir: str, ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows of every committed run with the run's number, and the runs."""
    snaps, mans = sales_tables(spark, tables_dir)
    runs = snapshots.run_sequence(mans, BRONZE_LAYER, SALES_DATASET)
    rows = snaps.join(snapshots.small_side(runs.select("seq", "snapshot_dt", "run_id")), ["snapshot_dt", "run_id"])
    return to_silver(as_bronze(rows, ("seq",)), ctx, keep=("seq",), count=snaps.count()), runs


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state an order had in the committed snapshots, and from when
    until when it held."""
    silver, runs = _silver_of_runs(spark, tables_dir, current_context(spark))
    return history.order_versions(silver, runs, SALES_SOURCE_COLUMNS)


def snapshot_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed snapshot, sales dated before the previous snapshot that
    the previous snapshot lacked."""
    return history.late_rows(*_silver_of_runs(spark, tables_dir, current_context(spark)))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first order month: how many order again, and their spend."""
    return history.cohort_retention(silver_sales_clean(spark, tables_dir))


def metadata_rule_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the rules for lake layers, listed objects and run states."""
    return checks.metadata_checks(*(read_table(spark, tables_dir, name)
                                    for name in ("lake_listing", "snapshot_manifests", "pipeline_runs")))


def lake_gap_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and commit the silver and gold datasets that committed bronze
    snapshots lack; returns what was built."""
    from . import medallion

    snaps, mans = sales_tables(spark, tables_dir)
    lake, _ = sales_lake(spark, tables_dir, "repair")
    return medallion.repair_gaps(as_bronze(snaps, ("snapshot_dt", "run_id")), mans, lake, current_context(spark),
                                 SALES_DATASET, SALES_SOURCE)


def _runs_in_order(spark: SparkSession, tables_dir: str) -> list[tuple[RunContext, DataFrame]]:
    """Committed bronze runs, oldest first, with their rows."""
    ctx = current_context(spark)
    snaps, mans = sales_tables(spark, tables_dir)
    runs = snapshots.run_sequence(mans, BRONZE_LAYER, SALES_DATASET).orderBy("seq").collect()
    return [(RunContext(r["run_id"], ctx.now, r["snapshot_dt"]),
             snapshots.rows_of_runs(snaps, [snapshots.RunRef(r["snapshot_dt"], r["run_id"])])) for r in runs]


def incremental_gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored rollups up to date with one snapshot after another;
    returns the keys that each changed, with their new values."""
    from . import refresh

    lake, _ = sales_lake(spark, tables_dir, "refresh")
    previous = None
    for run, rows in _runs_in_order(spark, tables_dir):
        refresh.refresh_gold(as_bronze(rows), previous, lake, run, SALES_SOURCE_COLUMNS, SALES_DATASET, SALES_SOURCE)
        previous = run.run_id
    columns = ("run_id", "rollup", "rollup_key", "order_count", "total_revenue", "unique_customers")
    if previous is None:
        return spark.createDataFrame([], "run_id string, rollup string, rollup_key string, order_count bigint, "
                                         "total_revenue double, unique_customers bigint")
    return lake.read_all_committed("gold", refresh.CHANGES).select(*columns)


def incremental_sales_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract new and late sales from one state of the source after another;
    returns what each extract read, stored and missed."""
    from . import refresh

    lake, _ = sales_lake(spark, tables_dir, "extracts")
    found = [(run.run_id, run.run_date, *refresh.extract_new_rows(
        rows, lake, run, SALES_SOURCE_COLUMNS, SALES_DATASET, source_table="public.Demo").values())
        for run, rows in _runs_in_order(spark, tables_dir)]
    return spark.createDataFrame(found, "run_id string, dt date, mark timestamp, read_rows bigint, stored_rows bigint, "
                                        "late_rows bigint, missed_rows bigint")


def snapshot_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each sales field moved from one committed snapshot to the next."""
    return drift.value_drift(*_silver_of_runs(spark, tables_dir, current_context(spark)))


ACTIVE_PERIODS = (7, 30, 90)


def rolling_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily rollup with a customer summary per day, then answer how
    many customers were active in the periods up to each date from those."""
    from . import medallion

    ctx = current_context(spark)
    lake, _ = sales_lake(spark, tables_dir, "customers")
    silver = latest_silver(spark, tables_dir, ctx)
    daily = {**gold.build_gold(silver, ctx, ("gold_daily",)), "gold_daily_customers": active_customers.daily_customers(silver)}
    counts = medallion.write_rollups(daily, lake, ctx)
    lake.commit_many("gold", {name: (None, n) for name, n in counts.items()}, ctx, SALES_SOURCE)
    return active_customers.active_customers(lake.read_run("gold", "gold_daily_customers", ctx.run_id), ACTIVE_PERIODS)


def _serve_history(spark: SparkSession, tables_dir: str, name: str) -> tuple[ServingStore, DataFrame]:
    """Serving tables that hold every committed run, and the manifests."""
    from . import medallion

    ctx = current_context(spark)
    snaps, mans = sales_tables(spark, tables_dir)
    keep = ("run_id", "snapshot_dt")
    _, serving = sales_lake(spark, tables_dir, name)
    committed = snapshots.committed_rows(snaps, mans, BRONZE_LAYER, SALES_DATASET)
    medallion.load_history(to_silver(as_bronze(committed, keep), ctx, keep=keep, count=snaps.count()), serving, ctx)
    return serving, mans


def serving_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every committed run into the serving tables, then merge the small
    files that these loads leave. One row per table with its rows and the files
    that readers open before and after."""
    from .medallion import compact_serving

    return compact_serving(_serve_history(spark, tables_dir, "compaction")[0])


def serving_latest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every committed run into the serving tables, then report the
    headline KPIs of the latest run from them."""
    serving, mans = _serve_history(spark, tables_dir, "history")
    latest = snapshots.newest_runs(mans, BRONZE_LAYER, SALES_DATASET)
    if not latest:
        return spark.createDataFrame([], "run_id string, total_revenue double, total_orders bigint, avg_order_value double")
    return reports.headline_kpis(serving.read("gold_demo_daily", latest[0].run_id), latest[0].run_id)


# ---------------------------------------------------------------- recurring uploads


def upload_retry_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest again the uploads that failed before or changed since."""
    from .ingest import retry_uploads

    lake, serving = sales_lake(spark, tables_dir, "upload-retries")
    events = retry_uploads(_upload_objects(spark, tables_dir), lake, serving, current_context(spark),
                           read_table(spark, tables_dir, "upload_events"))
    return events.select("source_key", "etag", "reason", "status", "row_count", "duplicate_rows", "dropped_rows",
                         "error_message")


def current_upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every version of recurring upload files through the ingest, then
    return the clean rows of each file's newest good version."""
    from ..streaming.uploads import run_version_stream
    from .ingest import current_rows

    lake, serving = sales_lake(spark, tables_dir, "upload-versions")
    progress = _workspace(spark, tables_dir, "upload-versions") + "/progress"
    run_version_stream(spark, table_path(tables_dir, "upload_versions"), lake, serving, current_context(spark),
                       progress).awaitTermination()
    return current_rows(serving)


def upload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of column names and types from one version of a file to the next."""
    versions = read_table(spark, tables_dir, "upload_versions")
    return upload_reports.schema_drift(versions.where(F.lower("source_key").endswith(".csv")))


def uploaded_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per month and region from uploaded order files; files
    with the same content count once."""
    _, rows, _ = uploads.clean_uploads(_listed_objects(spark, tables_dir).dropDuplicates(["etag"]))
    return upload_reports.order_revenue(rows)
