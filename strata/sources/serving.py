"""Serving tables: partitioned Parquet tables that reports and dashboards
query, plus the append-only ledgers (runs, upload events, quality metrics,
clean upload rows).

Each table is partitioned by time (months, or years for coarse rollups) and
by the id of the run that loaded it. A load overwrites only partitions of its
own runs (dynamic partition overwrite), so a replayed run replaces its rows
instead of duplicating them, and other runs' rows are never rewritten. Where a
run had rows in a period before and has none now, an empty marker row takes
their place, which readers skip. Rows are sorted by the table's key within each
file so Parquet min/max statistics skip row groups.

Every run leaves a file in every period it has rows of. ``compact`` merges them
into a copy with few files, which readers then use; see ``merged_files``.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from .merged_files import Merge, MergedFiles, file_sizes, folder_values, is_one_of

_BASE = "order_count bigint, total_revenue double, avg_order_value double, total_quantity bigint"
_DISTINCT = "unique_customers bigint, unique_regions bigint, unique_categories bigint"
_STAMP = "_pipeline_run_id string, _gold_processed_at timestamp"


# Partition column with the period of a row, and the flag of marker rows.
PERIOD = "period"
EMPTIED = "_emptied"


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    run_col: str
    sort_cols: tuple[str, ...]
    time_col: str
    period_chars: int = 7  # of an ISO date: 7 for months, 4 for years
    defaults: tuple[tuple[str, object], ...] = ()


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


@functools.cache
def serving_specs() -> dict[str, TableSpec]:
    """Schemas and layouts of the serving tables (built on first use, when a
    session exists to parse the type strings)."""
    return _build_specs()


def _build_specs() -> dict[str, TableSpec]:
    return {
        "silver_demo": TableSpec(
            _schema(
                "id bigint, name string, category string, value double, quantity int, order_date date, region string, "
                "status string, customer_email string, notes string, created_at timestamp, _pipeline_run_id string, "
                "_source_table string, _silver_processed_at timestamp"
            ),
            "_pipeline_run_id",
            ("_silver_processed_at",),
            "_silver_processed_at",
            defaults=(("_pipeline_run_id", ""), ("_source_table", "Demo")),
        ),
        "gold_demo_daily": TableSpec(_schema(f"order_date date, {_BASE}, {_DISTINCT}, {_STAMP}"), "_pipeline_run_id", ("order_date",), "order_date"),
        "gold_demo_weekly": TableSpec(
            _schema(f"year_week string, week_start date, {_BASE}, {_DISTINCT}, {_STAMP}"), "_pipeline_run_id", ("year_week", "week_start"), "week_start", 4
        ),
        "gold_demo_monthly": TableSpec(
            _schema(f"year_month string, month_start date, {_BASE}, {_DISTINCT}, {_STAMP}"), "_pipeline_run_id", ("year_month", "month_start"), "month_start", 4
        ),
        "gold_demo_yearly": TableSpec(_schema(f"year int, {_BASE}, {_DISTINCT}, {_STAMP}"), "_pipeline_run_id", ("year",), "year", 4),
        "gold_demo_by_region": TableSpec(
            _schema(f"region string, {_BASE}, report_date date, {_STAMP}"), "_pipeline_run_id", ("region", "report_date"), "report_date"
        ),
        "gold_demo_by_category": TableSpec(
            _schema(f"category string, {_BASE}, report_date date, {_STAMP}"), "_pipeline_run_id", ("category", "report_date"), "report_date"
        ),
        "pipeline_runs": TableSpec(
            _schema(
                "run_id string, pipeline_name string, status string, started_at timestamp, ended_at timestamp, "
                "rows_extracted bigint, rows_silver bigint, rows_gold_daily bigint, rows_gold_region bigint, "
                "rows_gold_category bigint, error_message string, _created_at timestamp"
            ),
            "run_id",
            ("started_at",),
            "started_at",
        ),
        "csv_clean_rows": TableSpec(
            _schema(
                "pipeline_run_id string, source_key string, source_etag string, source_last_modified timestamp, "
                "row_number bigint, row_json string, processed_at timestamp"
            ),
            "pipeline_run_id",
            ("source_key", "row_number"),
            "processed_at",
        ),
        "csv_quality_metrics": TableSpec(
            _schema(
                "pipeline_run_id string, source_key string, source_etag string, raw_rows bigint, cleaned_rows bigint, "
                "dropped_rows bigint, duplicate_rows bigint, null_cells bigint, processed_at timestamp"
            ),
            "pipeline_run_id",
            ("processed_at", "source_key"),
            "processed_at",
        ),
        "csv_upload_events": TableSpec(
            _schema(
                "source_key string, etag string, source_size bigint, source_last_modified timestamp, status string, "
                "row_count bigint, duplicate_rows bigint, dropped_rows bigint, processed_at timestamp, "
                "pipeline_run_id string, error_message string"
            ),
            "pipeline_run_id",
            ("source_key", "etag", "processed_at"),
            "processed_at",
        ),
        "csv_upload_versions": TableSpec(
            _schema(
                "pipeline_run_id string, source_key string, version_id string, etag string, modified_micros bigint, "
                "processed_at timestamp"
            ),
            "pipeline_run_id",
            ("source_key", "modified_micros"),
            "processed_at",
        ),
    }

# Serving table fed by each lake dataset of the sales pipeline.
SALES_SERVING = {
    "silver_demo": ("silver", "demo"),
    "gold_demo_daily": ("gold", "gold_daily"),
    "gold_demo_weekly": ("gold", "gold_weekly"),
    "gold_demo_monthly": ("gold", "gold_monthly"),
    "gold_demo_yearly": ("gold", "gold_yearly"),
    "gold_demo_by_region": ("gold", "gold_by_region"),
    "gold_demo_by_category": ("gold", "gold_by_category"),
}


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto a target schema: keep only its columns, cast each
    (bad values become null, NaN becomes null, timestamps are cut to
    milliseconds), and fill absent columns with their default or null."""
    defaults = defaults or {}
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name in present:
            c = F.col(name)
            if isinstance(target, (T.DoubleType, T.FloatType)):
                c = c.try_cast(target)
                c = F.when(~F.isnan(c), c)
            elif isinstance(target, T.TimestampType):
                c = F.date_trunc("millisecond", c.try_cast(target))
            elif present[name] != target:
                c = c.try_cast(target)
        elif name in defaults:
            c = F.lit(defaults[name]).cast(target)
        else:
            c = F.lit(None).cast(target)
        cols.append(c.alias(name))
    return df.select(*cols)


class ServingStore:
    """Serving tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = dict(specs or serving_specs())

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Whether the table's folder exists. Opening a Parquet source
        checks its path at once, so a missing folder fails right here."""
        try:
            self.spark.read.schema(self.specs[table].schema).parquet(self.path(table))
        except AnalysisException as exc:
            if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return False
            raise
        return True

    def create_if_missing(self, table: str) -> None:
        """Create an empty table with its serving schema."""
        if not self.exists(table):
            self._write(table, self.spark.createDataFrame([], self.specs[table].schema), "static")

    def _write(self, table: str, df: DataFrame, mode: str, markers: DataFrame | None = None) -> None:
        spec = self.specs[table]
        period = F.coalesce(F.col(spec.time_col).cast("string").substr(1, spec.period_chars), F.lit("undated"))
        rows = conform(df, spec.schema, dict(spec.defaults)).withColumns(
            {PERIOD: period, EMPTIED: F.lit(None).cast("boolean")})
        if markers is not None:
            rows = rows.unionByName(markers, allowMissingColumns=True)
        # Rows of a period and run meet in one task, or several of full size, so a
        # load leaves few files in each folder.
        (
            rows.hint("rebalance", PERIOD, spec.run_col).sortWithinPartitions(PERIOD, spec.run_col, *spec.sort_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(PERIOD, spec.run_col)
            .parquet(self.path(table))
        )

    def append(self, table: str, df: DataFrame, run_id: str | None = None) -> None:
        """Append rows, replacing whatever earlier loads of the same runs
        wrote (idempotent replay). ``run_id`` names the one run that ``df``
        holds; without it the runs are looked up in ``df``."""
        run = self.specs[table].run_col
        self.create_if_missing(table)
        stored = self._stored(table).select(PERIOD, run)
        if run_id is None:
            stored = stored.join(df.select(run).distinct(), run, "left_semi")
        else:
            stored = stored.where(F.col(run) == run_id)
        self._write(table, df, "dynamic", stored.distinct().withColumn(EMPTIED, F.lit(True)))

    def replace_all(self, table: str, df: DataFrame) -> None:
        """Empty the table and load ``df`` (used by a rebuild)."""
        merged = self._merged(table)
        if (last := merged.newest()).number:
            merged.record(Merge(last.number + 1))  # the loaded files hold all rows too
        self._write(table, df, "static")

    def _stored(self, table: str) -> DataFrame:
        schema = T.StructType([*self.specs[table].schema.fields, T.StructField(PERIOD, T.StringType()),
                               T.StructField(EMPTIED, T.BooleanType())])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _merged(self, table: str) -> MergedFiles:
        spec = self.specs[table]
        return MergedFiles(self.spark, f"{self.root}/_merged/{table}", spec.schema, PERIOD, spec.run_col)

    def _current(self, table: str) -> DataFrame:
        """All rows with their period: merged ones, and those of runs loaded
        since the merge."""
        columns = [*self.specs[table].schema.names, PERIOD]
        stored, merged = self._stored(table), self._merged(table)
        loaded = stored.where(F.col(EMPTIED).isNull()).select(*columns)
        last = merged.newest()
        if not last.merges:
            return loaded
        rows = merged.rows(last).select(*columns)
        if runs := merged.runs_since(last, stored):
            newer = is_one_of(self.specs[table].run_col, runs)
            rows = rows.where(~newer).union(loaded.where(newer))
        return rows

    def compact(self, table: str) -> tuple[int, int]:
        """Merge the files of every period that was loaded since the last time,
        and return how many files readers open before and after. Afterwards a
        period has one file, and one more for every full 64 MB. A run that is
        loaded meanwhile counts as newer than the merge."""
        if not self.exists(table):
            return 0, 0
        merged = self._merged(table)
        last = merged.newest()
        sizes = file_sizes(self.spark, self.path(table))
        runs = {folder_values(f)[1] for f in sizes.keys() - last.files}
        loaded = {f: size for f, size in sizes.items() if folder_values(f)[1] in runs}
        kept = merged.sizes(last)
        before = len(loaded) + len(kept)
        if not loaded:
            return before, before
        files: dict[str, list[int]] = {folder_values(f)[0]: [] for f in loaded}
        for period, size in [(folder_values(f)[0], size) for f, size in loaded.items()] + [
                (folder_values(f)[1], size) for f, size in kept.items()]:
            if period in files:
                files[period].append(size)
        written = merged.write(self._current(table), files, list(self.specs[table].sort_cols))
        now = Merge(last.number + 1, {**last.merges, **written}, frozenset(sizes))
        merged.record(now)
        return before, len(merged.sizes(now))

    def read(self, table: str, run_id: str | None = None, since: dt.date | None = None) -> DataFrame:
        """A table's rows, of one run if given, and only from the month (or
        year) that holds ``since`` on. Both prune partitions."""
        spec = self.specs[table]
        if not self.exists(table):
            return self.spark.createDataFrame([], spec.schema)
        rows = self._current(table)
        if run_id is not None:
            rows = rows.where(F.col(spec.run_col) == run_id)
        if since is not None:
            rows = rows.where((F.col(PERIOD) >= since.isoformat()[:spec.period_chars]) & (F.col(PERIOD) != "undated"))
        return rows.select(*spec.schema.names)

    def latest_run(self) -> str | None:
        """The run that was loaded into the silver table last, for reports
        that count one run only."""
        newest = F.max_by("_pipeline_run_id", F.struct("_silver_processed_at", "_pipeline_run_id"))
        return self.read("silver_demo").agg(newest).first()[0]

    def catalog(self) -> dict[str, DataFrame]:
        """The tables that exist, by name."""
        return {t: self.read(t) for t in self.specs if self.exists(t)}
