"""Data checks and profiles. Each check is one aggregation pass that yields
``(rule, violations)`` rows; a pipeline fails on any non-zero count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exact_sum, iso_year_week
from .gold import GOLD_DATASETS, GOLD_KEYS

SILVER_LINEAGE = ("_pipeline_run_id", "_source_table", "_silver_processed_at")


def _is_numeric(dtype: str) -> bool:
    return dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal")


def _stack(agg_row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn one wide row into (label, value) rows, in ``names`` order."""
    return agg_row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("bigint").alias(value)) for n in names]))
    )


def layer_checks(silver: DataFrame, lineage: tuple[str, ...] = SILVER_LINEAGE) -> DataFrame:
    """Rules on a silver snapshot: not empty, lineage columns present, no
    null run id, no negative value or quantity."""
    cols = silver.columns
    types = dict(silver.dtypes)
    missing = sum(1 for c in lineage if c not in cols)

    def count_if(col: str, cond, numeric: bool = False) -> Column:
        if col not in cols or (numeric and not _is_numeric(types[col])):
            return F.lit(0)
        return F.count_if(cond(F.col(col)))

    agg = silver.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("not_empty"),
        F.lit(missing).alias("lineage_columns"),
        count_if("_pipeline_run_id", lambda c: c.isNull()).alias("null_run_id"),
        count_if("value", lambda c: c < 0, numeric=True).alias("negative_value"),
        count_if("quantity", lambda c: c < 0, numeric=True).alias("negative_quantity"),
    )
    return _stack(agg, ["not_empty", "lineage_columns", "null_run_id", "negative_value", "negative_quantity"], "rule", "violations")


def layer_check_metrics(df: DataFrame, lineage: tuple[str, ...] = SILVER_LINEAGE) -> tuple[int, dict[str, Column]]:
    """The rules of :func:`layer_checks` as aggregate expressions that can be
    observed while the snapshot is written (no separate pass). Returns the
    count of missing lineage columns (known from the schema) and the
    row-level rules."""
    cols, types = df.columns, dict(df.dtypes)
    missing = sum(1 for c in lineage if c not in cols)
    rules: dict[str, Column] = {}
    if "_pipeline_run_id" in cols:
        rules["null_run_id"] = F.count_if(F.col("_pipeline_run_id").isNull())
    for name, col in (("negative_value", "value"), ("negative_quantity", "quantity")):
        if col in cols and _is_numeric(types[col]):
            rules[name] = F.count_if(F.col(col) < 0)
    return missing, rules


def gold_check_metrics(name: str, df: DataFrame) -> dict[str, Column]:
    """Row-level rules of :func:`gold_checks` for one rollup, as aggregate
    expressions to observe while it is written."""
    cols = df.columns
    if name == "gold_weekly" and {"week_start", "year_week"} <= set(cols):
        ws, yw = F.col("week_start"), F.col("year_week")
        return {"week_start_monday": F.count_if((F.dayofweek(ws) != 2) | ~F.equal_null(iso_year_week(ws), yw) | ws.isNull())}
    if name == "gold_monthly" and {"month_start", "year_month"} <= set(cols):
        ms, ym = F.col("month_start"), F.col("year_month")
        return {"month_start_first": F.count_if((F.dayofmonth(ms) != 1) | ~F.equal_null(F.date_format(ms, "yyyy-MM"), ym) | ms.isNull())}
    if name == "gold_yearly" and "year" in cols:
        return {"year_not_null": F.count_if(F.col("year").isNull())}
    return {}


def gold_checks(bundle: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """Rules on the six rollups of one run: all present with their key
    columns; weekly ``week_start`` is the Monday of ``year_week``; monthly
    ``month_start`` is day 1 of ``year_month``; yearly ``year`` not null."""
    missing_frames = sum(1 for n in GOLD_DATASETS if n not in bundle)
    missing_keys = 0
    for n in GOLD_DATASETS:
        if n in bundle:
            missing_keys += sum(1 for k in GOLD_KEYS[n] if k not in bundle[n].columns)
        else:
            missing_keys += len(GOLD_KEYS[n])

    parts = [spark.createDataFrame([("frames_present", missing_frames), ("key_columns", missing_keys)], "rule string, violations bigint")]

    def rule(name: str, frame: str, needed: tuple[str, ...], bad) -> None:
        df = bundle.get(frame)
        if df is None or any(c not in df.columns for c in needed):
            parts.append(spark.createDataFrame([(name, 0)], "rule string, violations bigint"))
            return
        parts.append(df.agg(F.lit(name).alias("rule"), F.count_if(bad()).cast("bigint").alias("violations")))

    ws, yw = F.col("week_start"), F.col("year_week")
    rule("week_start_monday", "gold_weekly", ("week_start", "year_week"),
         lambda: (F.dayofweek(ws) != 2) | ~F.equal_null(iso_year_week(ws), yw) | ws.isNull())
    ms, ym = F.col("month_start"), F.col("year_month")
    rule("month_start_first", "gold_monthly", ("month_start", "year_month"),
         lambda: (F.dayofmonth(ms) != 1) | ~F.equal_null(F.date_format(ms, "yyyy-MM"), ym) | ms.isNull())
    rule("year_not_null", "gold_yearly", ("year",), lambda: F.col("year").isNull())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PROFILE_FIELDS = ("id", "name", "category", "value", "quantity", "order_date", "region", "status", "customer_email", "created_at")
_SIGNED = ("value", "quantity", "id")


def null_profile(silver: DataFrame, fields: tuple[str, ...] = PROFILE_FIELDS) -> DataFrame:
    """Per field: null count, negative count (numeric fields) and the row
    count, from one aggregation pass."""
    cols = silver.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append((F.count_if(F.col(f).isNull()) if f in cols else F.count(F.lit(1))).alias(f"n_{f}"))
        neg = F.count_if(F.col(f) < 0) if (f in _SIGNED and f in cols) else F.lit(0)
        aggs.append(neg.alias(f"g_{f}"))
    wide = silver.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"n_{f}").cast("bigint").alias("null_count"),
            F.col(f"g_{f}").cast("bigint").alias("negative_count"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for f in fields
    ]
    return wide.select(F.inline(F.array(*rows)))


def region_value_stats(silver: DataFrame) -> DataFrame:
    """Per region: orders with an id, and sum, mean, min and max of value
    over non-null values only."""
    return (
        silver.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count("id").alias("id_count"),
            exact_sum(F.col("value")).alias("value_sum"),
            (exact_sum(F.col("value")) / F.count("value")).alias("value_mean"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
        )
    )


def lineage_audit(snapshots: DataFrame, run_col: str = "run_id", source_col: str = "source_table",
                  time_col: str = "extracted_at", date_col: str = "snapshot_dt") -> DataFrame:
    """Per run and source: rows, first and last extraction time, run date."""
    return snapshots.groupBy(F.col(run_col).alias("run_id"), F.col(source_col).alias("source_table")).agg(
        F.max(date_col).alias("snapshot_dt"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_extracted_at"),
        F.max(time_col).alias("last_extracted_at"),
    )


def table_row_counts(spark: SparkSession, catalog: dict[str, DataFrame], expected: tuple[str, ...]) -> DataFrame:
    """Per expected table: whether the catalogue has it and its row count
    (null when missing)."""
    parts = []
    absent = []
    for name in expected:
        df = catalog.get(name)
        if df is None:
            absent.append((name, False, None))
        else:
            parts.append(df.agg(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), F.count(F.lit(1)).alias("row_count")))
    schema = "table_name string, exists boolean, row_count bigint"
    out = spark.createDataFrame(absent, schema)
    for p in parts:
        out = out.unionByName(p)
    return out


LAYERS = ("bronze", "silver", "gold")
RUN_STATUSES = ("running", "success", "failed")


def metadata_checks(listing: DataFrame, manifests: DataFrame, runs: DataFrame) -> DataFrame:
    """Violations of the rules for lake metadata: allowed layers and run
    statuses (exact text, null offends) and one listing row per object."""

    def outside(column: str, allowed: tuple[str, ...]) -> Column:
        return F.count_if(~F.coalesce(F.col(column).isin(*allowed), F.lit(False)))

    copies = listing.groupBy("bucket_name", "object_key").agg((F.count(F.lit(1)) - 1).alias("extra"))
    found = {
        "object_layer": listing.agg(outside("bucket_name", LAYERS)),
        "object_unique": copies.agg(F.coalesce(F.sum("extra"), F.lit(0))),
        "manifest_layer": manifests.agg(outside("layer", LAYERS)),
        "run_status": runs.agg(outside("status", RUN_STATUSES)),
    }
    return reduce(DataFrame.union, (df.toDF("violations").select(F.lit(rule).alias("rule"), "violations")
                                    for rule, df in found.items()))
