"""Sales over several snapshots: how orders changed, which arrived late, and
which customers came back.

Snapshots are never joined with each other. Rows carry the number of their run
(``seq``, from :func:`strata.operators.snapshots.run_sequence`), and
aggregations with map-side combining compare neighbouring runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact_sum, year_month
from .snapshots import small_side


def order_versions(silver: DataFrame, runs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per state (distinct ``columns``) and unbroken stretch of runs
    that hold it: first_run_id, last_run_id, valid_from (export time of the
    first run) and valid_to (of the run after the stretch; null while the state
    is current). ``silver`` holds the rows of all runs with their ``seq``."""
    states = silver.groupBy(*columns).agg(F.sort_array(F.collect_set("seq")).alias("held"))
    starts = F.filter("held", lambda n, i: F.coalesce(F.get("held", i - 1) != n - 1, F.lit(True)))
    ends = F.filter("held", lambda n, i: F.coalesce(F.get("held", i + 1) != n + 1, F.lit(True)))
    stretches = states.select(*columns, F.inline(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("_first", "_last"))
    runs = small_side(runs)
    first = runs.select(F.col("seq").alias("_first"), F.col("run_id").alias("first_run_id"), F.col("exported_at").alias("valid_from"))
    last = runs.select(F.col("seq").alias("_last"), F.col("run_id").alias("last_run_id"), F.col("next_exported_at").alias("valid_to"))
    return stretches.join(first, "_first").join(last, "_last").select(
        *columns, "first_run_id", "last_run_id", "valid_from", "valid_to")


def late_rows(silver: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, rows dated before the previous run's date: late_rows and
    late_revenue for ids that the previous run lacked, no_id_rows for rows
    without an id. All three are null for the first run.

    Each row counts for its own run, and its id also as known to the next.
    """
    runs = small_side(runs)
    dated = silver.join(runs.select("seq", "previous_dt"), "seq").withColumn(
        "late", F.coalesce(F.col("order_date") < F.col("previous_dt"), F.lit(False)))
    roles = F.array(F.struct(F.col("seq").alias("pair"), F.lit(False).alias("known")),
                    F.struct((F.col("seq") + 1).alias("pair"), F.lit(True).alias("known")))
    cast = dated.select("id", "value", "late", F.inline(roles)).withColumn("late", F.col("late") & ~F.col("known"))
    per_id = cast.groupBy("pair", "id").agg(
        F.max("known").alias("known"), F.count_if("late").alias("late"),
        exact_sum(F.when(F.col("late"), F.coalesce("value", F.lit(0.0)))).alias("revenue"))
    new = F.col("id").isNotNull() & ~F.col("known")
    per_run = per_id.groupBy("pair").agg(
        F.sum(F.when(new, F.col("late"))).alias("late_rows"), exact_sum(F.when(new, F.col("revenue"))).alias("late_revenue"),
        F.sum(F.when(F.col("id").isNull(), F.col("late"))).alias("no_id_rows"))

    def measure(name: str, zero: Column) -> Column:
        return F.when(F.col("previous_run_id").isNotNull(), F.coalesce(name, zero)).alias(name)

    none = F.lit(0).cast("bigint")
    return runs.join(per_run, F.col("seq") == F.col("pair"), "left").select(
        "run_id", F.col("snapshot_dt").alias("dt"), "previous_run_id",
        measure("late_rows", none), measure("late_revenue", F.lit(0.0)), measure("no_id_rows", none))


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Customers by the month of their first order (cohort_month) and the
    months in which they ordered: customers, cohort_size, retention_rate and
    revenue. Rows without an e-mail or order date are left out."""
    known = silver.where(F.col("customer_email").isNotNull() & F.col("order_date").isNotNull())
    active = known.groupBy("customer_email", F.trunc("order_date", "month").alias("active")).agg(
        exact_sum(F.coalesce("value", F.lit(0.0))).alias("spent"))
    first = F.min("active").over(Window.partitionBy("customer_email")).alias("cohort")
    cohorts = active.select("active", "spent", first).groupBy("cohort", "active").agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("spent").alias("revenue"))
    size = F.max(F.when(F.col("active") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        year_month(F.col("cohort")).alias("cohort_month"), year_month(F.col("active")).alias("activity_month"),
        F.months_between("active", "cohort").cast("int").alias("months_since"), "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention_rate"), "revenue")
