"""Outages of scheduled pipelines: due runs as rows, grouped into incidents."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Schedule(NamedTuple):
    pipeline_name: str
    every_minutes: int
    logs_idle_runs: bool  # whether runs without work leave a row


def find_outages(runs: DataFrame, schedules: Iterable[Schedule], now: dt.datetime) -> DataFrame:
    """One row per longest stretch of due times without a success.

    A slot lasts from one due time (counted from midnight UTC) to the next, and
    is up if a run that started in it succeeded. Where idle runs aren't logged, a
    slot without any run is like the one before it. Slots count from the
    pipeline's first run to the last that has ended by ``now``. ``outage_end`` is
    null while the outage lasts; ``missed_runs`` is null where idle runs aren't
    logged. Repeated log rows change nothing."""
    spark = runs.sparkSession
    plan = F.broadcast(spark.createDataFrame([(s.pipeline_name, 60 * s.every_minutes, s.logs_idle_runs) for s in schedules],
                                             "pipeline_name string, seconds int, logs_idle boolean"))
    slot = F.floor(F.unix_micros("started_at") / 1_000_000 / F.col("seconds"))
    started = runs.join(plan, "pipeline_name").select("pipeline_name", "seconds", "logs_idle", "run_id", "status", slot.alias("slot"))
    last = F.floor(F.lit(int(now.timestamp())) / F.col("seconds")) - 1
    due = started.groupBy("pipeline_name", "seconds", "logs_idle").agg(F.min("slot").alias("first")).where(F.col("first") <= last).select(
        "pipeline_name", "seconds", "logs_idle", last.alias("last"), F.explode(F.sequence("first", last)).alias("slot"))
    seen = started.groupBy("pipeline_name", "slot").agg(F.max(F.col("status") == "success").alias("success"))
    # Windows run over the due times of one pipeline, whatever the number of runs.
    in_time = Window.partitionBy("pipeline_name").orderBy("slot")
    known = due.join(seen, ["pipeline_name", "slot"], "left")
    up = F.when(F.col("logs_idle"), F.coalesce("success", F.lit(False))).otherwise(F.last("success", ignorenulls=True).over(in_time))
    down = known.withColumn("up", up).withColumn("incident", F.sum(F.col("up").cast("int")).over(in_time)).where("NOT up")
    ends = started.groupBy("pipeline_name", "slot", "run_id").agg(
        F.max(F.col("status") == "failed").alias("failed"), F.max(F.col("status") == "running").alias("running"))
    at = lambda slots: F.timestamp_seconds(slots * F.col("seconds"))
    return down.join(ends, ["pipeline_name", "slot"], "left").groupBy("pipeline_name", "seconds", "logs_idle", "last", "incident").agg(
        F.min("slot").alias("begin"), F.max("slot").alias("end"), F.count_if(F.col("success").isNull()).alias("missed"),
        F.count_distinct(F.when(F.col("failed"), F.col("run_id"))).alias("failed_runs"),
        F.count_distinct(F.when(F.col("running"), F.col("run_id"))).alias("stalled_runs")).select(
        "pipeline_name", at(F.col("begin")).alias("outage_start"), F.when(F.col("end") < F.col("last"), at(F.col("end") + 1)).alias("outage_end"),
        F.when(F.col("logs_idle"), F.col("missed")).alias("missed_runs"), "failed_runs", "stalled_runs")
