"""Pipeline-monitoring reports over the run, upload and quality ledgers.

Time windows are inclusive on both ends; ``now`` is always an argument so a
report is reproducible. Latest-row reports use distributed top-k
(``orderBy().limit()``), never a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_seconds

def _run_order():
    return [F.col("started_at").desc(), F.col("run_id").desc()]


def _event_order():
    return [F.col("processed_at").desc(), F.col("pipeline_run_id").desc(), F.col("source_key").desc()]


def _ts(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.isoformat()).cast("timestamp")


def window_bounds(now: dt.datetime, days: int = 7) -> tuple[dt.datetime, dt.datetime]:
    """The default reporting window: the ``days`` before ``now``."""
    return now - dt.timedelta(days=days), now


def _between(col: str, since: dt.datetime, until: dt.datetime) -> Column:
    return (F.col(col) >= _ts(since)) & (F.col(col) <= _ts(until))


def total_runs(runs: DataFrame) -> DataFrame:
    """Number of logged runs (a row logged twice counts twice)."""
    return runs.agg(F.count(F.lit(1)).alias("total_runs"))


def last_run_status(runs: DataFrame) -> DataFrame:
    """Status of the most recently started run."""
    return runs.orderBy(*_run_order()).limit(1).select("status")


def _latest_quality(quality: DataFrame) -> DataFrame:
    return quality.orderBy(*_event_order()).limit(1)


def last_csv_raw_rows(quality: DataFrame) -> DataFrame:
    """``raw_rows`` of the most recently processed upload file."""
    return _latest_quality(quality).select("raw_rows")


def last_csv_quality_score(quality: DataFrame) -> DataFrame:
    """Percent of rows kept for the latest file; 0 when it had no rows."""
    score = F.when(F.col("raw_rows") == 0, F.lit(0.0)).otherwise(
        F.col("cleaned_rows").cast("double") * 100.0 / F.col("raw_rows").cast("double")
    )
    return _latest_quality(quality).select(score.alias("quality_score"))


def csv_files_processed(events: DataFrame) -> DataFrame:
    """Successful upload events (events, not distinct files)."""
    return events.agg(F.count_if(F.col("status") == "success").cast("bigint").alias("files_processed"))


def csv_failed_files(events: DataFrame) -> DataFrame:
    """Failed upload attempts (a file failing twice counts twice)."""
    return events.agg(F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_files"))


def csv_quality_over_time(quality: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Raw, cleaned and dropped rows of files processed in the window."""
    return (
        quality.where(_between("processed_at", since, until))
        .select(F.col("processed_at").alias("time"), "raw_rows", "cleaned_rows", "dropped_rows")
        .orderBy("time")
    )


def csv_status_mix(events: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Upload events per status in the window."""
    return events.where(_between("processed_at", since, until)).groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


def pipeline_throughput(runs: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Rows extracted and rows in silver per run started in the window."""
    return (
        runs.where(_between("started_at", since, until))
        .select(F.col("started_at").alias("time"), "rows_extracted", "rows_silver")
        .orderBy("time")
    )


def recent_upload_events(events: DataFrame, n: int = 30) -> DataFrame:
    """The latest ``n`` upload events."""
    cols = ["source_key", "status", "row_count", "duplicate_rows", "dropped_rows", "processed_at", "pipeline_run_id", "error_message"]
    return events.orderBy(*_event_order()).limit(n).select(*cols)


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("bigint")


def recent_pipeline_runs(runs: DataFrame, now: dt.datetime, n: int = 30) -> DataFrame:
    """The latest ``n`` runs with their duration; an open run ends at ``now``."""
    dur = duration_seconds(F.col("started_at"), F.coalesce(F.col("ended_at"), _ts(now)))
    return (
        runs.orderBy(*_run_order())
        .limit(n)
        .select(
            "run_id", "pipeline_name", "status", "started_at", "ended_at",
            dur.alias("duration_sec"), "rows_extracted", "rows_silver", "error_message",
        )
    )


def recent_failed_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """Error text and start of the latest ``n`` failed runs."""
    return runs.where(F.col("status") == "failed").orderBy(*_run_order()).limit(n).select("error_message", "started_at")


def failed_uploads(events: DataFrame) -> DataFrame:
    """Every failed upload event, newest first."""
    return events.where(F.col("status") == "failed").orderBy(*_event_order())


def csv_quality_summary(quality: DataFrame, n: int = 20) -> DataFrame:
    """The latest ``n`` file quality rows with percent kept, one decimal,
    half to even; null when the file had no rows."""
    pct = F.when(
        F.col("raw_rows") != 0,
        F.bround(F.col("cleaned_rows").cast("double") * 100.0 / F.col("raw_rows").cast("double"), 1),
    )
    return (
        quality.orderBy(*_event_order())
        .limit(n)
        .select("source_key", "raw_rows", "cleaned_rows", pct.alias("quality_pct"), "duplicate_rows", "processed_at")
    )


def pipeline_success_rate(runs: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Per pipeline over the last ``days``: successes, failures and the
    success share of all its runs (running ones included)."""
    recent = runs.where(F.col("started_at") >= _ts(now - dt.timedelta(days=days)))
    ok = F.count_if(F.col("status") == "success")
    return recent.groupBy("pipeline_name").agg(
        ok.cast("bigint").alias("success"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
        F.bround(ok.cast("double") * 100.0 / F.count(F.lit(1)).cast("double"), 1).alias("success_rate"),
    )


def time_since_last_success(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Seconds from the latest successful run's end to ``now``; null if
    there is none."""
    last = F.max(F.when(F.col("status") == "success", F.col("ended_at")))
    return runs.agg(duration_seconds(last, _ts(now)).alias("seconds_since_success"))


def run_status_mix(runs: DataFrame) -> DataFrame:
    """Runs per status."""
    return runs.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))


def upload_failure_reasons(events: DataFrame) -> DataFrame:
    """Failed upload events per ISO week of processing and error text (blank
    or missing text as '(no message)'): attempts and distinct files, to triage
    recurring bad uploads."""
    failed = events.where(F.col("status") == "failed")
    text = F.coalesce(F.when(F.trim(F.col("error_message")) != "", F.col("error_message")), F.lit("(no message)"))
    day = F.to_date(F.col("processed_at"))
    week = F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day))
    return failed.groupBy(week.alias("year_week"), text.alias("error_message")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("source_key").alias("files")
    )


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per pipeline: finished runs and their duration (whole seconds)
    median, 95th percentile and maximum, from mergeable quantile sketches."""
    done = runs.where(F.col("ended_at").isNotNull())
    dur = duration_seconds(F.col("started_at"), F.col("ended_at"))
    return done.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("finished_runs"),
        F.percentile_approx(dur, 0.5, 10000).cast("bigint").alias("median_sec"),
        F.percentile_approx(dur, 0.95, 10000).cast("bigint").alias("p95_sec"),
        F.max(dur).alias("max_sec"),
    )


def daily_run_volume(runs: DataFrame) -> DataFrame:
    """Per UTC start date and pipeline: runs, successes, failures and the
    rows extracted and written to silver."""
    return runs.groupBy(F.to_date(F.col("started_at")).alias("run_date"), "pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.sum("rows_extracted").alias("rows_extracted"),
        F.sum("rows_silver").alias("rows_silver"),
    )


def _latest_load(df: DataFrame, table: str, layer: str, at: str, run: str) -> DataFrame:
    # max over (time, run id) picks the newest load, ties by greatest run id,
    # in one partial aggregation.
    newest = F.max(F.when(F.col(at).isNotNull(), F.struct(F.col(at).alias("at"), F.col(run).alias("run"))))
    return df.agg(newest.alias("_n")).select(
        F.lit(table).alias("table_name"), F.lit(layer).alias("layer"),
        F.col("_n.run").alias("latest_run_id"), F.col("_n.at").alias("latest_at"),
    )


def serving_freshness(runs: DataFrame, quality: DataFrame, events: DataFrame, manifests: DataFrame,
                      now: dt.datetime) -> DataFrame:
    """How current each table is: for the three serving ledgers
    (``pipeline_runs`` by run start, ``csv_quality_metrics`` and
    ``csv_upload_events`` by processing time) and for every committed lake
    dataset (by manifest export time), the newest run id, its time and its
    age in whole seconds at ``now``. An empty ledger has a null run and
    age, so a table that stopped loading stands out against the lake."""
    ledgers = [
        _latest_load(runs, "pipeline_runs", "serving", "started_at", "run_id"),
        _latest_load(quality, "csv_quality_metrics", "serving", "processed_at", "pipeline_run_id"),
        _latest_load(events, "csv_upload_events", "serving", "processed_at", "pipeline_run_id"),
    ]
    committed = manifests.where(F.col("exported_at").isNotNull()).groupBy("layer", "dataset").agg(
        F.max(F.struct(F.col("exported_at").alias("at"), F.col("run_id").alias("run"))).alias("_n")
    )
    lake = committed.select(
        F.col("dataset").alias("table_name"), "layer", F.col("_n.run").alias("latest_run_id"), F.col("_n.at").alias("latest_at")
    )
    out = ledgers[0]
    for part in [*ledgers[1:], lake]:
        out = out.unionByName(part)
    return out.withColumn("age_seconds", duration_seconds(F.col("latest_at"), _ts(now)))


def upload_file_history(events: DataFrame) -> DataFrame:
    """Per upload key: distinct versions (etags) seen, attempts, successes,
    failures, rows loaded by successful attempts, first and last processing
    time, and the status and error text of the latest attempt (latest
    processing time, then greatest run id, etag, status and error, with
    missing values lowest). One partial aggregation, so a key with a very
    long history is combined map-side."""
    latest = F.max(F.struct("processed_at", "pipeline_run_id", "etag", "status", "error_message"))
    ok = F.col("status") == "success"
    agg = events.groupBy("source_key").agg(
        F.count_distinct("etag").alias("versions"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.sum(F.when(ok, F.col("row_count"))).alias("rows_loaded"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
        latest.alias("_last"),
    )
    return agg.select(
        "source_key",
        *[F.col(c).cast("bigint").alias(c) for c in ("versions", "attempts", "successes", "failures", "rows_loaded")],
        "first_processed_at",
        "last_processed_at",
        F.col("_last.status").alias("last_status"),
        F.col("_last.error_message").alias("last_error"),
    )
