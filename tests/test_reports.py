"""Monitoring and business reports on small ledgers and rollups made up for
the tests, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import monitoring, reports

NOW = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
WEEK = monitoring.window_bounds(NOW)


def at(day: int, hour: int = 12, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def runs(spark):
    made = [
        ("r1", "sales", "success", at(1), at(1, 13), 10, 9, None),
        ("r2", "sales", "failed", at(3), at(3, 12, 30), 0, 0, "no source"),  # exactly seven days before now
        ("r3", "sales", "success", at(9), at(9, 12, 5), 20, 18, None),
        ("r4", "sales", "running", at(10, 11), None, 0, 0, None),
        ("r5", "uploads", "failed", at(10, 11), at(10, 11, 1), 5, 0, "bad file"),  # starts with r4
    ]
    return spark.createDataFrame(made, "run_id string, pipeline_name string, status string, started_at timestamp, "
                                       "ended_at timestamp, rows_extracted bigint, rows_silver bigint, error_message string")


@pytest.fixture(scope="module")
def events(spark):
    made = [
        ("a.csv", "success", 5, 1, 0, at(2), "u1", None),
        ("b.csv", "failed", 0, 0, 0, at(9), "u2", "empty"),
        ("c.csv", "success", 7, 0, 2, at(9), "u2", None),
        ("b.csv", "failed", 0, 0, 0, at(10), "u3", "empty"),
    ]
    return spark.createDataFrame(made, "source_key string, status string, row_count bigint, duplicate_rows bigint, "
                                       "dropped_rows bigint, processed_at timestamp, pipeline_run_id string, error_message string")


@pytest.fixture(scope="module")
def quality(spark):
    made = [("a.csv", "u1", 6, 5, 0, 1, at(2)), ("c.csv", "u2", 16, 7, 9, 0, at(9)), ("d.csv", "u3", 0, 0, 0, 0, at(10))]
    return spark.createDataFrame(made, "source_key string, pipeline_run_id string, raw_rows bigint, cleaned_rows bigint, "
                                       "dropped_rows bigint, duplicate_rows bigint, processed_at timestamp")


def test_run_reports(runs):
    assert rows(monitoring.total_runs(runs)) == [(5,)]
    assert rows(monitoring.last_run_status(runs)) == [("failed",)]  # of two that start together, the greater id
    assert set(rows(monitoring.run_status_mix(runs))) == {("success", 2), ("failed", 2), ("running", 1)}
    assert [r[1:] for r in rows(monitoring.pipeline_throughput(runs, *WEEK).where("rows_extracted > 5"))] == [(20, 18)]
    assert monitoring.pipeline_throughput(runs, *WEEK).count() == 4
    assert set(rows(monitoring.pipeline_success_rate(runs, NOW))) == {("sales", 1, 1, 33.3), ("uploads", 0, 1, 0.0)}
    assert rows(monitoring.time_since_last_success(runs, NOW)) == [(24 * 3600 - 5,)]
    assert rows(monitoring.time_since_last_success(runs.where("status = 'failed'"), NOW)) == [(None,)]
    assert [r[0] for r in rows(monitoring.recent_failed_runs(runs, 1))] == ["bad file"]
    recent = monitoring.recent_pipeline_runs(runs, NOW, 3).select("run_id", "duration_sec")
    assert rows(recent) == [("r5", 1), ("r4", 3600), ("r3", 5)]


def test_upload_reports(events, quality):
    assert rows(monitoring.csv_files_processed(events)) == [(2,)]
    assert rows(monitoring.csv_failed_files(events)) == [(2,)]  # one file that failed twice
    assert set(rows(monitoring.csv_status_mix(events, *WEEK))) == {("success", 1), ("failed", 2)}
    assert [r[0] for r in rows(monitoring.recent_upload_events(events, 3))] == ["b.csv", "c.csv", "b.csv"]
    assert [r.pipeline_run_id for r in monitoring.failed_uploads(events).collect()] == ["u3", "u2"]
    assert rows(monitoring.last_csv_raw_rows(quality)) == [(0,)]
    assert rows(monitoring.last_csv_quality_score(quality)) == [(0.0,)]
    assert rows(monitoring.last_csv_quality_score(quality.where("raw_rows = 16"))) == [(43.75,)]
    assert [r[1:] for r in rows(monitoring.csv_quality_over_time(quality, *WEEK))] == [(16, 7, 9), (0, 0, 0)]
    # 43.75 is a tie and goes to the even digit.
    summary = monitoring.csv_quality_summary(quality).select("source_key", "quality_pct", "duplicate_rows")
    assert rows(summary) == [("d.csv", None, 0), ("c.csv", 43.8, 0), ("a.csv", 83.3, 1)]


def test_empty_ledgers(runs, events, quality):
    assert rows(monitoring.total_runs(runs.limit(0))) == [(0,)]
    assert rows(monitoring.csv_files_processed(events.limit(0))) == [(0,)]
    assert rows(monitoring.last_csv_quality_score(quality.limit(0))) == []
    assert rows(monitoring.pipeline_success_rate(runs.limit(0), NOW)) == []


def test_business_reports(spark):
    day = dt.date
    daily = spark.createDataFrame(
        [(day(2024, 3, 1), 1, 0.1, 0.1, 3, 1, 1), (day(2024, 3, 2), 3, 0.6, 0.2, None, 2, 1), (None, 1, None, None, 1, 0, 0)],
        "order_date date, order_count bigint, total_revenue double, avg_order_value double, total_quantity bigint, "
        "unique_customers bigint, unique_regions bigint")
    assert rows(reports.kpi_total_revenue(daily)) == [(0.7,)]
    assert rows(reports.kpi_total_orders(daily)) == [(5,)]
    assert rows(reports.kpi_avg_order_value(daily))[0][0] == pytest.approx(0.15)  # days weigh the same, not orders
    assert [r[0] for r in rows(reports.daily_revenue_trend(daily, 1))] == [day(2024, 3, 2)]
    assert [r[0] for r in rows(reports.daily_sales_table(daily, 2))] == [day(2024, 3, 2), day(2024, 3, 1)]
    assert rows(reports.recent_daily_revenue(daily, day(2024, 3, 9))) == [(day(2024, 3, 2), 0.6, 3)]
    parts = spark.createDataFrame(
        [(day(2024, 3, 1), "b", 2, 5.0), (day(2024, 3, 2), "b", 1, 1.0), (day(2024, 3, 2), "a", 3, 5.0), (day(2024, 3, 2), None, 9, 0.5)],
        "report_date date, region string, order_count bigint, total_revenue double")
    assert rows(reports.orders_by_region(parts, 3)) == [(None, 9), ("a", 3), ("b", 3)]
    assert [r[1:] for r in rows(reports.revenue_by_region(parts, 2))] == [("a", 5.0), ("b", 5.0)]
    kinds = parts.withColumnRenamed("region", "category")
    assert [r[1:] for r in rows(reports.revenue_by_category(kinds, 3))] == [("a", 5.0), ("b", 5.0), ("b", 1.0)]
    assert rows(reports.top_categories(kinds)) == [("b", 6.0), ("a", 5.0), (None, 0.5)]
    orders = spark.createDataFrame([("paid",), ("paid",), (None,)], "status string")
    assert set(rows(reports.order_status_mix(orders))) == {("paid", 2), (None, 1)}
