"""Serving tables over several runs, and repair of incomplete runs. All rows
are made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from strata.context import RunContext
from strata.operators import history
from strata.operators.silver import to_silver
from strata.plans import medallion, reports
from strata.sources.lake import Lake
from strata.sources.serving import ServingStore

from .test_pipelines import CTX, SALES, SALES_SCHEMA, SOURCE, run

LATER = RunContext.of("run-b", "2024-04-02T12:00:00+00:00", "2024-04-02")


def test_latest_run_reports_ignore_other_runs(spark, scratch):
    _, _, serving = run(spark, scratch)
    first = reports.kpi_total_revenue(serving.read("gold_demo_daily", serving.latest_run())).first()[0]
    run(spark, scratch, ctx=LATER)
    assert serving.latest_run() == "run-b"
    assert reports.kpi_total_revenue(serving.read("gold_demo_daily", serving.latest_run())).first()[0] == first == 10.0
    assert serving.read("gold_demo_daily").count() == 4
    recent = serving.read("gold_demo_daily", since=dt.date(2024, 1, 31))
    assert {r.order_date for r in recent.collect()} == {dt.date(2024, 1, 1)}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        recent.explain("formatted")
    filters = next(line for line in plan.getvalue().splitlines() if "PartitionFilters" in line)
    assert "period" in filters


def test_replay_clears_periods_that_a_run_no_longer_has(spark, scratch):
    serving = ServingStore(spark, f"{scratch}/serving")
    rows = [(dt.date(2024, 1, 1), "r1"), (dt.date(2024, 2, 1), "r1"), (None, "r1"), (dt.date(2024, 1, 1), "r2")]
    days = spark.createDataFrame(rows, "order_date date, _pipeline_run_id string")
    serving.append("gold_demo_daily", days)
    for run_id in (None, "r1"):  # looked up, then named
        serving.append("gold_demo_daily", days.where("order_date = '2024-02-01'"), run_id)
        kept = {(r.order_date, r._pipeline_run_id) for r in serving.read("gold_demo_daily").collect()}
        assert kept == {(dt.date(2024, 2, 1), "r1"), (dt.date(2024, 1, 1), "r2")}


def test_repair_builds_only_what_is_missing(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    bronze = spark.createDataFrame([(*r, CTX.run_date, "run-a") for r in SALES], SALES_SCHEMA + ", snapshot_dt date, run_id string")
    full = [("silver", "demo")] + [("gold", f"gold_{n}") for n in ("weekly", "monthly", "yearly", "by_region", "by_category")]
    rows = [("bronze", "demo", CTX.run_date, "run-a"), ("bronze", "demo", LATER.run_date, "run-b"),
            ("gold", "gold_daily", LATER.run_date, "orphan"), *((*d, CTX.run_date, "run-a") for d in full)]
    manifests = spark.createDataFrame([(*r, CTX.now) for r in rows + rows[:1]],
                                      "layer string, dataset string, dt date, run_id string, exported_at timestamp")
    built = medallion.repair_gaps(bronze, manifests, lake, CTX, "demo", SOURCE).collect()
    assert [tuple(r) for r in built if r.run_id == "run-a"] == [("gold", "gold_daily", CTX.run_date, "run-a", 2)]
    empty = [r for r in built if r.run_id == "run-b"]  # its snapshot has no rows
    assert len(empty) == 7 and all(r.row_count == 0 and r.dt == LATER.run_date for r in empty)
    assert lake.read_run("gold", "gold_daily", "run-a").count() == 2
    assert medallion.repair_gaps(bronze, manifests, lake, CTX, "demo", SOURCE).count() == 0


def test_history_of_a_state_that_returns(spark):
    runs = spark.createDataFrame(
        [(i, dt.date(2024, 1, i), f"r{i}", dt.datetime(2024, 1, i), f"r{i - 1}" if i > 1 else None,
          dt.date(2024, 1, i - 1) if i > 1 else None, dt.datetime(2024, 1, i + 1) if i < 4 else None) for i in range(1, 5)],
        "seq int, snapshot_dt date, run_id string, exported_at timestamp, previous_run_id string, previous_dt date, next_exported_at timestamp")
    # id 1 is "a", then "b", then "a" again; a row without an id stays throughout.
    raw = [(1, 1, "a"), (2, 1, "b"), (3, 1, "a"), (4, 1, "a"), *((n, None, "z") for n in range(1, 5)), (4, 9, "late")]
    rows = spark.createDataFrame([(*r, "5", "2024-01-01") for r in raw], "seq int, id bigint, name string, value string, order_date string")
    silver = to_silver(rows, CTX, keep=("seq",))
    got = {tuple(r)[:4] + (r.valid_to and r.valid_to.day,) for r in history.order_versions(silver, runs, ("id", "name")).collect()}
    assert got == {(1, "a", "r1", "r1", 2), (1, "b", "r2", "r2", 3), (1, "a", "r3", "r4", None), (None, "z", "r1", "r4", None),
                   (9, "late", "r4", "r4", None)}
    late = {r.run_id: tuple(r)[3:] for r in history.late_rows(silver, runs).collect()}
    assert late == {"r1": (None, None, None), "r2": (0, 0.0, 0), "r3": (0, 0.0, 1), "r4": (1, 5.0, 1)}
