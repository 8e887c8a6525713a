"""Jobs that follow a lake over time, against plain Python over the same rows
or over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from strata.context import RunContext
from strata.operators import gold, outages, uploads
from strata.operators.catalog import orphan_objects
from strata.operators.drift import value_drift
from strata.operators.lookup import enrich_as_of
from strata.operators.silver import to_silver
from strata.plans import jobs, refresh
from strata.sources.lake import Lake

NOW = "2024-03-31T12:00:00+00:00"
COLUMNS = ("id", "name", "value", "quantity", "order_date", "region", "category", "customer_email", "created_at")
SOURCE = ", ".join(f"{c} string" for c in COLUMNS)


def random_sales(draw: random.Random, n: int) -> list[tuple]:
    day = lambda: (dt.date(2023, 12, 20) + dt.timedelta(days=draw.randrange(30))).isoformat()
    some = lambda *values: draw.choice((*values, None))
    return [(str(i), some("a", "b"), some("1.25", "-3", "x"), some("2", "3.0"), some(day(), "no date"), some("north", "south"),
             some("toys", "books"), some("a@x.org", "b@x.org"), some(f"{day()}T10:00:00+00:00")) for i in range(n)]


def changed(draw: random.Random, rows: list[tuple]) -> list[tuple]:
    kept = [r for r in rows if draw.random() > 0.05]
    edited = [(*r[:2], "9", *r[3:]) if draw.random() < 0.05 else r for r in kept]
    return edited + draw.sample(edited, 2) + [(f"n{draw.random()}", *r[1:]) for r in random_sales(draw, 3)]


def test_refreshed_rollups_equal_full_builds(spark, scratch):
    draw, lake = random.Random(4), Lake(spark, scratch)
    rows, previous, before = random_sales(draw, 60), None, {}
    for number in range(3):
        run = RunContext.of(f"run-{number}", NOW, f"2024-03-{20 + number}")
        bronze = spark.createDataFrame(rows, SOURCE)
        for _ in range(2):  # the second time changes nothing
            refresh.refresh_gold(bronze, previous, lake, run, COLUMNS)
        cleaned = to_silver(bronze, run)
        log = {(r.rollup, r.rollup_key): r for r in lake.read_run("gold", refresh.CHANGES, run.run_id).collect()}
        silver = defaultdict(Counter)
        measured = gold.with_measures(cleaned, run)
        for name, built in gold.build_gold(cleaned, run).items():
            columns = [c for c in built.columns if c not in ("_pipeline_run_id", "_gold_processed_at", "report_date")]
            stored = lake.read_run("gold", name, run.run_id)
            assert sorted(map(str, stored.select(columns).collect())) == sorted(map(str, built.select(columns).collect()))
            key = gold.GOLD_KEYS[name][0]
            for r in measured.withColumn("_key", gold.row_keys(name)[key].cast("string")).select("_key", *COLUMNS).collect():
                if r["_key"] is not None:
                    silver[name, r["_key"]][tuple(r)] += 1
            untouched = {str(r[key]) for r in stored.where("_pipeline_run_id != '%s'" % run.run_id).select(key).collect()}
            assert not untouched & {k for n, k in log if n == name}
        differing = {k for k in silver.keys() | before.keys() if silver.get(k) != before.get(k)}
        assert log.keys() == differing
        assert all((r.order_count > 0) == (k in silver) for k, r in log.items())
        previous, before, rows = run.run_id, dict(silver), changed(draw, rows)


def test_extracts_store_each_row_once(spark, scratch):
    lake, hour = Lake(spark, scratch), lambda h: (dt.datetime(2024, 1, 10) + dt.timedelta(hours=h)).isoformat()
    row = lambda i, h, value="1": (i, None, value, None, None, None, None, None, hour(h) if h is not None else None)
    states = [[row("a", 0), row("a", 0), row("b", 60), row("c", None)],
              [row("a", 0, "edited"), row("b", 60, "edited"), row("late", 20), row("d", 80), row("c", None), row("older", 5)],
              [row("d", 80)]]
    got = []
    for number, rows in enumerate(states):
        run = RunContext.of(f"run-{number}", NOW, f"2024-01-{20 + number}")
        for _ in range(2):  # a repeated extract replaces itself
            found = refresh.extract_new_rows(spark.createDataFrame(rows, SOURCE), lake, run, COLUMNS)
        got.append(tuple(found.values())[1:])
    # read, stored, late, missed: the edited old row and the one created too long ago are missed
    assert got == [(3, 3, 0, 0), (4, 3, 1, 2), (1, 0, 0, 0)]
    assert lake.read_all_committed("bronze", "demo").count() == 6


def test_names_as_of_a_date(spark):
    draw, day = random.Random(1), lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    entries = sorted({(draw.choice("abA"), day(draw.randrange(30))): draw.choice(["x", "y", None]) for _ in range(25)}.items())
    orders = [(i, draw.choice(["a", "b", "A", "?", None]), draw.choice([day(draw.randrange(40)), None])) for i in range(200)]
    history = spark.createDataFrame([(k, d, name) for (k, d), name in reversed(entries)], "code string, valid_from date, name string")
    history = history.union(history.where("name = 'y'").selectExpr("code", "valid_from", "'x'"))  # a tie: the greater name counts
    df = spark.createDataFrame(orders, "id int, code string, day date")
    for limit in (0, 1000):
        got = {r.id: r.name for r in enrich_as_of(df, history, "code", "day", "name", limit).collect()}
        for i, code, on in orders:
            dates = [d for (k, d), _ in entries if k == code]
            at = bisect_right(dates, on) if on else 0
            assert got.pop(i) == (dict(entries)[code, dates[at - 1]] if at else None)
        assert not got


def test_batches_cut_at_equal_bytes(spark):
    for sizes, batches in (([5, 5, 100, 0, 1, 40, 9], 4), ([0, 0], 3), ([7], 8), ([1] * 20, 6)):
        rows = spark.createDataFrame([(i + 1, n) for i, n in enumerate(sizes)], "priority bigint, source_size bigint")
        got = [r.batch for r in uploads.batch_uploads(rows, batches).orderBy("priority").collect()]
        total = sum(sizes)
        assert got == [1 + min(batches - 1, batches * sum(sizes[:i]) // total if total else 0) for i in range(len(sizes))]


def test_outages_match_a_walk_over_slots(spark):
    draw, start = random.Random(2), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    now = start + dt.timedelta(hours=41)
    runs = [(p, f"{p}{i}", draw.choice(["success", "success", "failed", "running"]), start + dt.timedelta(minutes=draw.randrange(100, 2500)))
            for p in ("logged", "quiet", "other") for i in range(25)]
    runs += runs[:5]  # repeated log rows
    plan = [outages.Schedule("logged", 60, True), outages.Schedule("quiet", 45, False), outages.Schedule("unused", 5, True)]
    want = []
    for name, minutes, logged in plan[:2]:
        slot = lambda t: int((t - start).total_seconds()) // (60 * minutes)
        mine = [r for r in runs if r[0] == name]
        up, open_ = True, None
        for s in range(min(slot(r[3]) for r in mine), slot(now)):
            here = {r[1:3] for r in mine if slot(r[3]) == s}
            up = any(x[1] == "success" for x in here) if here or logged else up
            at = start + dt.timedelta(minutes=minutes * s)
            if up:
                if open_:
                    want.append((name, open_[0], at, *open_[1:]))
                open_ = None
                continue
            open_ = open_ or [at, 0 if logged else None, 0, 0]
            if logged:
                open_[1] += not here
            open_[2] += sum(x[1] == "failed" for x in here)
            open_[3] += sum(x[1] == "running" for x in here)
        if open_:
            want.append((name, open_[0], None, *open_[1:]))
    df = spark.createDataFrame(runs, "pipeline_name string, run_id string, status string, started_at timestamp")
    found = outages.find_outages(df, plan, now).selectExpr(
        "pipeline_name", "unix_seconds(outage_start)", "unix_seconds(outage_end)", "missed_runs", "failed_runs", "stalled_runs")
    seconds = lambda t: t and int(t.timestamp())
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((n, seconds(a), seconds(b), *c) for n, a, b, *c in want), key=str)


def test_drift_matches_a_direct_computation(spark):
    draw = random.Random(3)
    values = [0.0, 0.5, 3.0, 3.1, 1e6, 1e308, float("inf"), None]
    rows = [(seq, draw.choice(values[seq:]), draw.choice([1, 2, None]), draw.choice(["a", "b", None]), "r", None)
            for seq in (1, 2, 3) for _ in range(60)]
    silver = spark.createDataFrame(rows, "seq int, value double, quantity int, category string, region string, status string")
    runs = spark.createDataFrame([(1, "r1", None), (2, "r2", "r1"), (3, "r3", "r2")], "seq int, run_id string, previous_run_id string")
    got = {(r.run_id, r.field): (r.null_share_change, r.distance) for r in value_drift(silver, runs).collect()}
    assert len(got) == 10
    for seq in (2, 3):
        for at, field in enumerate(("value", "quantity", "category", "region", "status"), 1):
            new, old = ([r[at] for r in rows if r[0] == s] for s in (seq, seq - 1))
            filled = [[v for v in side if v is not None] for side in (new, old)]
            nulls, distance = got[f"r{seq}", field]
            assert nulls == pytest.approx(new.count(None) / 60 - old.count(None) / 60)
            if not all(filled):
                assert distance is None
                continue
            share = lambda side, test: sum(map(test, side)) / len(side)
            every = {*filled[0], *filled[1]}
            if field in ("value", "quantity"):
                want = max(abs(share(filled[0], lambda v: v <= x) - share(filled[1], lambda v: v <= x)) for x in every)
            else:
                want = sum(abs(share(filled[0], lambda v: v == x) - share(filled[1], lambda v: v == x)) for x in every) / 2
            assert distance == pytest.approx(want)


def test_rolling_customers_are_close(spark, sf001):
    orders = [(r.order_date, r.customer_email) for r in jobs.silver_sales_clean(spark, sf001).select("order_date", "customer_email").collect()]
    got = {(r.end_date, r.period_days): r.customers_estimate for r in jobs.rolling_unique_customers(spark, sf001).collect()}
    dates = {d for d, _ in orders if d}
    assert got.keys() == {(d, p) for d in dates for p in (7, 30, 90)}
    for (end, days), estimate in got.items():
        exact = len({c for d, c in orders if d and c and 0 <= (end - d).days < days})
        assert abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_orphans(spark):
    keys = {"d/run_id=1/_manifest.json": None, "d/run_id=1/a": None, "d/run_id=1/_temporary/a": "temporary", "d/run_id=2/a": "uncommitted",
            "d/run_id=3/x/_manifest.json": "uncommitted", "archive/a.csv": None, "_temporary/b": "temporary", "run_id=4/_manifest.json": None,
            "run_id=4/run_id=5/a": None, "d/xrun_id=1/a": None, "d/run_id=6": None, "e/run_id=1/a": "uncommitted", "d/_temporary": None}
    rows = [("b", key, 1, None) for key in keys] + [("c", "d/run_id=1/a", 1, None)]
    listing = spark.createDataFrame(rows, "bucket_name string, object_key string, object_size_bytes bigint, last_modified timestamp")
    got = {(r.bucket_name, r.object_key): r.reason for r in orphan_objects(listing).collect()}
    assert got == {("b", k): reason for k, reason in keys.items() if reason} | {("c", "d/run_id=1/a"): "uncommitted"}


def test_queries_keep_schemas_apart(spark):
    from strata.sources.relational import CatalogSource, extract_query

    source = CatalogSource(spark, {"a": {"orders": spark.range(1)}, "b": {"orders": spark.range(5)}})
    ctx = RunContext.of("r", NOW)
    assert [extract_query(source, "SELECT * FROM orders", ctx, s).count() for s in "ab"] == [1, 5]
    with pytest.raises(ValueError):
        extract_query(source, "SELECT * FROM orders", ctx)


def test_a_load_leaves_one_file_per_period(spark, scratch):
    from strata.sources.serving import ServingStore

    serving = ServingStore(spark, scratch)
    rows = spark.range(200, numPartitions=8).selectExpr("date_add(DATE'2024-01-01', CAST(id % 60 AS INT)) AS order_date", "id AS order_count",
                                                        "'r' AS _pipeline_run_id")
    serving.append("gold_demo_daily", rows, "r")
    assert len(serving.read("gold_demo_daily").inputFiles()) <= 3 and serving.read("gold_demo_daily").count() == 200
