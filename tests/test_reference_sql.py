"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from strata.plans import jobs
from strata.plans.reference_sql import reference_sql

from .compare import same_rows

CASES = sorted(reference_sql().items())


DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables, duck, name, sql):
    df = getattr(jobs, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    expected = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    ok, why = same_rows(got, expected)
    assert ok, why


def test_approx_unique_customers_within_tolerance(spark, tables, duck):
    from strata.plans.reference_sql import APPROX_MONTHLY_UNIQUE_CUSTOMERS_EXACT_SQL

    got = {r.year_month: r.unique_customers_estimate for r in jobs.approx_monthly_unique_customers(spark, tables).collect()}
    exact = dict(duck.execute(APPROX_MONTHLY_UNIQUE_CUSTOMERS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[month] - n) <= allowed, (month, got[month], n)


def test_run_duration_stats_against_brute_force(spark, tables, duck):
    import math

    rows = duck.execute(
        "SELECT pipeline_name, CAST(floor(epoch(ended_at)) - floor(epoch(started_at)) AS BIGINT) FROM pipeline_runs WHERE ended_at IS NOT NULL"
    ).fetchall()
    by = {}
    for name, d in rows:
        by.setdefault(name, []).append(d)
    got = {r.pipeline_name: r for r in jobs.run_duration_stats(spark, tables).collect()}
    assert set(got) == set(by)
    for name, ds in by.items():
        ds.sort()
        r = got[name]
        assert r.finished_runs == len(ds) and r.max_sec == ds[-1]
        assert r.median_sec == ds[max(0, math.ceil(0.5 * len(ds)) - 1)]
        assert r.p95_sec == ds[max(0, math.ceil(0.95 * len(ds)) - 1)]
