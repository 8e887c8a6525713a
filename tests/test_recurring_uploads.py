"""Several versions of upload files, retries, and the reports over them,
against brute-force versions on files made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from strata.operators import upload_reports, uploads

from .test_uploads import py_clean

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string"

SCHEMA_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
OBJECT_FIELDS = pa.schema(zip(SCHEMA_NAMES, (pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.string())))

# Made-up versions: (key, version, hours, content); equal contents share an etag.
VERSIONS = [
    ("u/a.csv", "v1", 0, "Order ID,Qty,Note\n1,2,x\n3,4,\n"),
    ("u/a.csv", "v2", 1, "order_id , QTY,note\n1,2.5,x\n"),
    ("u/a.csv", "v3", 2, "a\n1,2\n"),
    ("u/a.csv", "v4", 3, "Qty,Order ID,Size\n,1,19\" rack\n"),
    ("u/b.CSV", "w1", 0, "a\n1\n2\n"),
    ("u/b.CSV", "w2", 5, "a\nx\n"),
    ("u/b.CSV", "w3", 9, "a\n1\n2\n"),
    ("u/b.CSV", "w0", 9, "a\n7\n"),
    ("u/c.csv", "x1", 0, ""),
    ("u/d.txt", "y1", 0, "a\n1\n"),
]


def version_rows():
    return [(k, f"etag-{abs(hash(text))}", len(text), T0 + dt.timedelta(hours=h), text, v) for k, v, h, text in VERSIONS]


def layouts(key):
    """(version, names, type by name of columns with values) in time order."""
    for _, version, _, text in sorted((v for v in VERSIONS if v[0] == key), key=lambda v: (v[2], v[1])):
        done = py_clean(text)
        if done:
            filled = {n for row in done["rows"] for n, value in row.items() if value is not None}
            yield version, done["names"], {n: k for n, k in zip(done["names"], done["kinds"]) if n in filled}


def test_schema_drift_matches_brute_force(spark):
    want = set()
    for key in ("u/a.csv", "u/b.CSV"):
        found = list(layouts(key))
        for (before, old, old_types), (version, new, types) in zip(found, found[1:]):
            retyped = tuple(sorted(n for n in types if n in old_types and types[n] != old_types[n]))
            want.add((key, version, before, old != new, bool(retyped), tuple(sorted(set(new) - set(old))),
                      tuple(sorted(set(old) - set(new))), retyped))
    rows = spark.createDataFrame(version_rows(), SCHEMA + ", version_id string").where("source_key NOT LIKE '%.txt'")
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in upload_reports.schema_drift(rows.union(rows)).collect()}
    assert got == want and len(want) == 5


def test_order_revenue_matches_brute_force(spark):
    texts = ["Order Date,Region,Amount (USD)\n2024-01-05,north,\"1,234.50\"\n05/01/2024,NORTH ,x\n2024-02-30,north,1\n2024-01-06,,-5\n",
             "region,order date,amount usd\nNorth,2024-01-07,10\nsouth,31/12/2023,1e2\n", "region,order date\nNorth,2024-01-07\n"]
    rows = [(f"{i}.csv", f"e{i}", 1, T0, text) for i, text in enumerate(texts)]
    want = {}
    for text in texts[:2]:
        for row in py_clean(text)["rows"]:
            match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)|(\d\d)/(\d\d)/(\d{4})", row["order_date"])
            y, m, d, d2, m2, y2 = match.groups()
            try:
                day = dt.date(int(y or y2), int(m or m2), int(d or d2))
            except ValueError:
                continue
            try:
                amount = max(float(str(row["amount_usd"]).replace(",", "")), 0.0)
            except ValueError:
                amount = 0.0
            key = (day.strftime("%Y-%m"), row["region"] and row["region"].title())
            count, total = want.get(key, (0, 0.0))
            want[key] = (count + 1, total + amount)
    _, clean, _ = uploads.clean_uploads(spark.createDataFrame(rows, SCHEMA))
    got = {(r.year_month, r.region): (r.order_count, r.total_revenue) for r in upload_reports.order_revenue(clean).collect()}
    assert got == want == {("2024-01", "North"): (3, 1244.5), ("2024-01", None): (1, 0.0), ("2023-12", "South"): (1, 100.0)}
