"""Pipelines with side effects: idempotent reruns, failures logged, runs
invisible until committed, ingest retries, archive round trip and the stream
surviving a restart."""

from __future__ import annotations

import contextlib
import csv
import datetime as dt
import io
import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.operators import uploads
from strata.plans import medallion
from strata.sources.archive import archive_raw
from strata.sources.lake import Lake
from strata.sources.serving import ServingStore

CTX = RunContext.of("run-a", "2024-03-31T12:00:00+00:00", "2024-03-31")
SOURCE = {"database": "db", "schema": "public", "table": "Demo", "query": None}
SALES_SCHEMA = ("id bigint, name string, category string, value string, quantity string, order_date string, "
                "region string, status string, customer_email string, notes string, created_at string")

# Made-up sales rows, with a repeated row and dirty values.
SALES = [
    (1, " Lamp ", "home & garden", "10.00", "2", "2024-01-01", "north", " Pending", "a@x.io", "", "2024-01-01T00:00:00Z"),
    (2, "Desk", "HOME & GARDEN", "n/a", "three", "2024-01-01", "North ", "COMPLETED", "bad", None, "2024-01-01"),
    (3, "Mug", "Kitchen", "-5", "1", "2023-12-31", None, "completed", "b@x.io", "x", "junk"),
    (3, "Mug", "Kitchen", "-5", "1", "2023-12-31", None, "completed", "b@x.io", "x", "junk"),
    (None, "Pen", None, "1e1", "3.0", "not a date", "south", "returned", "a@x.io", "y", None),
]


def run(spark, root, rows=SALES, ctx=CTX):
    extract = spark.createDataFrame(rows, SALES_SCHEMA)
    lake, serving = Lake(spark, f"{root}/lake"), ServingStore(spark, f"{root}/serving")
    return medallion.run_medallion(extract, lake, serving, ctx, SOURCE), lake, serving


def files_under(path):
    return sorted(p for p in glob.glob(f"{path}/**/*", recursive=True) if os.path.isfile(p) and not p.endswith(".crc"))


def test_sales_run_counts_and_rerun_is_idempotent(spark, scratch):
    record, lake, serving = run(spark, scratch)
    assert record.status == "success"
    assert record.counts == {"rows_extracted": 5, "rows_silver": 4, "rows_gold_daily": 2,
                             "rows_gold_region": 2, "rows_gold_category": 2}
    daily = {r.order_date: (r.order_count, r.total_revenue) for r in lake.read_latest("gold", "gold_daily").collect()}
    assert daily == {dt.date(2024, 1, 1): (2, 10.0), dt.date(2023, 12, 31): (1, 0.0)}
    region = {r.region: r.order_count for r in lake.read_latest("gold", "gold_by_region").collect()}
    assert region == {"North": 2, "South": 1}
    category = {r.category: r.order_count for r in lake.read_latest("gold", "gold_by_category").collect()}
    assert category == {"Home & Garden": 2, "Kitchen": 1}

    before = {t: serving.read(t).count() for t in serving.specs}
    run(spark, scratch)
    after = {t: serving.read(t).count() for t in serving.specs}
    assert before == after
    assert serving.read("pipeline_runs").where("run_id = 'run-a'").count() == 1
    assert lake.manifests().where("run_id = 'run-a'").count() == 8


def test_failed_run_is_logged_and_left_uncommitted(spark, scratch):
    with pytest.raises(medallion.CheckFailed):
        run(spark, scratch, rows=[])
    serving = ServingStore(spark, f"{scratch}/serving")
    row = serving.read("pipeline_runs").first()
    assert row.status == "failed" and "not_empty" in row.error_message
    assert Lake(spark, f"{scratch}/lake").read_latest("bronze", "demo").count() == 0


def test_latest_read_ignores_uncommitted_newer_run(spark, scratch):
    _, lake, _ = run(spark, scratch)
    later = RunContext.of("run-b", "2024-04-01T00:00:00+00:00", "2024-04-01")
    lake.write_snapshot(spark.createDataFrame(SALES[:1], SALES_SCHEMA), "bronze", "demo", later)
    assert {r.run_id for r in lake.read_latest("bronze", "demo").collect()} == {"run-a"}
    lake.commit("bronze", "demo", later, None, 1)
    assert {r.run_id for r in lake.read_latest("bronze", "demo").collect()} == {"run-b"}


def test_failed_rerun_leaves_the_good_run(spark, scratch):
    _, lake, serving = run(spark, scratch)
    layers = [("bronze", "demo"), ("silver", "demo"), ("gold", "gold_daily")]
    good = {pair: lake.read_run(*pair, "run-a").count() for pair in layers}
    with pytest.raises(medallion.CheckFailed):
        run(spark, scratch, rows=[])
    again = Lake(spark, f"{scratch}/lake")
    assert {pair: again.read_run(*pair, "run-a").count() for pair in layers} == good and all(good.values())
    run(spark, scratch, rows=SALES[:2])
    assert again.read_run("bronze", "demo", "run-a").count() == 2


def test_backfill_keeps_older_silver(spark, scratch):
    _, lake, _ = run(spark, scratch)
    old = sorted(map(tuple, lake.read_run("silver", "demo", "run-a").drop("snapshot_dt", "run_id").collect()), key=repr)
    later = RunContext.of("run-c", "2024-04-02T00:00:00+00:00", "2024-04-02")
    bronze = lake.read_run("bronze", "demo", "run-a").drop("snapshot_dt", "run_id")
    out = medallion.reprocess(bronze, lake, later, "demo", SOURCE)
    assert out.count() == 4 and {r._pipeline_run_id for r in out.collect()} == {"run-c"}
    again = sorted(map(tuple, lake.read_run("silver", "demo", "run-a").drop("snapshot_dt", "run_id").collect()), key=repr)
    assert again == old
    assert [r.dt for r in lake.partitions("silver", "demo").collect()] == [dt.date(2024, 4, 2), dt.date(2024, 3, 31)]


def test_serving_rebuild_twice_gives_same_counts(spark, scratch):
    _, lake, serving = run(spark, scratch)
    first = {r.table_name: r.row_count for r in medallion.rebuild_serving(lake, serving).collect()}
    second = {r.table_name: r.row_count for r in medallion.rebuild_serving(lake, serving).collect()}
    assert first == second and first["silver_demo"] == 4


def test_rebuild_takes_all_tables_from_one_run(spark, scratch):
    _, lake, serving = run(spark, scratch)
    later = RunContext.of("run-later", "2024-04-02T00:00:00+00:00", "2024-04-02")
    medallion.reprocess(lake.read_run("bronze", "demo", "run-a").drop("snapshot_dt", "run_id"), lake, later, "demo", SOURCE)
    medallion.rebuild_serving(lake, serving)
    assert {r[0] for t in medallion.SALES_SERVING for r in serving.read(t).select("_pipeline_run_id").collect()} == {"run-a"}


def test_unreadable_manifests_are_an_error(spark, scratch):
    _, lake, serving = run(spark, scratch)
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/other/_manifests")
    before = serving.read("silver_demo").count()
    with pytest.raises(Exception):
        medallion.rebuild_serving(Lake(spark, f"{scratch}/other"), serving)
    assert serving.read("silver_demo").count() == before > 0


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Made-up uploads: two good files, one header-only file, one copy.
UPLOADS = [
    ("csv_upload/a.csv", "e1", 10, T0, "a,b\n1,x\n1,x\n,\n"),
    ("csv_upload/h.csv", "e2", 10, T0 + dt.timedelta(hours=1), "a,b\n"),
    ("incoming/c.csv", "e3", 10, T0 + dt.timedelta(hours=2), "k\nv\n"),
    ("csv_upload/copy.csv", "e1", 10, T0 + dt.timedelta(hours=3), "a,b\n1,x\n1,x\n,\n"),
]
OBJ_SCHEMA = "source_key string, etag string, source_size bigint, source_last_modified timestamp, content string"


def upload_tables(serving):
    return {t: sorted(map(str, serving.read(t).collect()))
            for t in ("csv_upload_events", "csv_quality_metrics", "csv_clean_rows")}


def test_duplicates_are_equal_typed_values(spark):
    text = "n,k\n0.0,a\n-0.0,a\n1e999,a\n,a\n1.0,a\n1,a\n"
    _, rows, metrics = uploads.clean_uploads(spark.createDataFrame([("u.csv", "e", 9, T0, text)], OBJ_SCHEMA))
    kept = [r.row_json for r in rows.orderBy("row_number").collect()]
    assert kept == ['{"n":0.0,"k":"a"}', '{"n":null,"k":"a"}', '{"n":null,"k":"a"}', '{"n":1.0,"k":"a"}']
    assert metrics.first().duplicate_rows == 2


def test_archive_round_trip(spark, scratch):
    rows = [(1, "", "a,\"b\"", None), (2, "  padded ", "x", "y")]
    df = spark.createDataFrame(rows, "id bigint, `Name Col` string, `2024 v` string, `%%` string")
    staged = archive_raw(df, scratch, "demo", CTX, SOURCE)
    assert staged.columns == ["id", "name_col", "_2024_v", "column", "ingested_at"]
    got = sorted((r.id, r.name_col, r._2024_v, r.column) for r in staged.collect())
    assert got == [("1", None, 'a,"b"', None), ("2", "  padded ", "x", "y")]
    parts = sorted(glob.glob(f"{scratch}/archive/demo/dt=2024-03-31/*/data/part-*.csv"))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert '1,"","a,""b""",\n' in text
    parsed = [r for p in parts for r in csv.reader(open(p, encoding="utf-8", newline=""))]
    assert ["2", "  padded ", "x", "y"] in parsed
    assert all(r[0] == "id" for r in parsed if not r[0].isdigit())


def test_read_all_gold_takes_one_complete_run(spark, scratch):
    _, lake, _ = run(spark, scratch)
    later = RunContext.of("run-d", "2024-04-03T00:00:00+00:00", "2024-04-03")
    lake.write_snapshot(lake.read_run("gold", "gold_daily", "run-a").drop("snapshot_dt", "run_id"), "gold", "gold_daily", later)
    lake.commit("gold", "gold_daily", later, None, 2)
    bundle = lake.read_all_gold()
    assert len(bundle) == 6
    assert all({r.run_id for r in df.select("run_id").distinct().collect()} == {"run-a"} for df in bundle.values())


def test_catalog_objects_of_a_lake_folder(spark, scratch):
    from strata.operators.catalog import catalog_objects

    _, lake, _ = run(spark, scratch)
    cat = catalog_objects(spark, lake.root)
    rows = cat.where("storage_layer = 'gold' AND object_format = 'parquet'").collect()
    assert rows and all(r.dataset_name.startswith("gold_") and len(r.checksum_sha256) == 64 for r in rows)
    assert all(r.partition_values["run_id"] == "run-a" for r in rows)
    cheap = catalog_objects(spark, lake.root, checksums=False)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cheap.explain()
    plan = buf.getvalue()
    assert "ReadSchema" in plan and "content" not in plan
    by_key = {r.object_key: r for r in cheap.where("storage_layer = 'gold' AND object_format = 'parquet'").collect()}
    assert set(by_key) == {r.object_key for r in rows}
    assert all(by_key[r.object_key].object_size_bytes == r.object_size_bytes and by_key[r.object_key].checksum_sha256 is None
               for r in rows)


def test_renamed_source_columns_get_the_same_cleaning(spark, scratch):
    # Made-up rows of a source that names its columns differently.
    rows = [(1, " lamp ", "home", "10", "2024-01-01", " a@x.io "), (2, "desk", "home", "5", "2024-01-01", "not-an-email")]
    extract = spark.createDataFrame(rows, "id bigint, product_name string, category string, value string, order_date string, customer string")
    lake, serving = Lake(spark, f"{scratch}/lake"), ServingStore(spark, f"{scratch}/serving")
    rename = {"product_name": "name", "customer": "customer_email"}
    record = medallion.run_medallion(extract, lake, serving, CTX, SOURCE, rename=rename)
    assert record.status == "success"
    assert set(lake.read_latest("bronze", "demo").columns) >= {"product_name", "customer"}
    silver = {r.id: (r.name, r.customer_email) for r in lake.read_latest("silver", "demo").collect()}
    assert silver == {1: ("lamp", "a@x.io"), 2: ("desk", None)}
    daily = lake.read_latest("gold", "gold_daily").first()
    assert (daily.order_count, daily.unique_customers, daily.total_revenue) == (2, 1, 15.0)


def test_serving_store_sees_missing_and_created_tables(spark, scratch):
    serving = ServingStore(spark, f"{scratch}/serving")
    assert not serving.exists("pipeline_runs")
    assert serving.read("pipeline_runs").count() == 0
    serving.create_if_missing("pipeline_runs")
    assert serving.exists("pipeline_runs")
    assert serving.read("pipeline_runs").count() == 0
    assert set(serving.catalog()) == {"pipeline_runs"}
