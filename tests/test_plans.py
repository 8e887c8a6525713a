"""Physical plan checks: no Python in the hot path, snapshot reads pruned at
the scan, top-k instead of full sorts for latest-row reports."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.operators import silver
from strata.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["silver_sales_clean", "gold_daily", "gold_weekly", "gold_by_category", "snapshot_history_daily_revenue",
     "csv_clean", "csv_quality_metrics", "upload_priority", "layer_inventory", "lake_object_catalog",
     "snapshot_new_rows", "region_code_enrich"],
)
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_latest_snapshot_read_is_pruned_at_the_scan(spark, sf001):
    text = plan_text(jobs.gold_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_dt), IsNotNull(run_id), EqualTo(snapshot_dt," in text
    assert "EqualTo(run_id," in text


def test_latest_row_reports_use_top_k(spark, sf001):
    for name in ("recent_runs", "last_run_status", "csv_quality_summary"):
        assert "TakeOrderedAndProject" in plan_text(getattr(jobs, name)(spark, sf001)), name


def test_lookup_is_broadcast_after_size_check(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(jobs.region_code_enrich(spark, sf001))


def test_null_ids_bypass_the_anti_join(spark, sf001):
    text = plan_text(jobs.snapshot_new_rows(spark, sf001))
    assert "Union" in text and "LeftAnti" in text


def test_upload_records_meet_small_file_tables_by_broadcast(spark, sf001):
    from strata.operators import uploads

    parsed = uploads.parse_and_materialize(jobs._listed_objects(spark, sf001))
    assert parsed.small
    recs = uploads.records(parsed)
    schemas = uploads.file_schemas(parsed.files, uploads.cells(recs), parsed.small)
    text = plan_text(uploads.typed_records(recs, schemas, parsed.small))
    # Records meet the file headers and the file schemas without a shuffle,
    # and header names meet inferred types the same way.
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_reliable_checkpoint_keeps_rows_and_cuts_lineage(spark):
    from pyspark.sql import functions as F

    from strata.context import reliable_checkpoint

    source = spark.range(0, 10_000, numPartitions=4).groupBy((F.col("id") % 7).alias("k")).agg(F.count("id").alias("n"))
    done = reliable_checkpoint(source)
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, source.collect()))
    text = plan_text(done)
    assert "Range" not in text and "HashAggregate" not in text
    assert not done.is_cached


@pytest.mark.parametrize("name", ["snapshot_history_daily_revenue", "kpis_all_runs", "snapshot_late_rows", "snapshot_value_drift"])
def test_copies_are_sought_in_tasks_of_bounded_size(spark, sf001, name):
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf001))


def test_stripping_is_no_regular_expression(spark):
    from strata.functions.text import strip

    assert "regexp" not in plan_text(spark.createDataFrame([("x ",)], "s string").select(strip("s")))


def test_changed_groups_are_found_without_shuffling_whole_rows(spark):
    from strata.plans.refresh import changed_groups

    columns = ("order_date", "region", "category", "name", "notes")
    frame = lambda rows: spark.createDataFrame(rows, "order_date string, region string, category string, name string, notes string")
    same = [("d", "r", None, "a", None), ("d", "r", None, None, "a")]
    before = frame([*same, ("d", "moved", "c", "x", None), ("d", "fewer", "c", "x", "y"), ("d", "fewer", "c", "x", "y"), ("gone", "r", "c", "x", "y")])
    after = frame([*same[::-1], ("d", "moved", "c", None, "x"), ("d", "fewer", "c", "x", "y"), ("new", "r", "c", "x", "y")])
    found = changed_groups(before, after, columns)
    assert sorted(map(tuple, found.collect())) == [("d", "fewer", "c"), ("d", "moved", "c"), ("gone", "r", "c"), ("new", "r", "c")]
    exchanges = [part for part in plan_text(found).split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanges and not any("notes" in part for part in exchanges)


def test_rows_are_dealt_out_before_copies_are_sought(spark, monkeypatch):
    monkeypatch.setattr(silver, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([(n or None, "x") for n in range(100)] * 2, "id int, name string")
    found = silver.distinct_rows(rows, 200)
    tree = plan_text(found).split("\n\n")[0]  # from the result down to the scan
    assert 0 < tree.rindex("HashAggregate") < tree.index("Exchange")
    assert found.rdd.getNumPartitions() == 21 and found.count() == 100


def test_large_tables_are_dealt_out_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(silver, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([(n or None, "x") for n in range(100)] * 2, "id int, name string")
    unsorted = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    found = silver.distinct_rows(rows, 20 * unsorted)
    assert found.rdd.getNumPartitions() == unsorted and found.count() == 100
    assert silver.distinct_rows(rows, 60 * unsorted).rdd.getNumPartitions() == 6 * unsorted + 1


@pytest.mark.parametrize("name", ["kpis_all_runs", "snapshot_value_drift"])
def test_many_runs_are_dealt_out_without_sorting(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(silver, "ROWS_PER_TASK", 50)
    unsorted = spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    assert f", {unsorted}), REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf001))
