"""Merging the small files of serving tables. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from strata.plans.jobs import serving_compaction
from strata.sources import merged_files
from strata.sources.merged_files import MergedFiles
from strata.sources.serving import ServingStore

TABLE = "gold_demo_daily"
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1), None]
RUNS = ["run a", "2024-01-01T12:00:00+00:00", "50%25", "ü/=", None]


def held(serving: ServingStore, **kw) -> Counter:
    return Counter((r.order_date, r._pipeline_run_id, r.order_count) for r in serving.read(TABLE, **kw).collect())


def load(spark, serving: ServingStore, rows: list, run_id: str | None = None) -> None:
    serving.append(TABLE, spark.createDataFrame(rows, "order_date date, _pipeline_run_id string, order_count bigint"), run_id)


@pytest.fixture()
def serving(spark, scratch) -> ServingStore:
    store = ServingStore(spark, f"{scratch}/serving")
    for run in RUNS:
        load(spark, store, [(day, run, n) for day in DAYS for n in (1, 1, 2)])  # rows repeat
    return store


def test_same_rows_in_fewer_files(serving):
    before, earlier = held(serving), serving.read(TABLE)
    assert serving.compact(TABLE) == (15, 3)  # two months and undated rows, of five runs
    assert held(serving) == before
    assert earlier.count() == sum(before.values())  # a reader that began earlier
    assert serving.compact(TABLE) == (3, 3)
    for run in RUNS[:-1]:
        assert held(serving, run_id=run) == Counter({k: n for k, n in before.items() if k[1] == run})
    assert {day for day, _, _ in held(serving, since=dt.date(2024, 2, 1))} == {dt.date(2024, 2, 1)}


def test_replay_after_a_merge_replaces_only_its_own_rows(spark, serving):
    serving.compact(TABLE)
    expected = held(serving)
    for run in (RUNS[1], "new"):
        load(spark, serving, [(DAYS[2], run, 7)], run)
        expected = Counter({k: n for k, n in expected.items() if k[1] != run}) + Counter([(DAYS[2], run, 7)])
        assert held(serving) == expected
    assert serving.compact(TABLE)[1] == 3
    assert held(serving) == expected
    load(spark, serving, [(DAYS[0], "newer", 1)], "newer")
    assert serving.compact(TABLE) == (4, 3)  # only that month is written again
    assert held(serving) == expected + Counter([(DAYS[0], "newer", 1)])


def test_interrupted_merge_has_no_effect(serving, monkeypatch):
    before = held(serving)

    def crash(self, merge):
        raise RuntimeError("made up: stopped before the record")

    with monkeypatch.context() as m:
        m.setattr(MergedFiles, "record", crash)
        with pytest.raises(RuntimeError):
            serving.compact(TABLE)
    assert held(serving) == before
    assert serving.compact(TABLE) == (15, 3)
    assert held(serving) == before


def test_rebuild_after_a_merge(spark, serving):
    serving.compact(TABLE)
    day = spark.createDataFrame([(DAYS[0], "only", 3)], "order_date date, _pipeline_run_id string, order_count bigint")
    serving.replace_all(TABLE, day)
    assert held(serving) == Counter([(DAYS[0], "only", 3)])
    assert serving.compact(TABLE) == (1, 1)
    assert held(serving) == Counter([(DAYS[0], "only", 3)])


def test_large_periods_get_several_files(spark, serving, monkeypatch):
    monkeypatch.setattr(merged_files, "FILE_BYTES", 8000)
    before = held(serving)
    merging_small_tasks = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging_small_tasks, "false")
    try:
        assert 3 < serving.compact(TABLE)[1] < 15
    finally:
        spark.conf.unset(merging_small_tasks)
    assert held(serving) == before


def test_rows_of_large_periods_are_not_shuffled(serving, monkeypatch):
    monkeypatch.setattr(merged_files, "FILE_BYTES", 8000)
    monkeypatch.setattr(DataFrame, "repartition", None)  # any use fails
    before = held(serving)
    serving.compact(TABLE)
    assert held(serving) == before


def test_missing_and_empty_tables(spark, scratch):
    store = ServingStore(spark, f"{scratch}/serving")
    assert store.compact(TABLE) == (0, 0)
    store.create_if_missing(TABLE)
    before, after = store.compact(TABLE)
    assert after <= before and held(store) == Counter()


def test_job_over_all_runs(spark, sf001):
    found = {r.table_name: r for r in serving_compaction(spark, sf001).collect()}
    assert len(found) == 7 and all(r.files_after < r.files_before and r.row_count for r in found.values())
