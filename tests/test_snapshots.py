"""Snapshot resolution on small made-up manifests: ties, rewritten
manifests, uncommitted runs and empty datasets."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import snapshots as S

UTC = dt.timezone.utc
D1, D2 = dt.date(2024, 3, 29), dt.date(2024, 3, 30)


def ts(h, m=0):
    return dt.datetime(2024, 3, 30, h, m, tzinfo=UTC)


MAN = "layer string, dataset string, dt date, run_id string, exported_at timestamp"
SNAP = "snapshot_dt date, run_id string, id bigint"


def test_latest_breaks_ties_by_time_then_run_id(spark):
    mans = spark.createDataFrame(
        [("bronze", "demo", D2, "r-a", ts(1)), ("bronze", "demo", D2, "r-b", ts(1)), ("bronze", "demo", D1, "r-z", ts(9)),
         ("bronze", "demo", D2, "r-c", ts(0)), ("silver", "demo", D2, "r-q", ts(5))],
        MAN,
    )
    assert [r.run_id for r in S.newest_runs(mans, "bronze", "demo", 3)] == ["r-b", "r-a", "r-c"]


def test_rewritten_manifest_counts_once_with_latest_time(spark):
    mans = spark.createDataFrame(
        [("bronze", "demo", D2, "r-a", ts(1)), ("bronze", "demo", D2, "r-a", ts(3)), ("bronze", "demo", D2, "r-b", ts(2))],
        MAN,
    )
    runs = S.committed_runs(mans, "bronze", "demo").collect()
    assert len(runs) == 2
    assert S.newest_runs(mans, "bronze", "demo", 1)[0].run_id == "r-a"
    latest = {(r.layer, r.dataset): r.run_id for r in S.latest_run_per_dataset(mans).collect()}
    assert latest == {("bronze", "demo"): "r-a"}


def test_reads_skip_uncommitted_runs_and_keep_repeats(spark):
    mans = spark.createDataFrame([("bronze", "demo", D1, "r-old", ts(1))], MAN)
    snaps = spark.createDataFrame(
        [(D1, "r-old", 1), (D1, "r-old", 1), (D1, "r-old", None), (D2, "r-new", 1), (D2, "r-new", 2)], SNAP
    )
    assert sorted((r.run_id, r.id or 0) for r in S.read_latest(snaps, mans).collect()) == [("r-old", 0), ("r-old", 1), ("r-old", 1)]
    assert S.read_run(snaps, mans, "r-new").count() == 0
    assert S.read_run(snaps, mans, " ").count() == 0
    assert S.read_as_of(snaps, mans, D2).count() == 0
    assert S.union_runs(snaps, mans, D1).count() == 3


def test_new_rows_and_delta(spark):
    mans = spark.createDataFrame([("bronze", "demo", D1, "r1", ts(1)), ("bronze", "demo", D2, "r2", ts(2))], MAN)
    snaps = spark.createDataFrame(
        [(D1, "r1", 1), (D1, "r1", 2), (D1, "r1", None), (D2, "r2", 2), (D2, "r2", 3), (D2, "r2", 3), (D2, "r2", None)], SNAP
    )
    got = sorted((r.id if r.id is not None else -1) for r in S.snapshot_new_rows(snaps, mans).collect())
    assert got == [-1, 3, 3]
    d = S.snapshot_delta(snaps, mans).first()
    assert (d.new_rows, d.old_rows, d.difference) == (4, 3, 1)


def test_empty_dataset(spark):
    mans = spark.createDataFrame([("silver", "demo", D1, "r1", ts(1))], MAN)
    snaps = spark.createDataFrame([(D1, "r1", 1)], SNAP)
    assert S.read_latest(snaps, mans).count() == 0
    assert S.partition_dates(mans, "bronze", "demo").count() == 0
    d = S.snapshot_delta(snaps, mans).first()
    assert (d.new_rows, d.old_rows, d.difference) == (0, 0, 0)


def _brute_changes(snaps, order):
    """Per run in ``order``: (previous run, rows, null-key rows, added,
    removed, changed, unchanged), comparing each key's rows as multisets."""
    from collections import Counter

    def by_key(run):
        out = {}
        for d, r, k, v in snaps:
            if r == run and k is not None:
                out.setdefault(k, Counter())[v] += 1
        return out

    result, prev = {}, None
    for run in order:
        new, old = by_key(run), by_key(prev) if prev else {}
        rows = sum(1 for s in snaps if s[1] == run)
        nulls = sum(1 for s in snaps if s[1] == run and s[2] is None)
        both = new.keys() & old.keys()
        result[run] = (prev, rows, nulls, len(new.keys() - old.keys()), len(old.keys() - new.keys()),
                       sum(1 for k in both if new[k] != old[k]), sum(1 for k in both if new[k] == old[k]))
        prev = run
    return result


def test_snapshot_changes_against_brute_force(spark):
    # Made-up snapshots: a key with many repeated rows, null keys, a changed
    # copy count, an empty committed run and an uncommitted newer run.
    snaps = (
        [(D1, "r1", 1, "a")] * 50 + [(D1, "r1", 2, "b"), (D1, "r1", 3, "c"), (D1, "r1", None, "n"), (D1, "r1", None, "n")]
        + [(D2, "r2", 1, "a")] * 49 + [(D2, "r2", 2, "b2"), (D2, "r2", 4, "d"), (D2, "r2", None, "n")]
        + [(D2, "r4", 1, "a")] * 49 + [(D2, "r4", 2, "b2"), (D2, "r4", 4, "d"), (D2, "r4", 5, None)]
        + [(D2, "r9", 7, "x")]
    )
    mans = spark.createDataFrame(
        [("bronze", "demo", D1, "r1", ts(1)), ("bronze", "demo", D2, "r2", ts(2)), ("bronze", "demo", D2, "r3", ts(3)),
         ("bronze", "demo", D2, "r4", ts(4)), ("silver", "demo", D2, "r9", ts(9))],
        MAN,
    )
    frame = spark.createDataFrame(snaps, "snapshot_dt date, run_id string, id bigint, v string")
    got = {r.run_id: (r.previous_run_id, r.row_count, r.null_key_rows, r.added_ids, r.removed_ids, r.changed_ids, r.unchanged_ids)
           for r in S.snapshot_changes(frame, mans, ("id", "v")).collect()}
    want = _brute_changes(snaps, ["r1", "r2", "r3", "r4"])
    assert got == want
    assert got["r2"] == ("r1", 52, 1, 1, 1, 2, 0)
    assert got["r3"] == ("r2", 0, 0, 0, 3, 0, 0)


# Generated snapshots: up to four runs over a few ids (null included) and
# values, with only some runs committed.
_snap_row = st.tuples(st.sampled_from(["r1", "r2", "r3", "r4"]), st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_snap_row, max_size=30), committed=st.sets(st.sampled_from(["r1", "r2", "r3", "r4"]), min_size=1))
def test_snapshot_changes_property(spark, rows, committed):
    day = {"r1": D1, "r2": D1, "r3": D2, "r4": D2}
    snaps = [(day[r], r, k, v) for r, k, v in rows]
    order = sorted(committed, key=lambda r: (day[r], r))
    mans = spark.createDataFrame([("bronze", "demo", day[r], r, ts(1)) for r in order], MAN)
    frame = spark.createDataFrame(snaps, "snapshot_dt date, run_id string, id bigint, v string")
    got = {r.run_id: (r.previous_run_id, r.row_count, r.null_key_rows, r.added_ids, r.removed_ids, r.changed_ids, r.unchanged_ids)
           for r in S.snapshot_changes(frame, mans, ("id", "v")).collect()}
    assert got == _brute_changes(snaps, order)
