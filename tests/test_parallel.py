"""Concurrent submission of independent actions."""

from __future__ import annotations

import threading
import time

import pytest

from strata.plans.parallel import run_all


def test_results_keep_task_order():
    def task(i):
        def run():
            time.sleep(0.01 * (5 - i))
            return i * i

        return run

    assert run_all([task(i) for i in range(5)]) == [0, 1, 4, 9, 16]


def test_every_task_finishes_before_the_first_error_is_raised():
    done = []
    lock = threading.Lock()

    def ok(i):
        def run():
            time.sleep(0.05)
            with lock:
                done.append(i)
            return i

        return run

    def bad(msg):
        def run():
            raise ValueError(msg)

        return run

    with pytest.raises(ValueError, match="first"):
        run_all([ok(0), bad("first"), ok(2), bad("second"), ok(4)])
    assert sorted(done) == [0, 2, 4]


def test_spark_jobs_from_threads(spark):
    tasks = [lambda n=n: spark.range(n).count() for n in (10, 1000, 5)]
    assert run_all(tasks) == [10, 1000, 5]
