"""Independent Spark actions submitted together.

Writes of different tables (the six gold rollups, the serving tables) do not
depend on each other. Submitting them from separate driver threads lets the
scheduler run their jobs side by side, so small jobs fill the cluster's idle
cores instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Upper bound on actions in flight at once.
MAX_CONCURRENT_ACTIONS = 8


def run_all(tasks: list[Callable[[], T]], max_workers: int = MAX_CONCURRENT_ACTIONS) -> list[T]:
    """Run the tasks concurrently and return their results in task order.

    Every task runs to the end even when another fails; the first failure
    (in task order) is then raised, so no write is left half-submitted.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
