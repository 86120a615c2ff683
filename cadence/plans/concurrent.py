"""Running independent Spark jobs of one plan at the same time.

A refresh or an export is many small, independent jobs. Submitted one after
another, each leaves most executors idle while its last tasks finish;
submitted from a few driver threads, the scheduler overlaps them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

DEFAULT_PARALLEL_JOBS = 4


def run_all(actions: dict[str, Callable[[], object]], max_workers: int = DEFAULT_PARALLEL_JOBS) -> dict[str, object]:
    """Run each action (typically a DataFrame write) and return results by name.

    The first failure is raised after all submitted actions have finished.
    """
    if max_workers <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}
