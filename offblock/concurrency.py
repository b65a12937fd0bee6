"""Utilities for submitting independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Apply `func` to each item on up to `workers` threads and return the results in input order.

    The threads only submit jobs, so executors left idle by one job can run another. Each thread
    inherits the caller's job group and tags. On failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max(workers, 1))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


class OnceCache:
    """Thread-safe cache that computes each value once. Locks are per key, so other keys never block."""

    def __init__(self):
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict = {}

    def get(self, key: Item, compute: Callable[[Item], Result]) -> Result:
        """Return the cached result for `key`, calling `compute(key)` on a cache miss."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute(key)
        return self._results[key]
