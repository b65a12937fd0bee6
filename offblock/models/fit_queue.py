"""Application-wide priority queue that schedules model fits onto the cluster.

A fit is a long sequence of short jobs, so on all but the largest samples several fits must run
concurrently to keep the executors busy. A separate thread pool per search would oversubscribe the
cluster at first, then leave it idle while the stragglers finish. This queue always starts the longest
pending fit next, regardless of sample or model family, and leaves the short ones for the end.
"""

import heapq
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from fractions import Fraction
from itertools import count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Limits driver load: each running fit keeps its partial model and plans its jobs on the driver.
MAX_PARALLEL_FITS = 32


class FitQueue:
    """Runs tasks in descending order of cost, keeping the total cluster share of running tasks at or below 1."""

    def __init__(self):
        self._waiting: list[tuple[float, int, Fraction, Callable, Future]] = []
        self._arrivals = count()
        self._free = Fraction(1)
        self._lock = threading.Lock()
        self._threads = ThreadPoolExecutor(MAX_PARALLEL_FITS, "fit")

    def run(
        self,
        spark: SparkSession,
        task: Callable[[Item], Result],
        items: Iterable[Item],
        estimate_cost: Callable[[Item], float],
        parallel_fits: int,
    ) -> list[Result]:
        """Schedule `task` for every item and return the results in input order.

        `parallel_fits` is the number of these tasks that saturates the cluster. Each task inherits the
        caller's job group and tags, and must not itself block on the queue. If a task fails, pending
        tasks are cancelled and running tasks are allowed to finish.
        """
        share = Fraction(1, min(parallel_fits, MAX_PARALLEL_FITS))
        entries = [
            (
                -estimate_cost(item),
                next(self._arrivals),
                share,
                _bind_task(spark, task, item),
                Future(),
            )
            for item in items
        ]
        futures = [entry[-1] for entry in entries]
        with self._lock:
            for entry in entries:
                heapq.heappush(self._waiting, entry)
            self._start_what_fits()
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            started = [future for future in futures if not future.cancel()]
            wait(started)
        return [future.result() for future in started]

    def _start_what_fits(self) -> None:
        while self._waiting and self._waiting[0][2] <= self._free:
            _, _, share, task, future = heapq.heappop(self._waiting)
            if future.set_running_or_notify_cancel():
                self._free -= share
                self._threads.submit(self._finish, task, share, future)

    def _finish(self, task: Callable, share: Fraction, future: Future) -> None:
        try:
            future.set_result(task())
        except BaseException as error:
            future.set_exception(error)
        with self._lock:
            self._free += share
            self._start_what_fits()


def _bind_task(
    spark: SparkSession, task: Callable[[Item], Result], item: Item
) -> Callable[[], Result]:
    def run_task() -> Result:
        try:
            return task(item)
        finally:
            # Pool threads are reused, so tags must not leak to the next caller.
            spark.clearTags()

    return inheritable_thread_target(spark)(run_task)


FIT_QUEUE = FitQueue()
