"""Tests for the scheduling order and concurrency limits of the fit queue."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from offblock.models.families import FAMILIES
from offblock.models.fit_queue import FitQueue


def wait_until(condition) -> None:
    deadline = time.monotonic() + 60
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.01)


def test_schedules_longest_fit_first_across_callers(spark):
    queue = FitQueue()
    release = threading.Event()
    started = []

    def fit(cost: int) -> int:
        started.append(cost)
        release.wait(60)
        return -cost

    with ThreadPoolExecutor(3) as pool:
        pool.submit(queue.run, spark, fit, [0], float, 1)
        wait_until(lambda: started)
        futures = [
            pool.submit(queue.run, spark, fit, costs, float, 1)
            for costs in ([1, 7, 4], [5, 2, 9])
        ]
        wait_until(lambda: len(queue._waiting) == 6)
        release.set()
    assert started == [0, 9, 7, 5, 4, 2, 1]
    assert [future.result() for future in futures] == [[-1, -7, -4], [-5, -2, -9]]


def test_mixed_parallelism_reaches_but_never_exceeds_cluster_capacity(spark):
    queue = FitQueue()
    running = []
    loads = []
    lock = threading.Lock()

    def fit(cluster_share: float) -> None:
        with lock:
            running.append(cluster_share)
            loads.append(sum(running))
        time.sleep(0.2)
        with lock:
            running.remove(cluster_share)

    with ThreadPoolExecutor(2) as pool:
        for parallel_fits in (2, 8):
            pool.submit(
                queue.run,
                spark,
                fit,
                [1 / parallel_fits] * 2 * parallel_fits,
                float,
                parallel_fits,
            )
    assert len(loads) == 20 and max(loads) == 1


def test_failure_cancels_callers_pending_fits_and_releases_capacity(spark):
    queue, started = FitQueue(), []

    def fit(cost: int) -> float:
        started.append(cost)
        time.sleep(0.2)
        return 1 / cost

    with pytest.raises(ZeroDivisionError):
        queue.run(spark, fit, range(-30, 2), float, 1)
    assert started[:2] == [1, 0] and len(started) < 10
    assert queue.run(spark, fit, [4], float, 1) == [0.25]


def test_fit_inherits_callers_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert FitQueue().run(
            spark, sc.getLocalProperty, ["spark.jobGroup.id"], len, 2
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_boosting_has_highest_estimated_cost():
    linear, forest, boosting = (
        [family.passes(**params) for params in family.candidates] for family in FAMILIES
    )
    assert max(linear) < min(forest) < max(forest) < min(boosting) < max(boosting)
