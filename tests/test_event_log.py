"""Tests for aggregating task metrics per job group from the Spark event log."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offblock.concurrency import map_concurrently
from offblock.sources.event_log import (
    compute_job_group_profiles,
    profiled,
    read_profiles,
    step,
)


def stage_event(stage_id: int, properties: dict) -> dict:
    stage_info = {"Stage ID": stage_id, "Stage Attempt ID": 0}
    return {
        "Event": "SparkListenerStageSubmitted",
        "Stage Info": stage_info,
        "Properties": properties,
    }


def task_event(stage_id: int, task_type: str, run_time_ms: int | None) -> dict:
    metrics = {
        "Executor Deserialize Time": 250,
        "Executor Deserialize CPU Time": 10**8,
        "Executor Run Time": run_time_ms,
        "Executor CPU Time": 4 * 10**8,
        "JVM GC Time": 125,
        "Result Size": 7,
        "Disk Bytes Spilled": 5,
        "Shuffle Write Metrics": {"Shuffle Bytes Written": 3},
    }
    event = {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage_id,
        "Stage Attempt ID": 0,
        "Task Type": task_type,
    }
    return event if run_time_ms is None else event | {"Task Metrics": metrics}


def test_task_metrics_are_aggregated_by_step_with_job_group_fallback(spark):
    # Synthetic log: one task has no metrics because its executor was lost, and the last line is truncated.
    events = [
        stage_event(0, {"spark.jobGroup.id": "nightly"}),
        stage_event(1, {"spark.jobGroup.id": "nightly"}),
        stage_event(2, {"spark.jobGroup.id": "nightly", "offblock.jobGroup": "fit"}),
        stage_event(3, {}),
        task_event(0, "ShuffleMapTask", 1000),
        task_event(1, "ResultTask", None),
        task_event(1, "ResultTask", 2000),
        task_event(2, "ResultTask", 500),
        task_event(3, "ResultTask", 500),
    ]
    lines = [json.dumps(event, separators=(",", ":")) for event in events]
    log_df = spark.createDataFrame([*lines, lines[-2][:40]], "string")
    assert sorted(compute_job_group_profiles(log_df).collect()) == [
        ("fit", 1, 1, 0.75, 0.5, 0.25, 0.125, 3, 5, 7),
        ("nightly", 1, 3, 3.5, 1.0, 0.5, 0.25, 6, 10, 14),
    ]


def test_concurrent_steps_are_profiled_separately_even_after_failure(spark, root):
    expected_task_counts = {}

    def run_sleep_step(n_tasks: int) -> None:
        with step(spark, "sleep") as step_info:
            sleep_expr = F.reflect(
                F.lit("java.lang.Thread"), F.lit("sleep"), F.lit(400).cast("long")
            )
            spark.range(n_tasks, numPartitions=n_tasks).select(sleep_expr).collect()
        expected_task_counts[step_info["job_group"]] = n_tasks

    with pytest.raises(InterruptedError), profiled(spark, root):
        map_concurrently(spark, run_sleep_step, [1, 5])
        raise InterruptedError
    profiles = read_profiles(spark, root).collect()
    assert {
        row["job_group"]: row["n_tasks"] for row in profiles
    } == expected_task_counts
    assert all(
        row["n_jobs"] == 1 and row["task_seconds"] >= 0.4 * row["n_tasks"]
        for row in profiles
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("events-*"))
