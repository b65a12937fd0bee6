"""Profile the resource usage of job groups from the Spark event log.

Wall-clock time depends on other load on the cluster. Executor task time is largely independent
of that load, so it is the metric to compare.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.sources import files
from offblock.sources.tables import read_or_empty

PROFILE_TYPES = {
    "job_group": "string",
    **dict.fromkeys(("n_jobs", "n_tasks"), "bigint"),
    **dict.fromkeys(
        ("task_seconds", "cpu_seconds", "deserialize_seconds", "gc_seconds"), "double"
    ),
    **dict.fromkeys(("shuffle_bytes", "spill_bytes", "result_bytes"), "bigint"),
}
STEP_TYPE = "struct<name: string, job_group: string, started: double, ended: double>"

# Steps tag their jobs with a separate local property so the caller can still cancel its own job group.
_STEP_PROPERTY = "offblock.jobGroup"
_STAGE_ID_SCHEMA = "`Stage ID` int, `Stage Attempt ID` int"
_STAGE_SUBMITTED_SCHEMA = (
    f"`Stage Info` struct<{_STAGE_ID_SCHEMA}>, Properties map<string, string>"
)
_TASK_END_SCHEMA = f"""{_STAGE_ID_SCHEMA}, `Task Type` string, `Task Metrics` struct<
    `Executor Deserialize Time` long, `Executor Deserialize CPU Time` long, `Executor Run Time` long,
    `Executor CPU Time` long, `JVM GC Time` long, `Result Size` long, `Disk Bytes Spilled` long,
    `Shuffle Write Metrics` struct<`Shuffle Bytes Written` long>>"""
_BULKY_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
)


@contextmanager
def step(spark: SparkSession, name: str) -> Iterator[dict]:
    """Assign this thread's jobs to a new group. Yield a `STEP_TYPE` record that is completed on exit."""
    sc = spark.sparkContext
    record = {"name": name, "job_group": uuid.uuid4().hex}
    previous_group = sc.getLocalProperty(_STEP_PROPERTY)
    sc.setLocalProperty(_STEP_PROPERTY, record["job_group"])
    record["started"] = time.time()
    try:
        yield record
    finally:
        record["ended"] = time.time()
        sc.setLocalProperty(_STEP_PROPERTY, previous_group)


def compute_job_group_profiles(events_df: DataFrame) -> DataFrame:
    """Aggregate one application's event log lines into `PROFILE_TYPES` metrics per job group.

    Jobs are grouped by `step`, falling back to the Spark job group; jobs with neither are excluded. Failed
    and retried tasks are included because they also use executor time. `task_seconds` includes deserialization.
    """
    job_group = F.coalesce(
        *(
            F.try_element_at("Properties", F.lit(key))
            for key in (_STEP_PROPERTY, "spark.jobGroup.id")
        )
    )
    stages_df = _parse_events(
        events_df, "StageSubmitted", _STAGE_SUBMITTED_SCHEMA
    ).select("`Stage Info`.*", job_group.alias("job_group"))
    tasks_df = _parse_events(events_df, "TaskEnd", _TASK_END_SCHEMA).join(
        stages_df.dropna(), ["Stage ID", "Stage Attempt ID"]
    )

    def sum_metrics(*metric_names: str) -> Column:
        return F.coalesce(
            F.sum(sum(F.col(f"Task Metrics.{name}") for name in metric_names)), F.lit(0)
        )

    totals_df = tasks_df.groupBy("job_group").agg(
        F.count_distinct(F.when(F.col("Task Type") == "ResultTask", F.col("Stage ID"))),
        F.count("*"),
        sum_metrics("Executor Deserialize Time", "Executor Run Time") / 1e3,
        sum_metrics("Executor Deserialize CPU Time", "Executor CPU Time") / 1e9,
        sum_metrics("Executor Deserialize Time") / 1e3,
        sum_metrics("JVM GC Time") / 1e3,
        sum_metrics("Shuffle Write Metrics.Shuffle Bytes Written"),
        sum_metrics("Disk Bytes Spilled"),
        sum_metrics("Result Size"),
    )
    return totals_df.toDF(*PROFILE_TYPES)


@contextmanager
def profiled(spark: SparkSession, table: str) -> Iterator[None]:
    """Profile the job groups that run during the block and append the results to a table, even on failure."""
    with files.scratch_folder(spark, "events") as folder:
        try:
            with _capture_event_log(spark, folder):
                yield
        finally:
            # Write one partition per block, because two applications cannot append to the same folder concurrently.
            compute_job_group_profiles(spark.read.text(folder)).write.parquet(
                join(table, f"log={basename(folder)}")
            )


def read_profiles(spark: SparkSession, table: str) -> DataFrame:
    """Read all profiles that `profiled` has appended to a table."""
    return read_or_empty(spark, table, PROFILE_TYPES)


def _parse_events(lines_df: DataFrame, event_type: str, schema: str) -> DataFrame:
    matching_df = lines_df.filter(
        F.col("value").startswith(f'{{"Event":"SparkListener{event_type}"')
    )
    return matching_df.select(F.inline(F.array(F.from_json("value", schema))))


@contextmanager
def _capture_event_log(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write a Spark event log to a new folder for the duration of the block.

    The application's own event log can only be enabled at startup and is incomplete until shutdown.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    conf = scala_sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    conf.set("spark.eventLog.excludedPatterns", ",".join(_BULKY_EVENTS))
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        hadoop_path.toUri(),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.listenerBus().addToEventLogQueue(listener)
    try:
        yield
    finally:
        try:
            scala_sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            scala_sc.removeSparkListener(listener)
            listener.stop()
