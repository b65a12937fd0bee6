"""Model and cluster size comparisons based on the results ledgers of earlier training runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.operators.ranking import value_at_position, with_positions
from offblock.sources.ledger import (
    ENTRY_KEY,
    REPORT_ORDER,
    ledger_entries,
    run_key,
    with_run_key_parts,
)
from offblock.sources.tables import materialize, read_table

BASE_EXECUTORS = 2


def best_model_per_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the lowest test RMSE per ledger and sample size, with the runner-up family's RMSE."""
    group_cols = ("bucket", "pct")
    rmse_window = Window.partitionBy(*group_cols).orderBy("rmse", "run_key")
    best_run = F.first(F.struct("run_key", "model", "rmse", "train_time")).over(
        rmse_window
    )
    return (
        _read_runs(spark, data_dir)
        .filter(F.col("rmse").isNotNull())
        .withColumn("winner", best_run)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_runs"),
            F.first("winner").alias("winner"),
            F.min(F.when(F.col("model") != F.col("winner.model"), F.col("rmse"))).alias(
                "runner_up_rmse"
            ),
        )
        .select(*group_cols, "n_runs", "winner.*", "runner_up_rmse")
    )


def executor_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training speedup of larger clusters over the two-executor baseline in the same ledger.

    `efficiency` is 1 if the median speedup scales linearly with the number of executors.
    """
    # Exclude run keys with leading zeros, which would duplicate a configuration within a ledger.
    timed_runs = _read_runs(spark, data_dir).filter(
        (F.col("train_time") > 0) & (F.col("run_key") == run_key())
    )
    base_time = F.max(F.when(F.col("executors") == BASE_EXECUTORS, F.col("train_time")))
    config_cols = ("model", "pct", "executors")
    speedups = (
        timed_runs.withColumn(
            "speedup",
            base_time.over(Window.partitionBy("bucket", "model", "pct"))
            / F.col("train_time"),
        )
        .filter((F.col("executors") > BASE_EXECUTORS) & F.col("speedup").isNotNull())
        .select(*config_cols, "speedup", "bucket")
    )
    group_size = F.col("group_size")
    median = (
        value_at_position("speedup", group_size / 2)
        + value_at_position("speedup", (group_size + 1) / 2)
    ) / 2
    return (
        with_positions(speedups, config_cols, ["speedup", "bucket"])
        .groupBy(*config_cols)
        .agg(
            F.count("*").alias("n_buckets"),
            median.alias("median_speedup"),
            F.min("speedup").alias("min_speedup"),
            F.max("speedup").alias("max_speedup"),
        )
        .withColumn(
            "efficiency", F.col("median_speedup") * BASE_EXECUTORS / F.col("executors")
        )
    )


def ledger_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ledger's change log of inserts and replacements, numbered in order of run completion.

    A ledger keeps only the latest record per key, so this history is needed to spot regressions from
    reruns. `replaced_report_id` is null when the replaced record came from the stored ledger. Commits
    flagged `is_current` are the changes that `upsert_results` applies.
    """
    reports = read_table(spark, data_dir, "run_reports").withColumn(
        "run_key", run_key()
    )
    ranked_reports = with_positions(
        reports.select(*ENTRY_KEY, *REPORT_ORDER, "rmse").distinct(),
        ["bucket"],
        REPORT_ORDER,
    )
    commits = ranked_reports.select(
        *ENTRY_KEY, F.col("position").alias("commit_number"), "report_id", "rmse"
    )
    versions = materialize(with_positions(commits, ENTRY_KEY, ["commit_number"]))
    stored_entries = ledger_entries(
        read_table(spark, data_dir, "result_files")
    ).withColumn("position", F.lit(0))
    previous_versions = versions.unionByName(
        stored_entries, allowMissingColumns=True
    ).select(
        *ENTRY_KEY,
        (F.col("position") + 1).alias("position"),
        F.lit("replace").alias("action"),
        F.col("report_id").alias("replaced_report_id"),
        F.col("rmse").alias("replaced_rmse"),
    )
    return versions.join(previous_versions, [*ENTRY_KEY, "position"], "left").select(
        *("bucket", "commit_number", "run_key", "report_id"),
        F.coalesce("action", F.lit("insert")).alias("action"),
        *("replaced_report_id", "replaced_rmse", "rmse"),
        (F.col("position") == F.col("group_size")).alias("is_current"),
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = ledger_entries(read_table(spark, data_dir, "result_files"))
    return with_run_key_parts(entries).filter(F.col("model").isNotNull())
