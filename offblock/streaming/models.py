"""Streaming jobs for deployed models: schedule scoring, error monitoring and run tracking."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import SCHEDULE_ROLES, has_usable_label, with_schedule_features
from offblock.functions.values import is_finite
from offblock.models.families import LINEAR
from offblock.models.scoring import PREDICTION, predict_all_rows
from offblock.operators.columns import union_by_name
from offblock.operators.joins import broadcast_if_small, filter_by_id_ranges
from offblock.plans.scoring import schedule_model
from offblock.schema import (
    FLIGHT_ID,
    FORECAST_TYPES,
    LABEL,
    LEDGER_METRICS,
    RUN_REPORT_TYPES,
    SCHEDULE_TYPES,
)
from offblock.sources import files
from offblock.sources.ledger import ENTRY_KEY, REPORT_ORDER, run_key
from offblock.sources.tables import read_table
from offblock.streaming.running import FILES_PER_BATCH, read_table_stream, run_stream
from offblock.streaming.sinks import DeduplicatedLog, MergedTable, date_partition
from offblock.workspace import Workspace

LEDGER_PARTITIONS = 256

_MODEL_DAY_KEY = ("model", "scored_on")
_MODEL_DAY_SUMS = {
    "n_forecasts": "bigint",
    "n_pairs": "bigint",
    "absolute_error": "double",
    "squared_error": "double",
}
_MODEL_DAY_TYPES = {
    "model": "string",
    "scored_on": "date",
    **_MODEL_DAY_SUMS,
    "mae": "double",
    "rmse": "double",
}
_LEDGER_TYPES = {
    "bucket": "string",
    "run_key": "string",
    "finished_at": "timestamp_ntz",
    "report_id": "bigint",
    "n_reports": "bigint",
    **dict.fromkeys(LEDGER_METRICS, "double"),
}


def stream_score_schedule(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Predict the delay of each scheduled flight once, as it is published, using a ridge model.

    The model is trained on all historical flights and saved, unless an up-to-date one already exists.
    Predictions are appended to `streamed_predictions` and are null if a numeric feature is missing.
    """
    workspace = Workspace.at(spark, root)
    model = schedule_model(workspace, data_dir, LINEAR, resume=True)
    schedule_df = read_table_stream(
        spark, data_dir, "flight_schedule", SCHEDULE_TYPES, files_per_batch
    )
    scored_df = predict_all_rows(
        model,
        with_schedule_features(schedule_df),
        SCHEDULE_ROLES,
        keep=["schedule_id", "FlightDate"],
    )
    table = DeduplicatedLog(
        spark,
        workspace.path("streamed_predictions"),
        {"schedule_id": "bigint", "FlightDate": "date", PREDICTION: "double"},
        partition=date_partition(F.col("FlightDate"), "yyyy-MM"),
        key="schedule_id",
    )
    checkpoint_dir = workspace.path("checkpoints", "streamed_predictions")
    run_stream(
        scored_df.select(*table.types),
        table.append,
        checkpoint_dir,
        every=trigger_interval,
    )
    return table.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain error metrics per model and scoring date in `model_days` as forecasts are logged.

    Forecasts are deduplicated and joined to the stored flights on arrival. The table stores running
    sums alongside the metrics, so each batch incrementally updates only the affected days.
    """
    workspace = Workspace.at(spark, root)
    checkpoint_dir = workspace.path("checkpoints", "model_days")
    month_partition = date_partition(F.col("scored_at"), "yyyy-MM")
    dedup_log = DeduplicatedLog(
        spark,
        workspace.path("seen_forecasts"),
        FORECAST_TYPES,
        month_partition,
        key="forecast_id",
    )
    year_partition = date_partition(F.col("scored_on"), "yyyy")
    metrics_table = MergedTable(
        spark,
        workspace.path("model_days"),
        _MODEL_DAY_TYPES,
        year_partition,
        join(checkpoint_dir, "staging"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = dedup_log.append(batch_df, batch_id).withColumn(
            "scored_on", F.col("scored_at").cast("date")
        )
        flights_df = read_table(spark, data_dir, "flights")
        metrics_table.merge(
            new_df,
            batch_id,
            lambda stored, updates_df: _merge_forecasts(stored, updates_df, flights_df),
        )

    forecasts_df = read_table_stream(
        spark, data_dir, "forecast_log", FORECAST_TYPES, files_per_batch
    )
    run_stream(forecasts_df, process_batch, checkpoint_dir, every=trigger_interval)
    return metrics_table.read().select(
        *_MODEL_DAY_KEY, "n_forecasts", "n_pairs", "mae", "rmse"
    )


def stream_upsert_results(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
    partitions: int = LEDGER_PARTITIONS,
) -> DataFrame:
    """Upsert the latest report of each run into `ledger`, while many runs report concurrently.

    A newer report replaces the whole record; an older, late-arriving one only increments
    `n_reports`. This job is the table's only writer, so there are no lost updates.

    Buckets are hash-partitioned into `partitions`, and a batch rewrites only the affected ones. Use
    several times as many partitions as buckets per batch. The count is fixed at ledger creation.
    """
    workspace = Workspace.at(spark, root)
    checkpoint_dir = workspace.path("checkpoints", "ledger")
    month_partition = date_partition(F.col("finished_at"), "yyyy-MM")
    dedup_log = DeduplicatedLog(
        spark,
        workspace.path("seen_reports"),
        RUN_REPORT_TYPES,
        month_partition,
        key="report_id",
    )
    bucket_partition = F.pmod(
        F.hash("bucket"), F.lit(_resolve_ledger_partitions(workspace, partitions))
    )
    ledger = MergedTable(
        spark,
        workspace.path("ledger"),
        _LEDGER_TYPES,
        bucket_partition,
        join(checkpoint_dir, "staging"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.merge(dedup_log.append(batch_df, batch_id), batch_id, _merge_reports)

    reports_df = read_table_stream(
        spark, data_dir, "run_reports", RUN_REPORT_TYPES, files_per_batch
    )
    run_stream(reports_df, process_batch, checkpoint_dir, every=trigger_interval)
    return ledger.read().drop("finished_at")


def _resolve_ledger_partitions(workspace: Workspace, requested_count: int) -> int:
    """Return the ledger's partition count, saving it on first use. Changing it would break bucket lookups."""
    spark = workspace.spark
    count_path = workspace.path("ledger_partitions")
    if (stored_count := files.read_text(spark, count_path)) is not None:
        return int(stored_count)
    if files.exists(spark, workspace.path("ledger")):
        raise ValueError(
            f"Write the number of partitions that the stored ledger was made with to {count_path}"
        )
    files.write_text(spark, count_path, str(requested_count))
    return requested_count


def _merge_forecasts(
    stored: DataFrame, forecasts_df: DataFrame, flights_df: DataFrame
) -> DataFrame:
    # Count forecasts separately so that the join can be an inner join. A small enough batch can
    # then be broadcast, which avoids shuffling the flights. IDs are assigned at ingestion, so a
    # batch's IDs are clustered and the range filter skips most of the flights.
    counts_df = forecasts_df.select(*_MODEL_DAY_KEY, F.lit(1).alias("n_forecasts"))
    predictions_df = forecasts_df.filter(is_finite(F.col(PREDICTION))).select(
        *_MODEL_DAY_KEY, FLIGHT_ID, PREDICTION
    )
    error = F.col(PREDICTION) - F.col(LABEL)
    errors_df = (
        filter_by_id_ranges(flights_df, predictions_df, FLIGHT_ID)
        .filter(has_usable_label())
        .select(FLIGHT_ID, LABEL)
        .join(broadcast_if_small(predictions_df), FLIGHT_ID)
        .withColumns(
            {
                "n_pairs": F.lit(1),
                "absolute_error": F.abs(error),
                "squared_error": error * error,
            }
        )
        .drop(FLIGHT_ID, LABEL, PREDICTION)
    )
    return (
        union_by_name([stored, counts_df, errors_df], allow_missing=True)
        .groupBy(*_MODEL_DAY_KEY)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _MODEL_DAY_SUMS)
        )
        .withColumn("mae", F.try_divide("absolute_error", "n_pairs"))
        .withColumn("rmse", F.sqrt(F.try_divide("squared_error", "n_pairs")))
    )


def _merge_reports(stored: DataFrame, reports: DataFrame) -> DataFrame:
    entries_df = reports.withColumns(
        {"run_key": run_key(), "n_reports": F.lit(1)}
    ).select(*_LEDGER_TYPES)
    latest_report = F.max_by(
        F.struct(*REPORT_ORDER, *LEDGER_METRICS), F.struct(*REPORT_ORDER)
    )
    return (
        stored.unionByName(entries_df)
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("n_reports").alias("n_reports"), latest_report.alias("latest"))
        .select(*ENTRY_KEY, "n_reports", "latest.*")
    )
