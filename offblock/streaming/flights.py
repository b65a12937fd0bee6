"""Streaming jobs over flight records: cleaning incoming files and aggregating the raw records."""

import logging
from collections.abc import Iterable
from posixpath import basename, dirname, join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.concurrency import map_concurrently
from offblock.flights import (
    has_usable_label,
    is_cancelled,
    is_outlier,
    with_airline_name,
)
from offblock.operators.columns import conform_to_schema
from offblock.operators.joins import upsert
from offblock.operators.nulls import drop_incomplete_rows, is_sparse
from offblock.plans.cleaning import with_formatted_times
from offblock.schema import (
    CLEANED_TYPES,
    CORE_COLUMNS,
    FLIGHT_TYPES,
    LABEL,
    RECORD_TYPES,
)
from offblock.sessions import parsing_session
from offblock.sources import files
from offblock.sources.csv_files import CsvFile, read_lookup_csv
from offblock.sources.deliveries import (
    LOOKUP_FILE,
    YEARS,
    expected_files,
    read_deliveries,
)
from offblock.sources.tables import read_or_empty, write_parquet
from offblock.streaming.running import (
    MAX_FILE_AGE,
    FILES_PER_BATCH,
    read_table_stream,
    run_stream,
)
from offblock.streaming.sinks import BATCH_ID_COLUMN, MergedTable, date_partition
from offblock.workspace import Workspace

log = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_clean_monthly_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    years: Iterable[int] = YEARS,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Clean monthly CSV files as they arrive in a directory and append them to `cleaned_data`.

    Dataset-wide null ratios are not available in a stream, so exactly the core columns are kept.
    Only file paths are streamed, so each file can be parsed with its own header. Each file is
    processed once and must be fully written by the time it appears under its final name.
    """
    workspace = Workspace.at(spark, root)
    if any(
        not name.startswith(f"{BATCH_ID_COLUMN}=")
        for name in files.list_names(spark, workspace.cleaned)
    ):
        raise ValueError(
            f"{workspace.cleaned} was written by a batch job; give the stream its own root"
        )
    expected_names = expected_files(years)
    parser_session = parsing_session(spark)

    def inspect_file(path: str) -> CsvFile:
        is_part_file = basename(path) not in expected_names
        return CsvFile(
            basename(dirname(path) if is_part_file else path),
            path,
            files.read_first_line(spark, path),
            is_part_file,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        csv_files = map_concurrently(
            spark, inspect_file, sorted(row["path"] for row in batch_df.collect())
        )
        for name in sorted({file.name for file in csv_files if file.is_empty}):
            log.warning("Skipping %s: the file is empty", name)
        if non_empty_files := [file for file in csv_files if not file.is_empty]:
            airlines_df = read_lookup_csv(spark, join(data_dir, LOOKUP_FILE))
            raw_df = conform_to_schema(
                read_deliveries(parser_session, non_empty_files, allow_missing=True),
                RECORD_TYPES,
            )
            complete_df = drop_incomplete_rows(
                with_airline_name(raw_df, airlines_df).select(*CORE_COLUMNS, "Airline")
            )
            write_parquet(
                with_formatted_times(complete_df),
                join(workspace.cleaned, f"{BATCH_ID_COLUMN}={batch_id}"),
            )

    paths_df = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(join(data_dir, "{" + ",".join(expected_names) + "}"))
        .select("path")
    )
    run_stream(
        paths_df,
        process_batch,
        workspace.path("checkpoints", "cleaned_data"),
        every=trigger_interval,
    )
    return read_or_empty(spark, workspace.cleaned, CLEANED_TYPES)


def stream_null_profile(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain running null and NaN counts per column in `null_profile`, and flag sparse columns.

    The streaming state is a single row of counters.
    """
    workspace = Workspace.at(spark, root)
    output_path = workspace.path("null_profile")
    counters = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("null_count"),
            (
                F.count_if(F.isnan(name))
                if dtype == "double"
                else F.lit(0).cast("bigint")
            ).alias("nan_count"),
        )
        for name, dtype in FLIGHT_TYPES.items()
    )
    flights_df = read_table_stream(
        spark, data_dir, "flights", FLIGHT_TYPES, files_per_batch
    )
    totals_df = flights_df.agg(F.array(*counters).alias("columns"))
    profile_df = totals_df.select(F.inline("columns")).withColumn("sparse", is_sparse())

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_parquet(batch_df, output_path)

    run_stream(
        profile_df,
        process_batch,
        workspace.path("checkpoints", "null_profile"),
        "complete",
        trigger_interval,
    )
    return read_or_empty(spark, output_path, dict(profile_df.dtypes))


def stream_airport_daily_delay(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain flight, cancellation and delay statistics per origin and day in `airport_days`.

    There is no watermark because records can arrive weeks late and all must be counted. The state
    holds one small row per airport and day, so it grows with the date range, not the flight count.
    """
    workspace = Workspace.at(spark, root)
    key_columns = ["Origin", "FlightDate"]
    delay = F.when(has_usable_label(), F.col(LABEL))
    daily_stats_df = (
        read_table_stream(spark, data_dir, "flights", FLIGHT_TYPES, files_per_batch)
        .filter(F.col("Origin").isNotNull() & F.col("FlightDate").isNotNull())
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(is_cancelled()).alias("n_cancelled"),
            F.count(delay).alias("n_labelled"),
            F.count_if(is_outlier()).alias("n_outliers"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
    checkpoint_dir = workspace.path("checkpoints", "airport_days")
    table = MergedTable(
        spark,
        workspace.path("airport_days"),
        dict(daily_stats_df.dtypes),
        partition=date_partition(F.col("FlightDate"), "yyyy"),
        staging=join(checkpoint_dir, "staging"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df,
            batch_id,
            lambda existing_df, updates_df: upsert(
                existing_df, updates_df, key_columns
            ),
        )

    run_stream(
        daily_stats_df, process_batch, checkpoint_dir, "update", trigger_interval
    )
    return table.read()
