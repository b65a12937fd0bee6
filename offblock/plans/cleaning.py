"""Stage one: clean raw flight records and write the cleaned table.

The raw data is never shuffled and is normally scanned only once: all metrics in the stage report
are collected as observations during the write.
"""

import logging
from collections.abc import Iterable, Sequence
from posixpath import join

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offblock.flights import with_airline_name
from offblock.functions.clock import hhmm_hour, hhmm_to_clock, time_of_day
from offblock.functions.values import named
from offblock.operators.columns import (
    conform_to_schema,
    drop_columns,
    normalize_names,
    existing_columns,
)
from offblock.operators.nulls import (
    NullProfile,
    drop_incomplete_rows,
    drop_incomplete_rows_by_source,
    drop_sparse_columns,
)
from offblock.schema import (
    CAUSE_COLUMNS,
    CLEANED_TYPES,
    CLOCK_COLUMNS,
    FLIGHT_ID,
    FLIGHT_TYPES,
    RARE_COLUMNS,
    REDUNDANT_COLUMNS,
)
from offblock.sessions import parsing_session
from offblock.sources.csv_files import ABSENT_COLUMNS, read_lookup_csv
from offblock.sources.deliveries import (
    LOOKUP_FILE,
    YEARS,
    DeliveryLines,
    list_delivery_files,
    expected_files,
    find_deliveries,
    read_deliveries,
)
from offblock.sources.inference import (
    column_presence,
    count_value_types,
    file_types,
    reconcile_types,
)
from offblock.sources.tables import (
    materialized,
    read_parquet,
    table_path,
    write_parquet,
)
from offblock.workspace import Stage, Workspace

log = logging.getLogger(__name__)

CLEANING_STAGE = "clean"


def with_formatted_times(flights: DataFrame) -> DataFrame:
    """Format the four time columns as HH:MM, and add the `time_of_day` of the actual departure."""
    time_columns = existing_columns(flights, CLOCK_COLUMNS)
    hour = (
        hhmm_hour(F.col("DepTime"))
        if "DepTime" in time_columns
        else F.lit(None).cast("int")
    )
    return flights.withColumn("time_of_day", time_of_day(hour)).withColumns(
        {name: hhmm_to_clock(F.col(name)) for name in time_columns}
    )


def clean(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    """Join airline names, drop sparse and unneeded columns, drop incomplete rows, and format times.

    Sparse columns must be dropped first, or their nulls would eliminate nearly every row.
    """
    return build_cleaning_steps(raw, airlines)["cleaned"]


def build_cleaning_steps(raw: DataFrame, airlines: DataFrame) -> dict[str, DataFrame]:
    """Return the DataFrame at each step of `clean`, in order.

    `named` adds airline names and drops redundant columns; `dense` also drops sparse columns.
    """
    with_names = _prepare_flights(normalize_names(raw, FLIGHT_TYPES), airlines)
    dense = drop_sparse_columns(with_names)
    return {
        "raw": raw,
        "named": with_names,
        "dense": dense,
        "cleaned": _clean_rows(dense),
    }


def null_profile(raw: DataFrame, airlines: DataFrame) -> NullProfile:
    """Compute the null profile that `clean` uses to identify sparse columns."""
    return NullProfile.of(
        _prepare_flights(normalize_names(raw, FLIGHT_TYPES), airlines)
    )


def clean_subset(
    raw: DataFrame, airlines: DataFrame, sparse: Sequence[str]
) -> DataFrame:
    """Clean a subset of flights as `clean` would, using the full table's sparse columns."""
    return _clean_rows(
        _prepare_flights(normalize_names(raw, FLIGHT_TYPES), airlines).drop(*sparse)
    )


def write_cleaned_table(
    workspace: Workspace, raw: DataFrame, airlines: DataFrame
) -> dict:
    """Overwrite the cleaned table with the output of `clean`, and report its shape and null statistics.

    The sparse columns are known only after a full scan, but nearly always match `RARE_COLUMNS`. The
    table is written optimistically on that assumption while nulls are counted, and is rewritten only
    if the counts contradict it.
    """
    raw = normalize_names(raw, FLIGHT_TYPES)
    expected_sparse = existing_columns(raw, RARE_COLUMNS)
    report = _clean_and_write(workspace, raw, airlines, expected_sparse)
    if set(report["sparse_columns"]).difference(CAUSE_COLUMNS) != set(expected_sparse):
        log.info(
            "The sparse columns are %s and not the usual ones; writing again",
            report["sparse_columns"],
        )
        report = _clean_and_write(workspace, raw, airlines, report["sparse_columns"])
    log.info(
        "Read %(n_raw)d rows, and dropped the sparse columns %(sparse_columns)s", report
    )
    _log_nulls("before", report["null_pct_before"])
    _log_nulls("after", report["null_pct_after"])
    log.info("Wrote %(n_clean)d cleaned rows; %(n_columns)d columns remain", report)
    return report


def build_parquet_cleaning_stage(workspace: Workspace, data_dir: str) -> Stage:
    """Build the stage that `clean_parquet_stage` runs."""
    return _build_cleaning_stage(
        workspace,
        [table_path(data_dir, name) for name in ("flights", "airlines")],
        "tables",
    )


def clean_parquet_stage(
    workspace: Workspace, data_dir: str, resume: bool = False
) -> dict:
    """Run the cleaning stage on the `flights` and `airlines` tables in `data_dir`."""
    stage = build_parquet_cleaning_stage(workspace, data_dir)

    def run_stage() -> dict:
        flights, airlines = (
            read_parquet(workspace.spark, path) for path in stage.inputs
        )
        return write_cleaned_table(workspace, flights, airlines)

    return stage.run(run_stage, resume)


def clean_csv_stage(
    workspace: Workspace,
    data_dir: str,
    years: Iterable[int] = YEARS,
    skip_unreadable: bool = False,
    resume: bool = False,
) -> dict:
    """Clean the monthly CSV files of a folder, with the `Airlines.csv` that lies beside them.

    Missing and empty months are reported and skipped. It is an error if no month loads, if the
    months differ in their columns, or if the lookup is missing.
    """
    spark = workspace.spark
    file_names = list(expected_files(years))

    def run_stage() -> dict:
        airlines = read_lookup_csv(spark, join(data_dir, LOOKUP_FILE))
        found, skipped = find_deliveries(spark, data_dir, file_names, skip_unreadable)
        raw = read_deliveries(parsing_session(spark), found)
        return write_cleaned_table(workspace, raw, airlines) | {
            "skipped_files": skipped
        }

    return _build_cleaning_stage(
        workspace, [join(data_dir, name) for name in (*file_names, LOOKUP_FILE)], "csv"
    ).run(run_stage, resume)


def clean_inferred_stage(
    workspace: Workspace, data_dir: str, resume: bool = False
) -> dict:
    """Run the cleaning stage on all monthly CSV files in `data_dir`, for any year, inferring the schema.

    An extra pass infers each file's types, writes them to `file_types`, and reconciles them to one
    type per column. A column missing from some files is null in their rows, and is dropped if that
    makes it sparse. Otherwise those nulls are allowed, but a row is still dropped for a null in a column
    that its source file has. `column_presence` counts both kinds of null per file and column.
    """
    spark = workspace.spark
    file_names = list_delivery_files(spark, data_dir)

    def run_stage() -> dict:
        airlines = read_lookup_csv(spark, join(data_dir, LOOKUP_FILE))
        found, skipped = find_deliveries(spark, data_dir, file_names)
        lines = DeliveryLines.from_files(spark, found)
        with materialized(count_value_types(lines)) as type_counts:
            write_parquet(file_types(type_counts), workspace.path("file_types"))
            write_parquet(
                column_presence(lines, type_counts), workspace.path("column_presence")
            )
            types = reconcile_types(type_counts)
        raw = read_deliveries(parsing_session(spark), found, types, allow_missing=True)
        return write_cleaned_table(workspace, raw, airlines) | {
            "skipped_files": skipped,
            "types": types,
        }

    inputs = [join(data_dir, name) for name in (*file_names, LOOKUP_FILE)]
    return _build_cleaning_stage(workspace, inputs, "inferred").run(run_stage, resume)


def read_cleaned(workspace: Workspace) -> DataFrame:
    """Read the cleaned table. The cleaning stage must have finished."""
    workspace.require_finished(CLEANING_STAGE)
    return read_parquet(workspace.spark, workspace.cleaned)


def clean_flights(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean Parquet flight records and write them to `cleaned_data`.

    The result has the standard cleaned schema; columns dropped as sparse are null.
    """
    workspace = Workspace.at(spark, root)
    clean_parquet_stage(workspace, data_dir)
    return conform_to_schema(
        read_cleaned(workspace), {FLIGHT_ID: "bigint", **CLEANED_TYPES}
    )


def clean_monthly_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean a directory of monthly CSV files and write the records to `cleaned_data`.

    The result has the standard cleaned schema; columns dropped as sparse are null.
    """
    workspace = Workspace.at(spark, root)
    clean_csv_stage(workspace, data_dir)
    return conform_to_schema(read_cleaned(workspace), CLEANED_TYPES)


def _prepare_flights(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    return drop_columns(with_airline_name(raw, airlines), REDUNDANT_COLUMNS)


def _clean_rows(dense: DataFrame) -> DataFrame:
    flights = drop_columns(dense, CAUSE_COLUMNS)
    if ABSENT_COLUMNS not in flights.columns:
        return with_formatted_times(drop_incomplete_rows(flights))
    # Airline names are looked up by carrier code, so treat them as absent if a file has no code column.
    absent = named(ABSENT_COLUMNS)
    all_absent = F.when(
        F.array_contains(absent, "operating_airline"), F.array_append(absent, "airline")
    ).otherwise(absent)
    return with_formatted_times(
        drop_incomplete_rows_by_source(
            flights.withColumn(ABSENT_COLUMNS, all_absent), ABSENT_COLUMNS
        )
    )


def _clean_and_write(
    workspace: Workspace,
    raw: DataFrame,
    airlines: DataFrame,
    columns_to_drop: Sequence[str],
) -> dict:
    raw_metrics = Observation()
    joined_metrics = Observation()
    cleaned_metrics = Observation()
    flights = _prepare_flights(
        raw.observe(raw_metrics, F.count("*").alias("n_rows")), airlines
    )
    columns = flights.drop(ABSENT_COLUMNS).columns
    cleaned = _clean_rows(
        flights.observe(joined_metrics, *NullProfile.aggregates(columns)).drop(
            *columns_to_drop
        )
    )
    write_parquet(
        cleaned.observe(cleaned_metrics, *NullProfile.aggregates(cleaned.columns)),
        workspace.cleaned,
    )

    before = NullProfile.from_aggregates(columns, joined_metrics.get)
    after = NullProfile.from_aggregates(cleaned.columns, cleaned_metrics.get)
    sparse = before.sparse_columns()
    return {
        "n_raw": raw_metrics.get["n_rows"],
        "n_joined": before.n_rows,
        "n_clean": after.n_rows,
        "n_columns": len(cleaned.columns),
        "sparse_columns": sparse,
        "null_counts": before.nulls,
        "null_pct_before": before.percentages(
            [name for name in columns if name not in sparse]
        ),
        "null_pct_after": after.percentages(cleaned.columns),
    }


def _build_cleaning_stage(
    workspace: Workspace, inputs: Sequence[str], source: str
) -> Stage:
    return Stage(
        workspace, CLEANING_STAGE, inputs, [workspace.cleaned], {"source": source}
    )


def _log_nulls(phase: str, percentages: dict[str, float]) -> None:
    summary = ", ".join(f"{name} {pct:.2f}%" for name, pct in percentages.items())
    log.info("Nulls %s dropping rows: %s", phase, summary or "none")
