"""Helpers for reading a table as a stream and running a `foreachBatch` query."""

from collections.abc import Callable, Mapping
from posixpath import basename, dirname, join

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.values import to_ddl
from offblock.sources import files
from offblock.sources.tables import table_path

FILES_PER_BATCH = 1000
# By default the file source ignores files more than a week older than the newest one. A late file
# that was moved into place keeps its original modification time and must still be processed.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: Mapping[str, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table in `data_dir` as a file stream with an explicit schema."""
    path = table_path(data_dir, table_name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The table {path} is missing")
    if not files.is_folder(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = join(dirname(path), f"{{{basename(path)}}}")
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(path)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch and its ID until all available data is processed.

    After a restart Spark replays the last batch with the same ID, so `process_batch` must be
    idempotent. If `every` is set, it is used as the trigger interval and the query runs until the
    application exits.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", join(checkpoint_dir, "progress")
    )
    query = writer.foreachBatch(process_cached_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
