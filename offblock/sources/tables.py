"""Read and write Parquet tables, each stored in a data folder as a `<name>.parquet` file or folder."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from posixpath import join

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offblock.functions.values import to_ddl
from offblock.sources import files


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder. Raises if the table is missing."""
    return read_parquet(spark, table_path(data_dir, table_name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at a path."""
    return spark.read.parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a table, or return an empty DataFrame if the path does not exist."""
    if files.exists(spark, path):
        return (
            spark.read.schema(to_ddl(column_types)).parquet(path).select(*column_types)
        )
    return create_small_table(spark, [], column_types)


def write_parquet(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Overwrite the table at a path and return a DataFrame that reads it back.

    Each task writes its own file. `n_files` is applied with `repartition` rather than `coalesce`
    so that upstream stages keep their parallelism.
    """
    (df.repartition(n_files) if n_files else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, path: str, partition_columns: Sequence[str], keep_others: bool
) -> None:
    """Overwrite a partitioned table, or only the partitions present in `df` if `keep_others` is set.

    The rebalance hint compacts each small partition into one file while splitting large ones across tasks.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    writer = (
        df.hint("rebalance", *partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
    )
    writer.partitionBy(*partition_columns).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, so executor loss cannot change its rows."""
    return write_parquet(df, files.new_folder_path(df.sparkSession, "rows"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of the block and delete the stored data on exit."""
    with files.scratch_folder(df.sparkSession, "rows") as path:
        yield write_parquet(df, path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of metadata or model metrics via Arrow, so reading it needs no Python worker."""
    columns = list(zip(*rows)) or [()] * len(column_types)
    return spark.createDataFrame(
        pa.table(dict(zip(column_types, map(list, columns)))), to_ddl(column_types)
    )
