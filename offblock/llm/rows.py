"""DataFrame helpers shared by the corpus operators: row ids, intermediate tables and joins by id."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from offblock.functions.values import named
from offblock.operators.joins import broadcast_if_small
from offblock.sources import files

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a new directory on shared storage, so executor loss cannot change its rows."""
    path = path or files.new_folder_path(df.sparkSession, "corpus", _temp_dir.get())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables that `store` wrote inside the block without an explicit path."""
    with files.scratch_folder(spark, "tables") as scratch_dir:
        token = _temp_dir.set(scratch_dir)
        try:
            yield
        finally:
            _temp_dir.reset(token)


def require_integer_id(df: DataFrame, id_column: str) -> Column:
    """Return the id column cast to long and aliased as `id`. Raise TypeError if it is not an integer type."""
    if not isinstance(
        data_type := df.select(named(id_column)).schema[0].dataType, IntegralType
    ):
        raise TypeError(
            f"The ids in {id_column} must be integers, not {data_type.simpleString()}"
        )
    return named(id_column).cast("long").alias("id")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any existing columns with the same names."""
    temp_column = unique_column_name(df, "_record")
    return (
        df.withColumn(temp_column, struct_col)
        .withColumns({field: F.col(temp_column)[field] for field in fields})
        .drop(temp_column)
    )


def filter_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame, keep: bool = True
) -> DataFrame:
    """Semi-join `df` with the single-column DataFrame `ids`, or anti-join it if `keep` is false.

    The ids are broadcast if their measured size is small enough; otherwise both sides are shuffled.
    """
    join_key = unique_column_name(df, "_listed")
    ids_df = broadcast_if_small(ids.toDF(join_key))
    return df.join(
        ids_df,
        named(id_column) == F.col(join_key),
        "left_semi" if keep else "left_anti",
    )


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Deduplicate by id, keeping the row with the greatest `order_column` value. Rows with a null id are all kept.

    The duplicate check reads only the id column, and `df` is returned unchanged if it has no duplicates.
    """
    counts = (
        df.select(named(id_column).alias("id"))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .count()
    )
    duplicate_ids = counts.filter(F.col("count") > 1).select("id")
    if duplicate_ids.isEmpty():
        return df
    row = F.struct(*map(named, df.columns))
    deduplicated_df = (
        filter_by_ids(df, id_column, duplicate_ids)
        .groupBy(named(id_column).alias("id"))
        .agg(F.max_by(row, F.struct(named(order_column), F.to_json(row))).alias("row"))
    )
    return filter_by_ids(df, id_column, duplicate_ids, keep=False).union(
        deduplicated_df.select("row.*")
    )
