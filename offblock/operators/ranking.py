"""Skew-tolerant ranking within groups: no task has to hold an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.sources.tables import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to the `order` columns.

    Partial aggregation reduces the data to one row per key and task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based row number in `rank_column`.

    Spark also applies the limit before the shuffle, so each task writes at most `k` rows per group.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= k)


def with_positions(
    df: DataFrame, group: Sequence[str], order: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add each row's exact 1-based `position` within its group, and the `group_size`.

    With `weight`, each row counts as that many rows and its position is the cumulative weight.

    A window partitioned by group would sort each group in a single task. Instead, rows are split into
    range partitions of similar size regardless of group skew, and each partition is numbered separately,
    offset by the group's total in earlier partitions. Range boundaries come from sampling, so the
    partitioned data is materialized first.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_slice", F.struct(*group, "_range"))
    row_weight = F.col(weight) if weight else F.lit(1)

    group_window = Window.partitionBy(*(F.col("_slice")[name] for name in group))
    running_total = F.sum("_size").over(group_window.orderBy(F.col("_slice")["_range"]))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(row_weight).alias("_size"))
        .select(
            "_slice",
            (running_total - F.col("_size")).alias("_start"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )

    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, "_slice")
        .withColumn("position", F.col("_start") + F.sum(row_weight).over(slice_window))
        .drop("_slice", "_range", "_start")
    )


def value_at_position(value: str, position: Column) -> Column:
    """Aggregate the output of `with_positions` to the value at a 1-based position in ascending order.

    Fractional positions are rounded up.
    """
    return F.min(F.when(F.col("position") >= position, F.col(value)))
