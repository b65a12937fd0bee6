"""Tests for generic DataFrame operators, using small tables and brute-force reference results."""

import math
import random
import threading
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from offblock.concurrency import map_concurrently
from offblock.operators import columns, joins, nulls, ranking
from offblock.sources.tables import create_small_table
from tests.tables import executed_plan, to_sorted_rows


def test_normalize_names(spark):
    df = spark.range(1).select(
        *(
            F.lit(1).alias(name)
            for name in ("Operating_Airline ", " a b", "x-y.z", "YEAR")
        )
    )
    assert columns.normalize_names(df, known=["Year"]).columns == [
        "Operating_Airline",
        "a_b",
        "x-y.z",
        "Year",
    ]


def test_column_operators_tolerate_missing_columns(spark):
    df = create_small_table(spark, [(1, 2, 3)], {"a": "int", "b.c": "int", "d": "int"})
    assert columns.select_columns(df, ["d", "absent", "b.c"]).columns == ["d", "b.c"]
    assert columns.drop_columns(df, ["A", "absent", "b.c"]).columns == ["d"]
    assert columns.rename_columns(df, {"a": "z", "absent": "y"}).columns == [
        "z",
        "b.c",
        "d",
    ]
    assert to_sorted_rows(columns.cast_to_categorical(df, ["b.c", "absent"])) == [
        (1, "2", 3)
    ]
    assert to_sorted_rows(
        columns.conform_to_schema(df, {"d": "string", "absent": "int"})
    ) == [("3", None)]


def test_union_by_name(spark):
    df = create_small_table(spark, [(1, 2)], {"a": "int", "b": "int"})
    wider_df = df.withColumn("c", F.lit(3))
    assert (
        to_sorted_rows(columns.union_by_name([df, df.select("b", "a"), df]))
        == [(1, 2)] * 3
    )
    assert to_sorted_rows(
        columns.union_by_name([df, wider_df], allow_missing=True)
    ) == [(1, 2, 3), (1, 2, None)]
    with pytest.raises(AnalysisException):
        columns.union_by_name([df, wider_df])
    with pytest.raises(ValueError):
        columns.union_by_name([])


def test_drops_only_columns_above_null_threshold(spark):
    df = spark.range(10).select(
        *(F.when(F.col("id") >= n, 1).alias(f"nulls {n}") for n in (8, 9, 10))
    )
    assert nulls.drop_sparse_columns(df).columns == ["nulls 8"]
    assert nulls.drop_sparse_columns(df.filter("false")).columns == df.columns
    assert to_sorted_rows(nulls.table_shape(df)) == [(10, 3)]


def test_nan_is_not_counted_as_null_but_makes_row_incomplete(spark):
    df = create_small_table(
        spark,
        [(1.0, ""), (math.nan, "a"), (2.0, None), (3.0, "b")],
        {"x.y": "double", "t": "string"},
    )
    assert to_sorted_rows(nulls.null_counts(df)) == [("t", 4, 1), ("x.y", 4, 0)]
    assert to_sorted_rows(nulls.null_report(df)) == [("t", 4, 1, 25.0)]
    assert to_sorted_rows(nulls.null_report(df.filter("false"))) == []
    assert to_sorted_rows(nulls.drop_incomplete_rows(df)) == [(1.0, ""), (3.0, "b")]


def test_filter_outliers(spark):
    df = create_small_table(
        spark,
        [(value,) for value in (-5.0, 600.0, 600.5, None, math.nan)],
        {"x": "double"},
    )
    assert to_sorted_rows(nulls.filter_outliers(df, "x", 600)) == [(-5.0,), (600.0,)]


@pytest.mark.parametrize(
    ("limit_bytes", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, settings, limit_bytes, join):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = create_small_table(
        spark, [("a",), ("b",), ("c",), (None,)], {"code": "string"}
    )
    lookup_df = create_small_table(
        spark,
        [("a", "A"), ("b", "B1"), ("b", "B2"), (None, "N")],
        {"code": "string", "v": "string"},
    )
    joined_df = joins.lookup_join(
        fact_df, lookup_df, "code", "code", "v", "name", limit_bytes
    )
    assert to_sorted_rows(joined_df) == [
        ("a", "A"),
        ("b", "B1"),
        ("b", "B2"),
        ("c", None),
        (None, None),
    ]
    assert join in executed_plan(joined_df)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    fact_df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("code"), F.md5(F.col("id").cast("string"))
    )
    joined_df = joins.lookup_join(
        fact_df, spark.range(1000), "code", "id", "id", "name", limit_bytes=0
    )
    assert "skew=true" in executed_plan(joined_df)


def test_upsert_replaces_whole_rows(spark):
    types = {"key": "string", "value": "int"}
    target_df = create_small_table(spark, [("a", 1), ("b", 2)], types)
    updates_df = create_small_table(spark, [("b", None), ("c", 3)], types)
    assert to_sorted_rows(joins.upsert(target_df, updates_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
    ]


def test_latest_per_key_keeps_latest_row_even_with_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tie lost"),
        ("a", 2, 2, None),
        ("b", 1, 1, "only"),
    ]
    df = create_small_table(
        spark, rows, {"key": "string", "at": "int", "id": "int", "value": "string"}
    )
    assert to_sorted_rows(ranking.latest_per_key(df, ["key"], ["at", "id"])) == [
        ("a", 2, 2, None),
        ("b", 1, 1, "only"),
    ]


@pytest.mark.parametrize("weight", [None, "n"])
def test_positions_are_exact_across_range_partitions(spark, settings, weight):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, "", "a", "b"]
    rows = [
        (
            rng.choice(groups),
            rng.choice([0.5] * 5 + [rng.random()]),
            i,
            rng.randint(1, 4),
        )
        for i in range(2000)
    ]
    df = create_small_table(
        spark, rows, {"g": "string", "x": "double", "id": "int", "n": "int"}
    )

    totals, positions = defaultdict(int), {}
    for group, _, row_id, n in sorted(rows, key=lambda row: row[1:3]):
        totals[group] += n if weight else 1
        positions[row_id] = totals[group]
    ranked_df = ranking.with_positions(df, ["g"], ["x", "id"], weight)
    assert {
        row["id"]: (row["position"], row["group_size"]) for row in ranked_df.collect()
    } == {row_id: (positions[row_id], totals[group]) for group, _, row_id, _ in rows}


def test_map_concurrently_runs_in_parallel_preserves_order_and_inherits_properties(
    spark,
):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(3, timeout=30)

    def task(item: int) -> tuple:
        start_barrier.wait()
        return item, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "delays")
    try:
        assert map_concurrently(spark, task, range(3)) == [
            (0, "delays"),
            (1, "delays"),
            (2, "delays"),
        ]
    finally:
        sc.setLocalProperty("team", None)
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda item: 1 / item, [1, 0])
