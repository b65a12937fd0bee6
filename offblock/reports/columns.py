"""Profiling of the raw columns to guide feature selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import (
    SCHEDULE_ROLES,
    filter_complete_flights,
    has_usable_label,
    with_schedule_features,
)
from offblock.functions.metrics import is_non_constant
from offblock.functions.values import is_finite, named
from offblock.operators.columns import stack
from offblock.schema import CORE_COLUMNS, LABEL, RECORD_TYPES
from offblock.sources.tables import read_table, create_small_table

# A HyperLogLog sketch with 2^14 buckets has a standard error below 1%.
SKETCH_LOG_BUCKETS = 14
# A quantile sketch with this accuracy has a rank error of at most 1 in 10,000.
QUANTILE_ACCURACY = 10_000


def column_cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core column's exact distinct count and top value frequency among complete flights.

    Constant and high-cardinality columns should be excluded from models. All columns are counted in
    one scan, and partial aggregation within each task keeps a dominant value from becoming a hot key.
    """
    complete_flights = filter_complete_flights(read_table(spark, data_dir, "flights"))
    stacked_values = stack(
        {"place": F.lit(index), **_typed_value_columns(name)}
        for index, name in enumerate(CORE_COLUMNS)
    )
    cardinalities = (
        complete_flights.select(stacked_values)
        .groupBy("place", "text", "whole", "real")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.max("count").alias("top_count"),
        )
    )
    column_lookup = create_small_table(
        spark, enumerate(CORE_COLUMNS), {"place": "int", "column_name": "string"}
    )
    return (
        column_lookup.join(cardinalities, "place", "left")
        .drop("place")
        .fillna(0)
        .withColumn("is_constant", F.col("n_distinct") == 1)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's distinct count, for sizing one-hot vectors and tree bins.

    Only one fixed-size sketch per column and task is shuffled.
    """
    flights = read_table(spark, data_dir, "flights")
    # Hash the values first, because HLL sketches support few types and ignore empty strings.
    hashes = flights.withColumns(
        {
            name: F.when(named(name).isNotNull(), F.xxhash64(named(name)))
            for name in flights.columns
        }
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("n_present"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(named(name), SKETCH_LOG_BUCKETS)
            ).alias("approx_distinct"),
        )
        for name in flights.columns
    )
    return hashes.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's Pearson correlation with the delay, to detect target leakage.

    Each correlation uses only the rows where that column is finite, and is null if either variable
    is constant. ID columns, which are the bigint columns, are excluded.
    """
    flights = read_table(spark, data_dir, "flights").filter(has_usable_label())
    numeric_columns = [
        name
        for name, dtype in flights.dtypes
        if dtype in ("int", "double") and name != LABEL
    ]
    stacked_values = stack(
        {"place": F.lit(index), "x": named(name).cast("double")}
        for index, name in enumerate(numeric_columns)
    )
    x, y = F.col("x"), F.col(LABEL)
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    correlations = (
        flights.select(y, stacked_values)
        .filter(is_finite(x))
        .groupBy("place")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(is_non_constant(x) & is_non_constant(y), pearson).alias(
                "correlation"
            ),
        )
    )
    column_lookup = create_small_table(
        spark, enumerate(numeric_columns), {"place": "int", "column_name": "string"}
    )
    return (
        column_lookup.join(correlations, "place", "left")
        .drop("place")
        .fillna({"n_pairs": 0})
    )


def approx_feature_bin_edges(
    spark: SparkSession, data_dir: str, bins: int = 400
) -> DataFrame:
    """Estimate equal-frequency bin edges for each continuous feature."""
    flights = with_schedule_features(read_table(spark, data_dir, "flights"))
    quantiles = [k / bins for k in range(1, bins)]

    def estimate_edges(name: str) -> Column:
        value = F.when(is_finite(F.col(name)), F.col(name))
        edges = F.percentile_approx(value, quantiles, QUANTILE_ACCURACY)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n_values"),
            edges.alias("edges"),
        )

    return (
        flights.agg(
            F.array(*map(estimate_edges, SCHEDULE_ROLES.continuous)).alias("features")
        )
        .select(F.inline("features"))
        .select("feature", "n_values", F.posexplode("edges").alias("place", "edge"))
        .select("feature", (F.col("place") + 1).alias("k"), "n_values", "edge")
    )


def _typed_value_columns(name: str) -> dict[str, Column]:
    # Put each value in the column for its type so that mixed types can share one groupBy. This is
    # exact and much cheaper than casting every value to a string.
    defaults = {"text": F.lit(""), "whole": F.lit(0).cast("bigint"), "real": F.lit(0.0)}
    dtype = RECORD_TYPES[name]
    if dtype == "string":
        return defaults | {"text": F.col(name)}
    if dtype == "double":
        return defaults | {"real": F.col(name)}
    return defaults | {
        "whole": (F.unix_date(name) if dtype == "date" else F.col(name)).cast("bigint")
    }
