"""Feature drift between a model's training data and its scoring inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import (
    SCHEDULE_ROLES,
    select_training_examples,
    deduplicate_schedule,
    with_schedule_features,
)
from offblock.functions.values import is_finite, named
from offblock.models.roles import FeatureRoles
from offblock.operators.columns import stack
from offblock.operators.ranking import with_positions
from offblock.sources.tables import materialize, read_table, create_small_table


def compute_distribution_shift(
    reference_df: DataFrame, current_df: DataFrame, roles: FeatureRoles
) -> DataFrame:
    """Return one row per feature with the `distance`, from 0 to 1, between its two distributions.

    Categorical features use the total variation distance and continuous features the Kolmogorov-Smirnov
    statistic. Both are exact, and null if either side has no values. Null and non-finite values are
    excluded; `n_missing` counts those in `current_df`.

    Each input is scanned once, and only per-value counts are shuffled. Cumulative sums for continuous
    features are range-partitioned, so no single task has to hold all of a feature's values.
    """
    value_counts = materialize(
        _unpivot_features(reference_df, roles, is_past=True)
        .unionByName(_unpivot_features(current_df, roles, is_past=False))
        .groupBy("feature", "category", "number")
        .agg(
            F.count_if("is_past").alias("past"),
            F.count_if(~F.col("is_past")).alias("planned"),
        )
    )
    has_value = F.col("category").isNotNull() | F.col("number").isNotNull()
    totals = value_counts.groupBy("feature").agg(
        F.sum(F.when(has_value, F.col("past"))).alias("n_examples"),
        F.sum(F.when(has_value, F.col("planned"))).alias("n_planned"),
        F.sum(F.when(~has_value, F.col("planned"))).alias("n_missing"),
    )
    freq_diff = F.try_divide("past", "n_examples") - F.try_divide(
        "planned", "n_planned"
    )
    freq_diffs = value_counts.join(F.broadcast(totals), "feature").select(
        "feature", "category", "number", freq_diff.alias("gap")
    )
    tv_distances = (
        freq_diffs.filter(F.col("category").isNotNull())
        .groupBy("feature")
        .agg(F.sum(F.abs("gap")) / 2)
    )
    cdf_diffs = with_positions(
        freq_diffs.filter(F.col("number").isNotNull()),
        ["feature"],
        ["number"],
        weight="gap",
    )
    ks_statistics = cdf_diffs.groupBy("feature").agg(F.max(F.abs("position")))
    distances = tv_distances.union(ks_statistics).toDF("feature", "distance")

    feature_types = [
        (name, "categorical" if name in roles.categorical else "continuous")
        for name in roles.features
    ]
    return (
        create_small_table(
            reference_df.sparkSession,
            feature_types,
            {"feature": "string", "kind": "string"},
        )
        .join(F.broadcast(totals), "feature", "left")
        .join(F.broadcast(distances), "feature", "left")
        .fillna(0, ["n_examples", "n_planned", "n_missing"])
        # Clamp to 1, since floating-point rounding can push a sum of frequencies slightly above it.
        .withColumn(
            "distance", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance"))
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between historical flights and the upcoming schedule."""
    scheduled_flights = deduplicate_schedule(
        read_table(spark, data_dir, "flight_schedule"), SCHEDULE_ROLES.features
    )
    historical_flights = select_training_examples(
        read_table(spark, data_dir, "flights")
    )
    return compute_distribution_shift(
        historical_flights, with_schedule_features(scheduled_flights), SCHEDULE_ROLES
    )


def _unpivot_features(df: DataFrame, roles: FeatureRoles, is_past: bool) -> DataFrame:
    """Unpivot to one row per input row and feature, with a `category`, a finite `number`, or neither."""

    def build_feature_fields(name: str) -> dict:
        value, null = named(name), F.lit(None)
        category, number = (
            (value, null)
            if name in roles.categorical
            else (null, F.when(is_finite(value), value))
        )
        return {
            "feature": F.lit(name),
            "category": category.cast("string"),
            "number": number.cast("double"),
        }

    return df.select(
        stack(map(build_feature_fields, roles.features)),
        F.lit(is_past).alias("is_past"),
    )
