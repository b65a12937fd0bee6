"""Evaluation of production models by comparing their logged predictions with actual delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import has_usable_label, is_late
from offblock.functions.metrics import (
    error_metrics,
    mean_absolute_error,
    root_mean_squared_error,
)
from offblock.functions.values import is_finite, fraction_where
from offblock.operators.columns import stack
from offblock.operators.ranking import latest_per_key, top_per_group, with_positions
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.tables import read_table


def join_forecasts_to_actuals(
    forecasts: DataFrame, flights: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join each model's latest `prediction` for a flight to that flight's actual delay and `extra_columns`.

    A non-finite latest prediction is dropped, with no fallback to an earlier one. Predictions for
    unknown flights or flights without a usable label are also dropped.
    """
    latest_forecasts = latest_per_key(
        forecasts, [FLIGHT_ID, "model"], ["scored_at", "forecast_id"]
    )
    predictions = latest_forecasts.filter(is_finite(F.col("prediction"))).select(
        FLIGHT_ID, "model", "prediction"
    )
    return predictions.join(
        flights.filter(has_usable_label()).select(FLIGHT_ID, LABEL, *extra_columns),
        FLIGHT_ID,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five regression metrics for each model's logged predictions."""
    metrics = error_metrics(F.col(LABEL), F.col("prediction"))
    return (
        _read_forecast_pairs(spark, data_dir)
        .groupBy("model")
        .agg(F.count("*").alias("n_pairs"), *metrics)
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by carrier, by origin and by month, to find underperforming segments."""
    segments = {
        "airline": F.col("Operating_Airline"),
        "origin": F.col("Origin"),
        "month": F.substring_index(F.col("FlightDate").cast("string"), "-", 2),
    }
    stacked_segments = stack(
        {"dimension": F.lit(name), "segment": value} for name, value in segments.items()
    )
    delay = F.col(LABEL)
    prediction = F.col("prediction")
    return (
        _read_forecast_pairs(
            spark, data_dir, ["Operating_Airline", "Origin", "FlightDate"]
        )
        .select("model", delay, prediction, stacked_segments)
        .groupBy("model", "dimension", "segment")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(delay).alias("mean_delay"),
            F.avg(prediction).alias("mean_prediction"),
            mean_absolute_error(delay, prediction).alias("mae"),
            root_mean_squared_error(delay, prediction).alias("rmse"),
        )
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual delay within each decile of each model's predictions.

    The deciles are exact, even though each model's rows are sorted across multiple partitions.
    """
    ranked = with_positions(
        _read_forecast_pairs(spark, data_dir), ["model"], ["prediction", FLIGHT_ID]
    )
    decile = F.expr("10 * (position - 1) div group_size + 1").cast("int")
    return ranked.groupBy("model", decile.alias("decile")).agg(
        F.count("*").alias("n_pairs"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(LABEL).alias("mean_delay"),
        fraction_where(is_late()).alias("late_share"),
    )


def worst_forecast_misses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` predictions with the largest absolute error per model and origin, for error analysis."""
    pairs = _read_forecast_pairs(spark, data_dir, ["Origin", "FlightDate"]).withColumn(
        "abs_error", _absolute_error()
    )
    top_errors = top_per_group(
        pairs,
        ["model", "Origin"],
        [F.desc("abs_error"), F.asc(FLIGHT_ID)],
        k,
        "miss_rank",
    )
    return top_errors.select(
        "model",
        "Origin",
        "miss_rank",
        FLIGHT_ID,
        "FlightDate",
        LABEL,
        "prediction",
        "abs_error",
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the flights that both predicted.

    Each flight's errors are collected into an array, one per model, then exploded to one row per model pair.
    """
    model_error = F.struct("model", _absolute_error().alias("error"))
    errors_by_flight = (
        _read_forecast_pairs(spark, data_dir)
        .groupBy(FLIGHT_ID)
        .agg(F.sort_array(F.collect_list(model_error)).alias("entries"))
    )
    exploded_errors = errors_by_flight.select(
        "entries", F.posexplode("entries").alias("place", "a")
    )
    model_pairs = exploded_errors.select(
        "a",
        F.explode(F.slice("entries", F.col("place") + 2, F.size("entries"))).alias("b"),
    )
    error_a = F.col("a.error")
    error_b = F.col("b.error")
    return model_pairs.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
    ).agg(
        F.count("*").alias("n_flights"),
        F.count_if(error_a < error_b).alias("wins_a"),
        F.count_if(error_a > error_b).alias("wins_b"),
        F.count_if(error_a == error_b).alias("ties"),
        F.avg(error_a).alias("mae_a"),
        F.avg(error_b).alias("mae_b"),
    )


def _read_forecast_pairs(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    forecasts, flights = (
        read_table(spark, data_dir, name) for name in ("forecast_log", "flights")
    )
    return join_forecasts_to_actuals(forecasts, flights, extra_columns)


def _absolute_error() -> Column:
    return F.abs(F.col("prediction") - F.col(LABEL))
