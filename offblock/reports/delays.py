"""Departure delay statistics by airline, time of day, category, airport, route and cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.flights import (
    SCHEDULE_ROLES,
    filter_complete_flights,
    has_label,
    has_usable_label,
    is_late,
    is_outlier,
    with_airline_name,
)
from offblock.functions.clock import hhmm_hour, time_of_day
from offblock.functions.values import city_name, is_finite, fraction_where
from offblock.operators.columns import stack, unpivot_categories
from offblock.operators.ranking import value_at_position, with_positions
from offblock.reports.columns import QUANTILE_ACCURACY
from offblock.schema import CAUSE_COLUMNS, LABEL
from offblock.sources.tables import read_table

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def delay_by_airline_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by airline and actual departure time of day, over the flights that cleaning keeps."""
    flights = filter_complete_flights(read_table(spark, data_dir, "flights")).filter(
        has_label()
    )
    return (
        with_airline_name(flights, read_table(spark, data_dir, "airlines"))
        .filter(F.col("Airline").isNotNull())
        .groupBy(
            "Airline", time_of_day(hhmm_hour(F.col("DepTime"))).alias("time_of_day")
        )
        .agg(
            F.count("*").alias("n_flights"),
            F.avg(LABEL).alias("mean_delay"),
            F.max(LABEL).alias("max_delay"),
            fraction_where(is_late()).alias("late_share"),
        )
    )


def delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays for each value of each categorical feature, to show which features are predictive."""
    return (
        unpivot_categories(
            _read_labeled_flights(spark, data_dir),
            SCHEDULE_ROLES.categorical,
            keep=[LABEL],
        )
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("n_flights"),
            F.avg(LABEL).alias("mean_delay"),
            F.stddev_pop(LABEL).alias("stddev_delay"),
            fraction_where(is_late()).alias("late_share"),
        )
    )


def delay_outliers_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's flight count and share of delay minutes removed by the ten-hour outlier cutoff."""
    delay = F.when(has_label(), F.col(LABEL))
    outlier_minutes = F.sum(F.when(is_outlier(), F.col(LABEL)).otherwise(0.0))
    return (
        read_table(spark, data_dir, "flights")
        .groupBy("Operating_Airline")
        .agg(
            F.count_if(delay.isNull()).alias("n_unlabelled"),
            F.count_if(has_usable_label()).alias("n_kept"),
            F.count_if(is_outlier()).alias("n_outliers"),
            outlier_minutes.alias("outlier_minutes"),
            F.when(F.sum(delay) > 0, outlier_minutes / F.sum(delay)).alias(
                "outlier_share"
            ),
            F.max(delay).alias("max_delay"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each origin's delay quantiles, including outliers, to evaluate the ten-hour cutoff.

    Only mergeable sketches are shuffled, so hub airports do not cause skew.
    """
    estimates = F.percentile_approx(
        LABEL, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "flights")
        .filter(has_label())
        .groupBy("Origin")
        .agg(F.count("*").alias("n_flights"), estimates.alias("estimates"))
        .withColumns(
            {
                name: F.col("estimates")[index]
                for index, name in enumerate(DELAY_QUANTILES)
            }
        )
        .drop("estimates")
    )


def city_pair_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and the mean, exact median and exact 90th percentile delay per city pair.

    Rows are pre-aggregated by delay and airline before sorting, so the rows sorted for a busy route
    are bounded by its distinct values rather than its flight count.
    """
    route_keys = ("origin_city", "dest_city")
    delay_counts = (
        _read_labeled_flights(spark, data_dir)
        .filter(F.col("OriginCityName").isNotNull() & F.col("DestCityName").isNotNull())
        .groupBy(
            city_name(F.col("OriginCityName")).alias("origin_city"),
            city_name(F.col("DestCityName")).alias("dest_city"),
            LABEL,
            "Operating_Airline",
        )
        .agg(F.count("*").alias("n"))
    )
    group_size = F.col("group_size")
    return (
        with_positions(
            delay_counts, route_keys, [LABEL, "Operating_Airline"], weight="n"
        )
        .groupBy(*route_keys)
        .agg(
            F.sum("n").alias("n_flights"),
            F.count_distinct("Operating_Airline").alias("n_airlines"),
            (F.sum(F.col("n") * F.col(LABEL)) / F.sum("n")).alias("mean_delay"),
            value_at_position(LABEL, group_size / 2).alias("median_delay"),
            value_at_position(LABEL, group_size * 9 / 10).alias("p90_delay"),
        )
    )


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's yearly delay minutes by the five cause columns, which cleaning drops."""
    aggregations = []
    for cause in CAUSE_COLUMNS:
        has_delay = is_finite(F.col(cause)) & (F.col(cause) > 0)
        aggregations.append(F.count_if(has_delay).alias(f"n_{cause}"))
        aggregations.append(
            F.sum(F.when(has_delay, F.col(cause)).otherwise(0.0)).alias(cause)
        )
    total_minutes = sum(map(F.col, CAUSE_COLUMNS))
    stacked_causes = stack(
        {
            "cause": F.lit(cause),
            "n_flights": F.col(f"n_{cause}"),
            "delay_minutes": F.col(cause),
            "share": F.col(cause) / total_minutes,
        }
        for cause in CAUSE_COLUMNS
    )
    return (
        read_table(spark, data_dir, "flights")
        .groupBy("Operating_Airline", "Year")
        .agg(*aggregations)
        .filter(total_minutes > 0)
        .select("Operating_Airline", "Year", stacked_causes)
    )


def time_of_day_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate scheduled and actual time of day to show target leakage: a mismatch reveals the delay."""
    scheduled_total = F.sum("n_flights").over(Window.partitionBy("scheduled_bucket"))
    return (
        _read_labeled_flights(spark, data_dir)
        .filter(F.col("CRSDepTime").isNotNull() & F.col("DepTime").isNotNull())
        .groupBy(
            time_of_day(hhmm_hour(F.col("CRSDepTime"))).alias("scheduled_bucket"),
            time_of_day(hhmm_hour(F.col("DepTime"))).alias("actual_bucket"),
        )
        .agg(F.count("*").alias("n_flights"), F.avg(LABEL).alias("mean_delay"))
        .withColumn("share", F.col("n_flights") / scheduled_total)
    )


def _read_labeled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").filter(has_usable_label())
