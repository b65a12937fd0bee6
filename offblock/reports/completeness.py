"""Reports on missing values and the rows and columns that cleaning drops because of them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.flights import (
    MAX_DELAY_MINUTES,
    is_cancelled,
    missing_core_columns,
    with_airline_name,
)
from offblock.operators import nulls
from offblock.operators.columns import drop_columns, union_by_name
from offblock.plans.cleaning import build_cleaning_steps
from offblock.schema import FLIGHT_ID, LABEL, REDUNDANT_COLUMNS
from offblock.sources.tables import read_table


def sparse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls after the airline join and flag the columns that cleaning drops as sparse."""
    return nulls.null_counts(_read_flights_with_airline(spark, data_dir)).withColumn(
        "dropped", nulls.is_sparse()
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null percentages that remain after dropping sparse and redundant columns.

    These nulls are either in the delay cause columns or cause cleaning to drop the whole row.
    """
    remaining = drop_columns(
        _read_flights_with_airline(spark, data_dir), REDUNDANT_COLUMNS
    )
    return nulls.null_report(remaining).filter(~nulls.is_sparse()).drop("n_rows")


def null_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's monthly and overall null rates, to detect columns that stop being populated."""
    flights = read_table(spark, data_dir, "flights").drop(FLIGHT_ID)
    column_window = Window.partitionBy("column_name")
    return nulls.null_counts(flights, by=["Year", "Month"]).withColumns(
        {
            "null_share": nulls.null_share(),
            "overall_share": F.sum("null_count").over(column_window)
            / F.sum("n_rows").over(column_window),
            "sparse": nulls.is_sparse(),
        }
    )


def dropped_row_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that cleaning drops for each combination of missing core columns."""
    flights = read_table(spark, data_dir, "flights")
    return (
        flights.groupBy(missing_core_columns().alias("pattern"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(is_cancelled()).alias("n_cancelled"),
        )
        .filter(F.col("pattern") != "")
        .select(
            "pattern",
            F.size(F.split("pattern", ",")).alias("n_missing"),
            "n_flights",
            "n_cancelled",
            (F.col("n_flights") / flights.agg(F.count("*")).scalar()).alias("share"),
        )
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts: raw, after the airline join's fan-out, dropped by reason, and kept.

    Flights are pre-aggregated by month, carrier and cleaning status, so only counts are joined to the lookup.
    """
    cleaning_status = (
        F.when(
            missing_core_columns() != "",
            F.when(is_cancelled(), "cancelled").otherwise("incomplete"),
        )
        .when(F.col(LABEL) > MAX_DELAY_MINUTES, "outliers")
        .otherwise("kept")
    )
    flight_counts = (
        read_table(spark, data_dir, "flights")
        .groupBy(
            "Year",
            "Month",
            F.col("Operating_Airline").alias("Code"),
            cleaning_status.alias("fate"),
        )
        .agg(F.count("*").alias("n"))
    )
    lookup_counts = (
        read_table(spark, data_dir, "airlines")
        .groupBy("Code")
        .agg(F.count("*").alias("copies"), F.count("Description").alias("named"))
    )

    def count_rows(rows_per_flight: Column) -> Column:
        return F.sum(F.col("n") * rows_per_flight)

    return (
        flight_counts.join(lookup_counts, "Code", "left")
        .fillna({"copies": 1, "named": 0})
        .groupBy("Year", "Month")
        .agg(
            F.sum("n").alias("n_raw"),
            count_rows(F.col("copies")).alias("n_joined"),
            count_rows(F.col("copies") - F.col("named")).alias("n_no_airline"),
            *(
                count_rows(
                    F.when(F.col("fate") == status, F.col("named")).otherwise(0)
                ).alias(f"n_{status}")
                for status in ("cancelled", "incomplete", "outliers", "kept")
            ),
        )
    )


def cleaning_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after each cleaning step. This is a dry run that writes nothing."""
    steps = build_cleaning_steps(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines")
    )
    return union_by_name(
        [
            nulls.table_shape(df).select(
                F.lit(step_number).alias("place"), F.lit(step_name).alias("step"), "*"
            )
            for step_number, (step_name, df) in enumerate(steps.items(), 1)
        ]
    )


def _read_flights_with_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_airline_name(
        read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airlines")
    )
