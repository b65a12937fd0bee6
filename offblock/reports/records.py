"""Individual cleaning steps applied to all raw records, and checks for data quality issues they miss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import with_airline_name
from offblock.functions.clock import hhmm_hour
from offblock.functions.values import named
from offblock.plans.cleaning import with_formatted_times
from offblock.schema import CLOCK_COLUMNS, FLIGHT_ID
from offblock.sources.tables import read_table

# Records that match on these columns describe the same flight.
FLIGHT_NATURAL_KEY = (
    "FlightDate",
    "Operating_Airline",
    "Flight_Number_Operating_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
)


def join_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join flights to airline names; unknown codes get null and duplicate lookup codes duplicate rows."""
    flights = read_table(spark, data_dir, "flights").select(
        FLIGHT_ID, "FlightDate", "Operating_Airline"
    )
    return with_airline_name(flights, read_table(spark, data_dir, "airlines"))


def airline_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each operating carrier code for lookup problems that would drop or duplicate its flights.

    An unmatched code gets a `suggested_code` if it matches after ignoring case and surrounding spaces.
    """
    code = F.col("Operating_Airline")
    airlines = read_table(spark, data_dir, "airlines")
    flight_counts = (
        read_table(spark, data_dir, "flights")
        .groupBy(code)
        .agg(F.count("*").alias("n_flights"))
    )
    match_counts = airlines.groupBy(F.col("Code").alias("Operating_Airline")).agg(
        F.count("*").alias("n_matches"),
        F.count_distinct("Description").alias("n_names"),
    )
    normalized_codes = airlines.groupBy(
        _normalize_code(F.col("Code")).alias("loose")
    ).agg(F.min("Code").alias("lookalike"))
    status = (
        F.when(code.isNull(), "no_code")
        .when(F.col("n_matches") == 0, "unmatched")
        .when(F.col("n_names") == 0, "unnamed")
        .when(F.col("n_matches") > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        flight_counts.join(match_counts, "Operating_Airline", "left")
        .fillna(0)
        .join(normalized_codes, _normalize_code(code) == F.col("loose"), "left")
        .withColumn("status", status)
        .withColumn(
            "suggested_code", F.when(F.col("status") == "unmatched", F.col("lookalike"))
        )
        .drop("loose", "lookalike")
    )


def format_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw flight's four time columns as HH:MM and add its departure hour and time of day."""
    hour = hhmm_hour(F.col("DepTime")).alias("flight_hour")
    return with_formatted_times(
        read_table(spark, data_dir, "flights").select(FLIGHT_ID, *CLOCK_COLUMNS, hour)
    )


def repeated_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that were delivered more than once; `n_versions` above 1 means the copies conflict.

    Versions are told apart by 96 bits of hash, so the wide rows are never shuffled.
    """
    flights = read_table(spark, data_dir, "flights")
    value_cols = [
        named(name)
        for name in flights.columns
        if name not in (FLIGHT_ID, *FLIGHT_NATURAL_KEY)
    ]
    # Spark's hash functions skip nulls, so hash the null mask as well.
    row_hashes = (
        F.xxhash64(*value_cols),
        F.hash(*value_cols),
        F.xxhash64(*(col.isNull() for col in value_cols)),
    )
    versions = flights.groupBy(*FLIGHT_NATURAL_KEY, *row_hashes).agg(
        F.min(FLIGHT_ID).alias("first"),
        F.max(FLIGHT_ID).alias("last"),
        F.count("*").alias("n"),
    )
    return (
        versions.groupBy(*FLIGHT_NATURAL_KEY)
        .agg(
            F.min("first").alias("first_flight_id"),
            F.max("last").alias("last_flight_id"),
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_versions"),
        )
        .filter(F.col("n_records") > 1)
        .select(
            "first_flight_id",
            *FLIGHT_NATURAL_KEY,
            "last_flight_id",
            "n_records",
            "n_versions"
        )
    )


def _normalize_code(code: Column) -> Column:
    return F.upper(F.trim(code))
