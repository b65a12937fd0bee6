"""Audits of the monthly CSV deliveries: file inventory, headers, column types and dates."""

from collections.abc import Iterable
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.fields import field_text, split_fields
from offblock.functions.values import is_blank
from offblock.schema import FLIGHT_ID
from offblock.sources import files
from offblock.sources.csv_files import FILE_NAME, find_loadable_files, read_csv_lines
from offblock.sources.deliveries import (
    LOOKUP_FILE,
    YEARS,
    DeliveryLines,
    expected_files,
    source_month,
    source_year,
)
from offblock.sources.inference import column_presence, count_value_types, file_types
from offblock.sources.tables import materialize, read_table, create_small_table


def monthly_file_inventory(
    spark: SparkSession, data_dir: str, years: Iterable[int] = YEARS
) -> DataFrame:
    """List each expected monthly file as `loaded`, `missing`, `empty` or `unreadable`, with its row count.

    Any other file except the airline lookup is listed as `ignored`, also with its row count.
    """
    expected = expected_files(years)
    unexpected = [
        name
        for name in files.list_names(spark, data_dir)
        if name not in (*expected, LOOKUP_FILE)
    ]
    paths = [join(data_dir, name) for name in (*expected, *unexpected)]
    loadable, skipped = find_loadable_files(spark, paths, skip_unreadable=True)
    inventory = create_small_table(
        spark,
        [
            (name, year, month, skipped.get(name, "loaded"))
            for name, (year, month) in expected.items()
        ]
        + [(name, None, None, "ignored") for name in unexpected],
        {
            FILE_NAME: "string",
            "file_year": "int",
            "file_month": "int",
            "status": "string",
        },
    )
    lines = read_csv_lines(spark, loadable)
    row_counts = lines.groupBy(FILE_NAME).agg(F.count("*").alias("n_rows"))
    return inventory.join(row_counts, FILE_NAME, "left").fillna({"n_rows": 0})


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's header fields with their normalised names and the flight columns they map to.

    `file_fits` is true if the file has exactly the flight columns, so that it can be unioned with
    the other files by name.
    """
    columns = [
        name
        for name in read_table(spark, data_dir, "flights").columns
        if name != FLIGHT_ID
    ]
    canonical_names = F.map_from_arrays(
        F.lit([name.lower() for name in columns]), F.lit(columns)
    )

    def normalize_field(field: Column) -> Column:
        stripped = F.regexp_replace(field_text(field), r"(?U)^\s+|\s+\z", "")
        name = F.replace(stripped, F.lit(" "), F.lit("_"))
        canonical_name = F.try_element_at(canonical_names, F.lower(name))
        return F.struct(
            field_text(field).alias("raw_name"),
            name.alias("name"),
            canonical_name.alias("known_as"),
        )

    n_matched = F.size(F.array_distinct(F.array_compact("fields.known_as")))
    return (
        read_table(spark, data_dir, "monthly_files")
        .filter(~is_blank(F.col("header")))
        .select(
            FILE_NAME,
            F.transform(split_fields(F.col("header")), normalize_field).alias("fields"),
        )
        .withColumn(
            "file_fits",
            (F.size("fields") == len(columns)) & (n_matched == len(columns)),
        )
        .select(
            FILE_NAME, "file_fits", F.posexplode_outer("fields").alias("place", "field")
        )
        .select(
            FILE_NAME, (F.col("place") + 1).alias("position"), "field.*", "file_fits"
        )
    )


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type in each monthly file from all its values, to detect schema drift."""
    return file_types(count_value_types(DeliveryLines.from_tables(spark, data_dir)))


def column_presence_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's absent columns and how often its other columns are empty, across all years.

    Cleaning with inferred types keeps a row if a column is absent from its file, but drops it if
    the column is present and the value is empty.
    """
    deliveries = DeliveryLines.from_tables(spark, data_dir, years=None)
    return column_presence(deliveries, materialize(count_value_types(deliveries)))


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows whose year the file name overrides or whose date is in another month."""
    row_year = F.col("Year")
    flight_date = F.col("FlightDate")
    month_start = F.make_date(source_year(), source_month(), F.lit(1))
    return (
        DeliveryLines.from_tables(spark, data_dir)
        .records(["Year", "FlightDate"])
        .groupBy(FILE_NAME)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(row_year.isNull()).alias("n_year_filled"),
            F.count_if(row_year != source_year()).alias("n_year_changed"),
            F.count_if(flight_date < month_start).alias("n_late"),
            F.count_if(flight_date > F.last_day(month_start)).alias("n_early"),
            F.max(
                F.when(flight_date < month_start, F.date_diff(month_start, flight_date))
            ).alias("max_days_late"),
        )
    )
