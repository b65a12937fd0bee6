"""Read monthly deliveries of flight records: CSV files named `Flights_<year>_<month>.csv`."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.fields import field_text, parse_field, split_fields
from offblock.functions.values import is_blank, named
from offblock.schema import RECORD_TYPES
from offblock.sources import files
from offblock.sources.csv_files import (
    FILE_NAME,
    CsvFile,
    find_loadable_files,
    parse_header,
    read_csv_files,
    read_csv_lines,
)
from offblock.sources.tables import read_table, create_small_table

YEARS = tuple(range(2018, 2023))
MONTHS = tuple(range(1, 13))
LOOKUP_FILE = "Airlines.csv"

_DELIVERY_NAME_PATTERN = re.compile(r"Flights_[0-9]{4}_([1-9]|1[0-2])\.csv")


def expected_files(
    years: Iterable[int] = YEARS, months: Sequence[int] = MONTHS
) -> dict[str, tuple[int, int]]:
    """Map each expected delivery file name to its year and month. Months are not zero-padded."""
    return {
        f"Flights_{year}_{month}.csv": (year, month)
        for year in years
        for month in months
    }


def list_delivery_files(spark: SparkSession, folder: str) -> list[str]:
    """List the file names in a folder that match the delivery naming pattern, for any year."""
    return [
        name
        for name in files.list_names(spark, folder)
        if _DELIVERY_NAME_PATTERN.fullmatch(name)
    ]


def find_deliveries(
    spark: SparkSession,
    folder: str,
    file_names: Iterable[str],
    skip_unreadable: bool = False,
) -> tuple[list[CsvFile], dict[str, str]]:
    """Return the loadable deliveries among `file_names` and the skip reason for each of the rest."""
    csv_files, skipped = find_loadable_files(
        spark, [join(folder, name) for name in file_names], skip_unreadable
    )
    if not csv_files:
        raise FileNotFoundError(f"No monthly flight file could be loaded from {folder}")
    return csv_files, skipped


def source_year() -> Column:
    """Extract the year from the row's source file name."""
    return F.substring_index(F.substring_index(FILE_NAME, "_", 2), "_", -1).cast("int")


def source_month() -> Column:
    """Extract the month from the row's source file name."""
    return F.substring_index(F.substring_index(FILE_NAME, ".", 1), "_", -1).cast("int")


def tag_source_year(df: DataFrame) -> DataFrame:
    """Set `Year` from the source file name, overwriting any existing value."""
    return df.withColumn("Year", source_year())


def read_deliveries(
    spark: SparkSession,
    csv_files: Sequence[CsvFile],
    column_types: Mapping[str, str] = RECORD_TYPES,
    allow_missing: bool = False,
) -> DataFrame:
    """Read deliveries into typed columns, taking `Year` from the file name.

    Fields that fail to parse become null. Columns without a declared type remain strings.
    `allow_missing` is passed to `read_csv_files`.
    """
    raw_df = read_csv_files(
        spark, csv_files, known=column_types, allow_missing=allow_missing
    )
    target_types = {name: column_types.get(name, "string") for name in raw_df.columns}
    parsed_columns = {
        name: parse_field(named(name), dtype)
        for name, dtype in target_types.items()
        if dtype != "string"
    }
    return tag_source_year(raw_df.withColumns(parsed_columns)).drop(FILE_NAME)


def read_monthly_csv(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] = YEARS,
    months: Sequence[int] = MONTHS,
    column_types: Mapping[str, str] = RECORD_TYPES,
) -> DataFrame:
    """Read flight records for the given years and months, skipping missing and empty files."""
    csv_files, _ = find_deliveries(spark, folder, expected_files(years, months))
    return read_deliveries(spark, csv_files, column_types)


@dataclass(frozen=True)
class DeliveryLines:
    """Deliveries as raw lines, for detecting data quality issues that a CSV reader would hide.

    `headers` maps each loaded file to its header. `lines` has the columns `line_id`, `file_name`
    and `line`, and may include blank lines and lines from files not in `headers`.
    """

    headers: Mapping[str, str]
    lines: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, years: Iterable[int] | None = YEARS
    ) -> "DeliveryLines":
        """Load from the landing tables `monthly_files` and `monthly_lines`. `years=None` selects all years."""
        file_name = F.col(FILE_NAME)
        file_filter = (
            file_name.rlike(rf"^{_DELIVERY_NAME_PATTERN.pattern}\z")
            if years is None
            else file_name.isin(*expected_files(years))
        )
        files_df = read_table(spark, data_dir, "monthly_files").filter(
            file_filter & ~is_blank(F.col("header"))
        )
        headers = dict(files_df.select(FILE_NAME, "header").collect())
        return cls(headers, read_table(spark, data_dir, "monthly_lines"))

    @classmethod
    def from_files(
        cls, spark: SparkSession, csv_files: Sequence[CsvFile]
    ) -> "DeliveryLines":
        """Load from CSV files. Line IDs are unique but do not indicate line order."""
        lines_df = read_csv_lines(spark, csv_files).withColumn(
            "line_id", F.monotonically_increasing_id()
        )
        return cls({file.name: file.header for file in csv_files}, lines_df)

    def split(self) -> DataFrame:
        """Split non-blank lines into `fields` and add the file's `header` and column count (`width`).

        `places` holds the zero-based index of each flight column in the header, or -1 if it is missing.
        """
        header_rows = []
        for file_name, header in self.headers.items():
            columns = parse_header(header, RECORD_TYPES)
            positions = [
                columns.index(column) if column in columns else -1
                for column in RECORD_TYPES
            ]
            header_rows.append((file_name, header, len(columns), positions))
        column_types = {
            FILE_NAME: "string",
            "header": "string",
            "width": "int",
            "places": "array<int>",
        }
        # Safe to broadcast: one row per file, and `headers` already holds them all on the driver.
        headers_df = F.broadcast(
            create_small_table(self.lines.sparkSession, header_rows, column_types)
        )
        return (
            self.lines.filter(
                F.col(FILE_NAME).isin(*self.headers) & ~is_blank(F.col("line"))
            ).join(headers_df, FILE_NAME)
            # Wrap the split in a generator so it is evaluated once, not inlined into every downstream filter.
            .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
        )

    def records(self, columns: Iterable[str] = tuple(RECORD_TYPES)) -> DataFrame:
        """Parse the lines into typed records with `file_name` and the given flight columns."""
        return self.split().select(
            FILE_NAME, *(typed_field(name).alias(name) for name in columns)
        )


def field_position(column_name: str) -> Column:
    """Return a flight column's index in the file's header. Applies to `DeliveryLines.split` output."""
    return F.col("places")[list(RECORD_TYPES).index(column_name)]


def raw_field(column_name: str) -> Column:
    """Return a flight column's raw field, or null if missing. Applies to `DeliveryLines.split` output."""
    return F.get("fields", field_position(column_name))


def typed_field(column_name: str) -> Column:
    """Parse a flight column's field as its declared type. Applies to `DeliveryLines.split` output."""
    dtype = RECORD_TYPES[column_name]
    return parse_field(
        (
            field_text(raw_field(column_name))
            if dtype == "string"
            else raw_field(column_name)
        ),
        dtype,
    )
