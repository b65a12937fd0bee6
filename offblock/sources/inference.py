"""Schema inference for delivery files, based on a full scan of their values."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from offblock.functions.fields import VALUE_KINDS, infer_value_kind
from offblock.schema import RECORD_TYPES
from offblock.sources.csv_files import FILE_NAME, parse_header
from offblock.sources.deliveries import DeliveryLines
from offblock.sources.tables import create_small_table


def count_value_types(deliveries: DeliveryLines) -> DataFrame:
    """Count the values of each type in `VALUE_KINDS`, returning one row per file and header field.

    Also includes the one-based `position`, `column_name`, `n_values` and the file's `n_lines`.
    """
    exploded_fields = F.posexplode(F.slice("fields", 1, F.col("width"))).alias(
        "place", "field"
    )
    counts_df = (
        deliveries.split()
        .select(FILE_NAME, exploded_fields)
        .groupBy(FILE_NAME, "place", infer_value_kind(F.col("field")).alias("kind"))
        .count()
        .groupBy(FILE_NAME, (F.col("place") + 1).alias("position"))
        .agg(
            F.sum("count").alias("n_fields"),
            *(
                F.sum(F.when(F.col("kind") == kind, F.col("count"))).alias(kind)
                for kind in VALUE_KINDS
            ),
        )
    )
    header_fields_df = create_small_table(
        deliveries.lines.sparkSession,
        (
            (file_name, position, column)
            for file_name, header in deliveries.headers.items()
            for position, column in enumerate(parse_header(header), start=1)
        ),
        {FILE_NAME: "string", "position": "int", "column_name": "string"},
    )
    return (
        header_fields_df.join(counts_df, [FILE_NAME, "position"], "left")
        .fillna(0)
        .withColumn("n_values", sum(map(F.col, VALUE_KINDS)))
        # Every line has at least one field, so the maximum `n_fields` is the file's line count.
        .withColumn("n_lines", F.max("n_fields").over(Window.partitionBy(FILE_NAME)))
        .drop("n_fields")
    )


def file_types(type_counts_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, from `count_value_types` output."""
    n_values = F.col("n_values")
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(F.col("integer") == n_values, "integer")
        .when(
            F.col("integer") + F.col("whole") + F.col("fraction") == n_values, "double"
        )
        .when(F.col("date") == n_values, "date")
        .otherwise("string")
    )
    return type_counts_df.select(
        FILE_NAME,
        "position",
        "column_name",
        inferred_type.alias("inferred_type"),
        "n_values",
        (F.col("n_lines") - n_values).alias("n_empty"),
    )


def reconcile_types(type_counts_df: DataFrame) -> dict[str, str]:
    """Resolve a single type for each column across all files, from `count_value_types` output.

    An unknown column gets the narrowest type that fits all its values, so no data is lost. In a known
    numeric or date column, values of other types are treated as invalid, as under the declared schema.
    Column names are matched case-insensitively.
    """
    totals_df = type_counts_df.groupBy(F.lower("column_name").alias("key")).agg(
        F.min("column_name").alias("name"),
        *(F.sum(name).alias(name) for name in (*VALUE_KINDS, "n_values")),
    )
    canonical_names = {name.lower(): name for name in RECORD_TYPES}
    counts_by_column = {
        canonical_names.get(row["key"], row["name"]): row
        for row in totals_df.orderBy("key").collect()
    }
    return {
        name: _common_type(counts, RECORD_TYPES.get(name))
        for name, counts in counts_by_column.items()
    }


def column_presence(deliveries: DeliveryLines, type_counts_df: DataFrame) -> DataFrame:
    """Report column presence per file from `count_value_types` output, for all columns seen in any file.

    Column names are lowercased. If `in_header` is false, all of the file's `n_rows` count as `n_excused`:
    the column is null in those rows, and cleaning keeps them. If true, `n_empty` counts the rows with an
    empty field, which cleaning drops unless it drops the column.
    """
    columns_by_file = {
        file: set(map(str.lower, parse_header(header)))
        for file, header in deliveries.headers.items()
    }
    all_columns = sorted(set().union(*columns_by_file.values()))
    presence_df = create_small_table(
        type_counts_df.sparkSession,
        (
            (file, name, name in file_columns)
            for file, file_columns in columns_by_file.items()
            for name in all_columns
        ),
        {FILE_NAME: "string", "column_name": "string", "in_header": "boolean"},
    )
    row_counts_df = type_counts_df.groupBy(FILE_NAME).agg(
        F.max("n_lines").alias("n_rows")
    )
    value_counts_df = type_counts_df.groupBy(
        FILE_NAME, F.lower("column_name").alias("column_name")
    ).agg(F.max("n_values").alias("n"))
    return (
        presence_df.join(row_counts_df, FILE_NAME)
        .join(value_counts_df, [FILE_NAME, "column_name"], "left")
        .select(
            FILE_NAME,
            "column_name",
            "in_header",
            "n_rows",
            F.when(F.col("in_header"), 0).otherwise(F.col("n_rows")).alias("n_excused"),
            F.when(F.col("in_header"), F.col("n_rows") - F.col("n"))
            .otherwise(0)
            .alias("n_empty"),
        )
    )


def _common_type(counts: Row, declared_type: str | None) -> str:
    if declared_type in ("string", "date"):
        return declared_type
    n_numeric = counts["integer"] + counts["whole"] + counts["fraction"]
    if declared_type or 0 < n_numeric == counts["n_values"]:
        return "bigint" if counts["integer"] and not counts["fraction"] else "double"
    return "date" if 0 < counts["date"] == counts["n_values"] else "string"
