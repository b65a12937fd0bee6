"""Jobs that quarantine invalid input with a reason, so that cleaning does not silently drop or accept it."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.concurrency import map_concurrently
from offblock.functions.clock import is_invalid_hhmm
from offblock.schema import CLOCK_COLUMNS, FLIGHT_ID, LABEL, RECORD_TYPES
from offblock.sessions import parsing_session
from offblock.sources.csv_files import FILE_NAME
from offblock.sources.deliveries import (
    DeliveryLines,
    field_position,
    raw_field,
    typed_field,
)
from offblock.sources.tables import (
    materialized,
    read_parquet,
    read_table,
    write_parquet,
)
from offblock.workspace import Workspace


def validate_lines(deliveries: DeliveryLines) -> DataFrame:
    """Parse each non-blank line into typed fields, adding a `reason` and the raw text for invalid lines.

    The reason is the first match among `header`, `too_few_fields`, `too_many_fields` and
    `bad_value`. For `bad_value`, `bad_column` is the leftmost field that fails to parse.
    """
    parsed = deliveries.split().withColumns(
        {name: typed_field(name) for name in RECORD_TYPES}
    )
    parse_failures = (
        F.when(
            F.col(name).isNull() & (raw_field(name) != ""),
            F.struct(field_position(name).alias("place"), F.lit(name).alias("name")),
        )
        for name, dtype in RECORD_TYPES.items()
        if dtype != "string"
    )
    n_fields = F.size("fields")
    reason = (
        F.when(F.col("line") == F.col("header"), "header")
        .when(n_fields < F.col("width"), "too_few_fields")
        .when(n_fields > F.col("width"), "too_many_fields")
        .when(F.col("unparsable").isNotNull(), "bad_value")
    )
    return (
        parsed.withColumn("unparsable", F.least(*parse_failures)["name"])
        .withColumn("reason", reason)
        .select(
            "line_id",
            FILE_NAME,
            "reason",
            n_fields.alias("n_fields"),
            F.when(F.col("reason") == "bad_value", F.col("unparsable")).alias(
                "bad_column"
            ),
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
            *RECORD_TYPES,
        )
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the input lines into typed `good_lines` and `quarantine/lines`, and return the latter.

    Both tables come from one materialized validation result, so each line is written to exactly one.
    """
    workspace = Workspace.at(spark, root)
    is_invalid = F.col("reason").isNotNull()
    quarantine_path = workspace.path("quarantine", "lines")
    with materialized(
        validate_lines(DeliveryLines.from_tables(parsing_session(spark), data_dir))
    ) as validated:
        outputs = (
            (validated.filter(is_invalid).drop(*RECORD_TYPES), quarantine_path),
            (
                validated.filter(~is_invalid).select(
                    "line_id", FILE_NAME, *RECORD_TYPES
                ),
                workspace.path("good_lines"),
            ),
        )
        map_concurrently(spark, lambda output: write_parquet(*output), outputs)
    return read_parquet(spark, quarantine_path)


def flight_validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Cleaning assumes these rules without checking them.

    A comparison with null or NaN is not a violation, but the rule's other comparisons still apply.
    """
    label, delay = F.col(LABEL), F.col("DepDelay")
    date_parts = {
        "Year": F.year("FlightDate"),
        "Month": F.month("FlightDate"),
        "DayOfMonth": F.dayofmonth("FlightDate"),
        "DayOfWeek": F.weekday("FlightDate") + 1,
    }
    is_comparable = delay.isNotNull() & ~F.isnan(delay) & ~F.isnan(label)
    violations = {
        "clock": reduce(or_, (is_invalid_hhmm(F.col(name)) for name in CLOCK_COLUMNS)),
        "calendar": reduce(
            or_, (F.col(name) != part for name, part in date_parts.items())
        ),
        "label": is_comparable & (label != F.greatest(delay, F.lit(0.0))),
        "duration": (F.col("CRSElapsedTime") <= 0) | (F.col("Distance") <= 0),
        "nan": F.isnan(label) | F.isnan("AirTime"),
        "no_departure": (F.col("Cancelled") == 0)
        & (F.col("DepTime").isNull() | label.isNull()),
    }
    return {
        rule: F.coalesce(condition, F.lit(False))
        for rule, condition in violations.items()
    }


def validate_flight_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Divide raw flights into `valid_flights` and `quarantine/flights`, by `flight_rules`.

    Quarantined flights keep all columns and list their `rules`. Returns one row per broken rule.
    """
    workspace = Workspace.at(spark, root)
    flights = read_table(spark, data_dir, "flights")
    rules = flight_validation_rules()
    is_invalid = reduce(or_, rules.values())
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    outputs = (
        (
            flights.filter(is_invalid).withColumn("rules", violated_rules),
            workspace.path("quarantine", "flights"),
        ),
        (flights.filter(~is_invalid), workspace.path("valid_flights")),
    )
    quarantined, _ = map_concurrently(
        spark, lambda output: write_parquet(*output), outputs
    )
    return quarantined.select(FLIGHT_ID, F.explode("rules").alias("rule"), "FlightDate")
