"""Flight definitions shared by jobs and reports: label validity, airline names and features."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions import draws
from offblock.functions.clock import hhmm_to_minutes
from offblock.functions.values import is_finite, is_missing
from offblock.models.roles import FeatureRoles
from offblock.operators.joins import lookup_join
from offblock.operators.nulls import drop_incomplete_rows
from offblock.schema import (
    CALENDAR_COLUMNS,
    CORE_COLUMNS,
    FLIGHT_ID,
    LABEL,
    RECORD_TYPES,
)

# Delays over ten hours are outliers and are not modelled; a delay of 15 minutes or more counts as late.
MAX_DELAY_MINUTES = 600
LATE_THRESHOLD_MINUTES = 15

# Features available from the schedule before departure. Clock times are minutes since midnight.
SCHEDULE_ROLES = FeatureRoles(
    label=LABEL,
    categorical=(*CALENDAR_COLUMNS, "Operating_Airline", "Origin", "Dest"),
    continuous=("CRSElapsedTime", "Distance", "CRSDepTime", "CRSArrTime"),
)
# Excludes `Year` for models evaluated on later years, whose values are unseen during training.
SCHEDULE_ROLES_WITHOUT_YEAR = replace(
    SCHEDULE_ROLES,
    categorical=tuple(n for n in SCHEDULE_ROLES.categorical if n != "Year"),
)


def has_label() -> Column:
    """Return whether the departure delay is a finite number."""
    return is_finite(F.col(LABEL))


def has_usable_label() -> Column:
    """Return whether the departure delay is finite and not an outlier. Negative delays are valid."""
    return has_label() & (F.col(LABEL) <= MAX_DELAY_MINUTES)


def is_outlier() -> Column:
    """Return whether the departure delay is finite and exceeds `MAX_DELAY_MINUTES`."""
    return has_label() & (F.col(LABEL) > MAX_DELAY_MINUTES)


def is_late() -> Column:
    """Return whether the departure delay is at least `LATE_THRESHOLD_MINUTES`."""
    return F.col(LABEL) >= LATE_THRESHOLD_MINUTES


def is_cancelled() -> Column:
    """Return whether the flight is flagged as cancelled."""
    return F.col("Cancelled") == 1


def trains() -> Column:
    """Return whether the flight belongs to the training set."""
    return draws.in_training(F.col(FLIGHT_ID))


def split() -> Column:
    """Return the `split` column, which labels each flight as `train` or `test`."""
    return draws.assign_split(F.col(FLIGHT_ID)).alias("split")


def missing_core_columns() -> Column:
    """Return the names of the flight's null or NaN core columns as a sorted, comma-separated string."""
    missing_names = (
        F.when(is_missing(F.col(name), RECORD_TYPES[name]), name)
        for name in sorted(CORE_COLUMNS)
    )
    return F.concat_ws(",", *missing_names)


def filter_complete_flights(flights: DataFrame) -> DataFrame:
    """Drop flights with a null or NaN in any core column."""
    return drop_incomplete_rows(flights, CORE_COLUMNS)


def with_airline_name(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add `Airline`, the name of the operating carrier. Codes must match exactly."""
    return lookup_join(
        flights,
        airlines,
        on="Operating_Airline",
        key="Code",
        value="Description",
        alias="Airline",
    )


def with_schedule_features(df: DataFrame) -> DataFrame:
    """Convert the columns of actual or scheduled flights to the features in `SCHEDULE_ROLES`."""
    minute_cols = {
        name: hhmm_to_minutes(F.col(name)) for name in ("CRSDepTime", "CRSArrTime")
    }
    return df.withColumns(
        {name: F.col(name).cast("string") for name in SCHEDULE_ROLES.categorical}
        | {
            name: minute_cols.get(name, F.col(name)).cast("double")
            for name in SCHEDULE_ROLES.continuous
        }
    )


def select_training_examples(
    flights: DataFrame, roles: FeatureRoles = SCHEDULE_ROLES
) -> DataFrame:
    """Return the flights that have a usable label and no missing features."""
    examples_df = with_schedule_features(flights).filter(
        has_usable_label() & roles.has_numbers()
    )
    return drop_incomplete_rows(examples_df, roles.categorical)


def deduplicate_schedule(schedule: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per `schedule_id` with the given columns. Assumes rows sharing an id are identical."""
    return schedule.select("schedule_id", *columns).distinct()
