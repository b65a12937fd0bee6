"""Conversions between local time formats: numeric hhmm, HH:MM strings and minutes since midnight.

Conversions neither validate nor wrap: 2400 is `24:00` and 1440 minutes, 1275 is `12:75` and 795.
Nulls propagate.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day buckets as (name, first hour, last hour), both bounds inclusive.
DAY_PARTS = (
    ("Early Morning", 0, 5),
    ("Morning", 6, 11),
    ("Afternoon", 12, 15),
    ("Evening", 16, 19),
    ("Night", 20, 23),
)
UNKNOWN_DAY_PART = "Unknown"


def hhmm_hour(hhmm: Column) -> Column:
    """Extract the hour as `hhmm / 100`, truncated toward zero."""
    return (hhmm / 100).try_cast("int")


def hhmm_minute(hhmm: Column) -> Column:
    """Extract the minute as `hhmm % 100`, keeping the sign of the input."""
    return (hhmm % 100).try_cast("int")


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert an hhmm value to minutes since midnight."""
    return hhmm_hour(hhmm) * 60 + hhmm_minute(hhmm)


def hhmm_to_clock(hhmm: Column) -> Column:
    """Format an hhmm value as HH:MM, zero-padding both parts to at least two characters."""
    return F.concat(
        _pad_two_digits(hhmm_hour(hhmm)), F.lit(":"), _pad_two_digits(hhmm_minute(hhmm))
    )


def is_invalid_hhmm(hhmm: Column) -> Column:
    """Return whether the value is not a valid time of day. Midnight may be 0 or 2400."""
    return (hhmm < 0) | (hhmm > 2400) | (hhmm_minute(hhmm) > 59)


def clock_hour(clock: Column) -> Column:
    """Extract the hour from an HH:MM string."""
    return F.substring_index(clock, ":", 1).try_cast("int")


def clock_to_minutes(clock: Column) -> Column:
    """Convert an HH:MM string to minutes since midnight."""
    return clock_hour(clock) * 60 + F.substring_index(clock, ":", -1).try_cast("int")


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket. Other values, including 24 and null, map to `Unknown`."""
    cases = [
        F.when(hour.between(first_hour, last_hour), name)
        for name, first_hour, last_hour in DAY_PARTS
    ]
    return F.coalesce(*cases, F.lit(UNKNOWN_DAY_PART))


def _pad_two_digits(number: Column) -> Column:
    padding = F.when(number.between(0, 9), "0").otherwise("")
    return F.concat(padding, number.cast("string"))
