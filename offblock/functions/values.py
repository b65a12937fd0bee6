"""Predicates and conversion helpers for scalar values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a column reference by literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite. Nulls propagate.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to Parquet scans.
    """
    return (number > -math.inf) & (number < math.inf)


def is_missing(value: Column, data_type: str) -> Column:
    """Return whether the value is null, or NaN for floating-point types. Empty strings are not missing."""
    return (
        value.isNull() | F.isnan(value)
        if data_type in ("double", "float")
        else value.isNull()
    )


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or contains only spaces."""
    return text.isNull() | (F.ltrim(text) == "")


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows in a group that satisfy the condition."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def city_name(place: Column) -> Column:
    """Extract the untrimmed text before the first comma of `City, ST`, or the whole string if it has none."""
    return F.substring_index(place, ",", 1)
