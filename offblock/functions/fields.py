"""Column expressions for splitting CSV lines into fields and parsing them as typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field, capturing the field without its enclosing quotes. All
# quantifiers are possessive, so matching is linear in the line length.
_FIELD_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+(?=,|\z)'
_WHOLE_DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+)\.0*\s*\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

VALUE_KINDS = ("integer", "whole", "fraction", "date", "text")


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving quoted commas and removing enclosing quotes.

    Escaped quotes inside a quoted field remain doubled; use `field_text` to unescape them.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as `data_type`, returning null if it is empty or invalid.

    `705`, `0705` and `705.0` parse to the same integer; `705.5` is not a valid integer. Dates must be
    `yyyy-MM-dd`. Surrounding spaces are ignored for numbers and dates but preserved for strings.
    """
    if data_type == "string":
        return F.when(text != "", text)
    if data_type == "date":
        return _parse_strict_date(F.trim(text))
    # Failed casts throw internally, which is slow, so first reject non-numeric text by its last character.
    # This also rejects `5d` and `Infinity`, which the cast would accept as numbers.
    looks_numeric = F.substring(F.rtrim(text), -1, 1).between(".", "9")
    if data_type != "double":
        integer_part = F.regexp_extract(text, _WHOLE_DECIMAL_PATTERN, 1)
        text = F.when(text.contains("."), integer_part).otherwise(text)
    return F.when(looks_numeric, text.try_cast(data_type))


def infer_value_kind(text: Column) -> Column:
    """Classify an untrimmed field as one of `VALUE_KINDS`, or null if it is empty.

    For example, `7` is `integer`, `7.0` is `whole` and `7.5` is `fraction`.
    """
    return (
        F.when(text == "", None)
        .when(text.rlike(r"^-?[0-9]+\z"), "integer")
        .when(text.rlike(r"^-?[0-9]+\.0+\z"), "whole")
        .when(text.rlike(r"^-?[0-9]+\.[0-9]+\z"), "fraction")
        .when(_parse_strict_date(text).isNotNull(), "date")
        .when(text.isNotNull(), "text")
    )


def _parse_strict_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
