"""Shared SQL fragments for the DuckDB reference queries that tests compare the Spark code against.

Each package defines its queries in its own `sql` module. They read views named after the tables
in a data folder and favor readability over scalability. No job runs them.
"""

from collections.abc import Iterable

from offblock.schema import (
    CLOCK_COLUMNS,
    CORE_COLUMNS,
    LEDGER_METRICS,
    RARE_COLUMNS,
    RECORD_TYPES,
)

CATEGORICAL_FEATURES = (
    "Year",
    "Month",
    "DayOfMonth",
    "DayOfWeek",
    "Operating_Airline",
    "Origin",
    "Dest",
)
NUMERIC_FEATURES = ("CRSElapsedTime", "Distance", "CRSDepTime", "CRSArrTime")

HAS_USABLE_LABEL = "(isfinite(DepDelayMinutes) AND DepDelayMinutes <= 600)"
IS_TRAIN = "(md5('split:42:' || flight_id) < 'cccccccd')"
SPLIT = f"CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END"
LATE_SHARE = "avg(CASE WHEN DepDelayMinutes >= 15 THEN 1.0 ELSE 0.0 END)::DOUBLE"
IS_EXPECTED_FILE = (
    r"regexp_full_match(file_name, 'Flights_20(18|19|20|21|22)_([1-9]|1[0-2])\.csv')"
)
IS_DELIVERY_FILE = (
    r"regexp_full_match(file_name, 'Flights_[0-9]{4}_([1-9]|1[0-2])\.csv')"
)
FILE_YEAR = "split_part(file_name, '_', 2)::INT"
FILE_MONTH = "split_part(split_part(file_name, '_', 3), '.', 1)::INT"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def union_each(template: str, names: Iterable[str]) -> str:
    """Format the query template for each name and combine the queries with UNION ALL."""
    return format_each(template, names, "\nUNION ALL ")


def missing(name: str) -> str:
    """Build a predicate that checks whether a flight column is null or NaN."""
    is_double = RECORD_TYPES.get(name) == "double"
    return f"({name} IS NULL OR isnan({name}))" if is_double else f"({name} IS NULL)"


def draw(salt: str) -> str:
    """Build an expression that hashes `flight_id` with a salt to a uniform value in [0, 1)."""
    return f"(('0x' || left(md5('{salt}:42:' || flight_id), 8))::BIGINT / 4294967296.0::DOUBLE)"


def format_clock(name: str) -> str:
    """Build an expression that formats an HHMM column as HH:MM."""
    return f"printf('%02d:%02d', {name} // 100, {name} % 100)"


def minutes(name: str) -> str:
    """Build an expression that converts an HHMM column to minutes since midnight."""
    return f"({name} // 100 * 60 + {name} % 100)"


def time_of_day_sql(name: str) -> str:
    """Build an expression that buckets an HHMM column into time-of-day labels."""
    return f"""CASE WHEN {name} // 100 < 0 THEN 'Unknown' WHEN {name} // 100 < 6 THEN 'Early Morning'
        WHEN {name} // 100 < 12 THEN 'Morning' WHEN {name} // 100 < 16 THEN 'Afternoon'
        WHEN {name} // 100 < 20 THEN 'Evening' WHEN {name} // 100 < 24 THEN 'Night'
        ELSE 'Unknown' END"""


def named(table: str) -> str:
    """Build a subquery that left-joins airline names onto a flights table."""
    return f"""(SELECT f.*, a.Description AS Airline
        FROM {table} f LEFT JOIN airlines a ON a.Code = f.Operating_Airline)"""


def latest(table: str, partition_by: str, order_by: str) -> str:
    """Build a subquery that deduplicates on `partition_by`, keeping the first row by `order_by`."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"


def fields(line_expr: str) -> str:
    """Build an expression that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def parse_field(field_expr: str, dtype: str) -> str:
    """Build an expression that parses a field as `dtype`, yielding null if it is empty or invalid."""
    if dtype == "string":
        return f"nullif({field_expr}, '')"
    patterns = {
        "date": r"\d{4}-\d\d-\d\d",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    }
    is_valid = f"""regexp_full_match(trim({field_expr}), '{patterns.get(dtype, "[+-]?[0-9]+([.]0*)?")}')"""
    return f"CASE WHEN {is_valid} THEN try_cast(trim({field_expr}) AS {dtype}) END"


def cleaned(table: str, select_prefix: str = "") -> str:
    """Build a subquery that drops incomplete flights. Sparse columns are set to null and never drop a row."""
    checked_columns = (*CORE_COLUMNS, *RARE_COLUMNS, "Airline")
    sparse_flags = format_each(
        "5 * (count(*) - count({0})) > 4 * count(*) AS sparse_{0}", checked_columns
    )
    is_complete = " AND ".join(
        f"(sparse_{name} OR NOT {missing(name)})" for name in checked_columns
    )
    select_list = format_each(
        "CASE WHEN NOT sparse_{0} THEN {0} END AS {0}", (*CORE_COLUMNS, "Airline")
    )
    return f"""(SELECT {select_prefix} {select_list}
        FROM {named(table)}, (SELECT {sparse_flags} FROM {named(table)}) WHERE {is_complete})"""


IS_COMPLETE = "NOT (" + " OR ".join(map(missing, CORE_COLUMNS)) + ")"
FORMATTED_TIMES = (
    "* REPLACE ("
    + ", ".join(f"{format_clock(name)} AS {name}" for name in CLOCK_COLUMNS)
    + f"), {time_of_day_sql('DepTime')} AS time_of_day"
)

FEATURE_ROWS = f"""(SELECT * REPLACE ({format_each("{0}::VARCHAR AS {0}", CATEGORICAL_FEATURES)},
    {minutes("CRSDepTime")}::DOUBLE AS CRSDepTime, {minutes("CRSArrTime")}::DOUBLE AS CRSArrTime)
    FROM flights)"""
HAS_FINITE_NUMERICS = format_each("isfinite({0})", NUMERIC_FEATURES, " AND ")
EXAMPLES = f"""(SELECT * FROM {FEATURE_ROWS}
    WHERE {HAS_USABLE_LABEL} AND {HAS_FINITE_NUMERICS} AND {format_each("{0} IS NOT NULL", CATEGORICAL_FEATURES, " AND ")})"""

# Non-blank lines of the loaded deliveries, with their split fields and normalized header names.
DELIVERED_LINES = f"""(SELECT line_id, file_name, line, header, {fields("line")} AS fields, names
    FROM monthly_lines JOIN (
        SELECT *, list_transform({fields("header")}, lambda n: lower(replace(trim(n), ' ', '_'))) AS names
        FROM monthly_files WHERE {IS_EXPECTED_FILE} AND trim(header) <> '') USING (file_name)
    WHERE trim(line) <> '')"""

DELIVERED_RECORDS = (
    "(SELECT file_name, "
    + ", ".join(
        f"{parse_field(f'{name}_text', dtype)} AS {name}"
        for name, dtype in RECORD_TYPES.items()
    )
    + " FROM (SELECT file_name, "
    + format_each(
        "fields[list_position(names, lower('{0}'))] AS {0}_text", RECORD_TYPES
    )
    + f" FROM {DELIVERED_LINES}))"
)

_METRIC_TEMPLATE = """CASE WHEN json_type(record, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND isfinite(try_cast(record ->> '$.{0}' AS DOUBLE)) THEN (record ->> '$.{0}')::DOUBLE END AS {0}"""
_LEDGER_MEMBERS = """(SELECT bucket, e.key AS run_key, e.value AS record, e.id AS place
    FROM result_files,
        json_each(CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body END END) e)"""
LEDGER_ENTRIES = f"""(SELECT bucket, run_key, {format_each(_METRIC_TEMPLATE, LEDGER_METRICS)}
    FROM {latest(_LEDGER_MEMBERS, "bucket, run_key", "place DESC")})"""
LEDGER_RUNS = f"""(SELECT bucket, run_key,
        CASE WHEN well_formed THEN split_part(run_key, '-', 1) END AS model,
        CASE WHEN well_formed THEN split_part(run_key, '-', 2)::INT END AS pct,
        CASE WHEN well_formed THEN split_part(run_key, '-', 3)::INT END AS executors,
        {format_each("{0}", LEDGER_METRICS)}
    FROM (SELECT *, regexp_full_match(run_key, '[a-z]+-[0-9]{{1,9}}-[0-9]{{1,9}}') AS well_formed
        FROM {LEDGER_ENTRIES}))"""
KEYED_REPORTS = (
    "(SELECT *, model || '-' || pct || '-' || executors AS run_key FROM run_reports)"
)
LATEST_REPORTS = latest(
    KEYED_REPORTS, "bucket, run_key", "finished_at DESC, report_id DESC"
)
