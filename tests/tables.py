"""Helpers for building small test datasets and comparing Spark results with DuckDB."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from offblock.schema import CAUSE_COLUMNS, RARE_COLUMNS, RECORD_TYPES

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
AIRLINE_TYPES = {"Code": "string", "Description": "string"}

_DEFAULT_VALUES = {
    "int": 1,
    "bigint": 1,
    "double": 1.0,
    "string": "x",
    "date": date(2020, 1, 6),
}
_VALID_RECORD = (
    {name: _DEFAULT_VALUES[dtype] for name, dtype in RECORD_TYPES.items()}
    | dict.fromkeys(CAUSE_COLUMNS + RARE_COLUMNS)
    | {"Year": 2020, "DayOfMonth": 6, "Operating_Airline": "AA", "Cancelled": 0.0}
    | {"CRSDepTime": 700, "DepTime": 701, "CRSArrTime": 900, "ArrTime": 901}
)


def make_record(**overrides) -> dict:
    """Build a complete, valid synthetic flight record and apply the given overrides."""
    return _VALID_RECORD | overrides


def to_csv_line(record: Mapping, columns: Iterable[str] = RECORD_TYPES) -> str:
    """Format a record as a CSV line, quoting string values."""

    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(format_field(record[name]) for name in columns)


def write_rows(
    path: Path, rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB would otherwise prune rows incorrectly.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}', can_have_nan = true)"
            )
        return pa.table(connection.sql(query))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in a sort order that tolerates floating-point rounding errors."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
        return exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def write_deliveries(folder: Path, lines_by_file: Mapping[str, Iterable[str]]) -> str:
    """Write the given files, plus a default airline lookup containing the carrier `AA`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in {
        "Airlines.csv": ["Code,Description", 'AA,"Alder Air, Inc."'],
        **lines_by_file,
    }.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def make_delivery_lines(
    records: Iterable[Mapping], columns: Sequence[str] = tuple(RECORD_TYPES)
) -> list[str]:
    """Return a CSV header followed by one line per record."""
    return [",".join(columns), *(to_csv_line(record, columns) for record in records)]


def modification_times(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each file under a folder, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return str(arrow_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or got == pytest.approx(wanted, rel=1e-9, abs=1e-9)
    return got == wanted
