"""A small test dataset full of edge cases. All of it is synthetic, including the corrupt lines and ledgers."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from offblock.schema import (
    CAUSE_COLUMNS,
    FLIGHT_TYPES,
    FORECAST_TYPES,
    LEDGER_METRICS,
    RECORD_TYPES,
    RUN_REPORT_TYPES,
    SCHEDULE_TYPES,
)
from tests.tables import AIRLINE_TYPES, to_csv_line, make_record, write_rows

N_FLIGHTS = 900

REVISION_TYPES = {
    "revision_id": "bigint",
    "flight_id": "bigint",
    "revised_at": "timestamp_ntz",
    "withdrawn": "boolean",
    "DepTime": "int",
    "DepDelayMinutes": "double",
    "ArrTime": "int",
    "ArrDelayMinutes": "double",
}
AIRLINES = [
    ("AA", "Alder Air, Inc."),
    ("BB", "Birch Air "),
    ("BB", "Birch Air "),
    ("CC", "Cedar Jet"),
    ("CC", "Cèdre Jet"),
    ("CC", None),
    ("DD", "Alder Air, Inc."),
    ("EE", None),
    ("Ff", "Fir Lines"),
    ("FF ", "Fir Lines"),
    (None, "Nobody's Air"),
    ("ZZ", "Never Flies"),
]

# Skewed keys: one airport and one carrier each have a third of the rows. U+FFFD and the emoji sort
# differently by code point and by UTF-16 code unit.
_AIRPORTS = ["HUB"] * 5 + [
    "hub",
    "HUB ",
    "",
    "10",
    "2",
    "Zoë",
    "\ufffd",
    "\U0001f600",
    "ABC",
    "DEF",
]
_CARRIERS = ["AA"] * 6 + [
    "BB",
    "BB",
    "CC",
    "CC",
    "DD",
    "DD",
    "DD",
    "EE",
    "ff",
    "aa",
    "AA ",
    "QQ",
]
_CITIES = [
    "Hubton, HB",
    "Hubton, ZZ",
    "Hubton , HB",
    "Nocomma",
    "A, B, C",
    ", X",
    "",
    "Zoë, ÉÉ",
]
_EDGE_CASE_CLOCKS = [0, 5, 2400, 1275, 2530, 12345, -5, -705]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -7.0]


def random_flight_record(rng: random.Random) -> dict:
    """Generate a record whose delay depends on its carrier and departure hour, with occasional bad values."""

    def maybe_replace(default, *alternatives, probability=0.02):
        return rng.choice(alternatives) if rng.random() < probability else default

    def random_hhmm() -> int:
        return maybe_replace(
            rng.randrange(24) * 100 + rng.randrange(60),
            None,
            *_EDGE_CASE_CLOCKS,
            probability=0.05,
        )

    flight_date = date(2019, 1, 1) + timedelta(days=rng.randrange(0, 1460, 17))
    carrier = rng.choice(_CARRIERS)
    departure_time = random_hhmm()
    delay = float(
        min(abs(departure_time or 0), 2400) // 60
        + 20 * (carrier == "AA")
        + rng.randrange(12)
    )
    delay = maybe_replace(
        delay, 600.0, 600.5, 1500.0, 15.0, 2.25, *_EDGE_CASE_NUMBERS, probability=0.1
    )
    causes = {
        name: maybe_replace(None, 5.0, 30.0, 0.5, *_EDGE_CASE_NUMBERS, probability=0.5)
        for name in CAUSE_COLUMNS
    }
    return make_record(
        Year=maybe_replace(flight_date.year, None, 1999),
        Month=maybe_replace(flight_date.month, None),
        DayOfMonth=maybe_replace(flight_date.day, None, 31),
        DayOfWeek=maybe_replace(flight_date.isoweekday(), 1),
        FlightDate=maybe_replace(flight_date, None),
        Operating_Airline=maybe_replace(carrier, None),
        Tail_Number=maybe_replace("N1", None, "N2", "", probability=0.3),
        Origin=maybe_replace(rng.choice(_AIRPORTS), None, f"R{rng.randrange(99)}"),
        Dest=maybe_replace(rng.choice(_AIRPORTS), None),
        OriginCityName=maybe_replace(rng.choice(_CITIES), None),
        DestCityName=maybe_replace(rng.choice(_CITIES[:3]), None),
        CRSDepTime=departure_time,
        DepTime=random_hhmm(),
        CRSArrTime=random_hhmm(),
        ArrTime=random_hhmm(),
        DepDelay=maybe_replace(delay, *_EDGE_CASE_NUMBERS),
        DepDelayMinutes=delay,
        TaxiIn=maybe_replace(0.1, None),
        TaxiOut=rng.choice([0.0, -0.0]),
        AirTime=maybe_replace(float(rng.randrange(30, 300)), math.nan),
        Cancelled=maybe_replace(0.0, 1.0, 1.0, None, math.nan, probability=0.1),
        CRSElapsedTime=maybe_replace(
            float(rng.randrange(40, 400)), *_EDGE_CASE_NUMBERS
        ),
        Distance=maybe_replace(rng.uniform(80, 3000), *_EDGE_CASE_NUMBERS),
        **causes,
    )


def write_all_tables(data_dir: Path) -> None:
    """Generate every test table and write it to `data_dir` as Parquet."""
    rng = random.Random(7)
    records = [random_flight_record(rng) for _ in range(N_FLIGHTS - 40)]
    records += records[:20] + [
        record | {"Tail_Number": None, "DepTimeBlk": "N1"} for record in records[10:30]
    ]
    flights = [{"flight_id": 3 * i - 100, **record} for i, record in enumerate(records)]
    flight_ids = [flight["flight_id"] for flight in flights]
    files, lines = _generate_deliveries(rng)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    tables = {
        "flights": (flights, FLIGHT_TYPES),
        "airlines": (
            [dict(zip(AIRLINE_TYPES, row)) for row in AIRLINES],
            AIRLINE_TYPES,
        ),
        "monthly_files": (files, {"file_name": "string", "header": "string"}),
        "monthly_lines": (
            lines,
            {"line_id": "bigint", "file_name": "string", "line": "string"},
        ),
        "flight_schedule": (with_duplicates(_generate_schedule(rng)), SCHEDULE_TYPES),
        "flight_revisions": (
            with_duplicates(_generate_revisions(rng, flight_ids)),
            REVISION_TYPES,
        ),
        "forecast_log": (
            with_duplicates(_generate_forecasts(rng, flight_ids)),
            FORECAST_TYPES,
        ),
        "result_files": (
            _generate_ledgers(rng),
            {"bucket": "string", "body": "string"},
        ),
        "run_reports": (with_duplicates(_generate_run_reports(rng)), RUN_REPORT_TYPES),
    }
    for name, (rows, schema) in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, schema)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 12, 30, 23, 30) + timedelta(hours=12 * rng.randrange(6))


def _generate_schedule(rng: random.Random) -> list[dict]:
    overrides = [
        {},
        {},
        {"Year": 2023},
        {"Origin": "NEW"},
        {"Dest": "NEW", "FlightDate": None},
    ]
    return [
        {
            "schedule_id": schedule_id,
            **random_flight_record(rng),
            **rng.choice(overrides),
        }
        for schedule_id in range(200)
    ]


def _generate_revisions(rng: random.Random, flight_ids: list[int]) -> list[dict]:
    return [
        {
            "revision_id": revision_id,
            "flight_id": rng.choice([*flight_ids[:60], 10**12]),
            "revised_at": _random_timestamp(rng),
            "withdrawn": rng.random() < 0.3,
            "DepTime": rng.choice([None, 815]),
            "DepDelayMinutes": rng.choice([12.0, *_EDGE_CASE_NUMBERS]),
            "ArrTime": rng.choice([None, 1015]),
            "ArrDelayMinutes": rng.choice([None, 3.0]),
        }
        for revision_id in rng.sample(range(1000), 150)
    ]


def _generate_forecasts(rng: random.Random, flight_ids: list[int]) -> list[dict]:
    forecasts = [
        {
            "forecast_id": forecast_id,
            "flight_id": rng.choice([*flight_ids[:400], 10**12]),
            "model": rng.choice(["lr", "rf", "gbt", "LR"]),
            "scored_at": _random_timestamp(rng),
            "prediction": rng.choice(
                [20.0] * 8 + [rng.uniform(-10, 90)] * 12 + _EDGE_CASE_NUMBERS
            ),
        }
        for forecast_id in rng.sample(range(10_000), 1200)
    ]
    singleton_forecast = {
        "forecast_id": -1,
        "flight_id": flight_ids[500],
        "model": "lone",
        "scored_at": _random_timestamp(rng),
        "prediction": 1.0,
    }
    return [*forecasts, singleton_forecast]


def _generate_run_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "report_id": report_id,
            "bucket": rng.choice(["b0", "b0", "b1", "B1", "cut off", "null", "new"]),
            "model": rng.choice(["lr", "rf", 'say "gbt"']),
            "pct": rng.choice([25, 100]),
            "executors": rng.choice([2, 4]),
            "finished_at": _random_timestamp(rng),
            **{
                name: rng.choice([None, math.nan, *[rng.uniform(0, 50)] * 6])
                for name in LEDGER_METRICS
            },
        }
        for report_id in rng.sample(range(1000), 200)
    ]


def _generate_ledgers(rng: random.Random) -> list[dict]:
    def random_ledger_json() -> str:
        keys = [
            f"{model}-{pct}-{n}"
            for model in ("lr", "rf")
            for pct in (25, 100)
            for n in (2, 4, 8)
        ]
        values = [None, 0, 30, 30, "12", True, *(rng.uniform(1, 50) for _ in range(12))]
        runs = {
            key: {name: rng.choice(values) for name in LEDGER_METRICS}
            for key in rng.sample(keys, 10)
        }
        return json.dumps(runs, indent=rng.choice([None, 4]))

    edge_cases = {
        "null": None,
        "no runs": " { } ",
        "empty": "",
        "cut off": random_ledger_json()[:-1],
        "list": '[{"lr-25-2": {"rmse": 1}}]',
        "trailing text": '{"lr-25-2": {"rmse": 1}} and more',
        "single quotes": "{'lr-25-2': {'rmse': 1}}",
        "repeated key": '{"lr-25-2": {"rmse": 1, "mae": 2}, "rf-25-2": {"rmse": 5}, "lr-25-2": {"rmse": 9}}',
        "odd records": '{"a": 3, "b": null, "c": [1], "d": "text", "e": {"RMSE": 1, "mse": {"x": 1}, "note": "é"}}',
        "odd keys": json.dumps(
            {
                key: {"rmse": 4, "train_time": 2.5}
                for key in (
                    "LR-25-2",
                    "lr-025-2",
                    "lr-25-2",
                    "lr-25-04",
                    "lr-25-4\n",
                    "lr-1234567890-2",
                    "",
                    '"[q]"',
                )
            }
        ),
    }
    bodies = {f"b{i}": random_ledger_json() for i in range(12)} | edge_cases
    return [{"bucket": bucket, "body": body} for bucket, body in bodies.items()]


def _generate_deliveries(rng: random.Random) -> tuple[list[dict], list[dict]]:
    default_columns = list(RECORD_TYPES)
    shuffled_columns = rng.sample(default_columns, len(default_columns))
    layouts = {
        "Flights_2018_1.csv": (
            default_columns,
            ",".join(f'"{name}"' for name in default_columns),
        ),
        "Flights_2020_10.csv": (shuffled_columns, ",".join(shuffled_columns)),
        "Flights_2021_9.csv": (
            default_columns,
            ",".join(f" {name.upper().replace('_', ' ')} " for name in default_columns),
        ),
        "Flights_2022_2.csv": (default_columns, ",".join(default_columns)),
        "Flights_2022_03.csv": (default_columns, ",".join(default_columns)),
        "Flights_2023_1.csv": (
            default_columns,
            ",".join([*default_columns, "Gate-No", ""]),
        ),
        "Flights_2022_4.csv": (default_columns, "  "),
        "Flights_2022_5.csv": (default_columns, None),
    }
    dirty_values = [
        "n/a",
        "7:05",
        "?",
        "705.5",
        "705d",
        "NaN",
        " 12 ",
        "0705",
        "705.0",
        " ",
        "2019-02-30",
        "2019-3-7",
        "-4",
    ]
    lines = []
    for file_name, (columns, header) in layouts.items():
        records = [random_flight_record(rng) for _ in range(40)]
        records = [
            {
                name: None if _is_non_finite(value) else value
                for name, value in r.items()
            }
            for r in records
        ]
        csv_lines = [to_csv_line(record, columns) for record in records]
        for column in ("Year", "FlightDate", "DepTime", "Distance"):
            csv_lines += [
                to_csv_line(records[0] | {column: value, "Cancelled": "?"}, columns)
                for value in rng.sample(dirty_values, 2)
            ]
            csv_lines += [
                to_csv_line(records[1] | {column: value}, columns)
                for value in rng.sample(dirty_values, 5)
            ]
        csv_lines += [
            "",
            "   ",
            header or "",
            csv_lines[0],
            csv_lines[1] + ",x" * 900,
            csv_lines[2] + ",",
            "2020",
            ",,",
        ]
        csv_lines.append(
            to_csv_line(records[2] | {"Tail_Number": 'say "hi", twice'}, columns)
        )
        lines += [
            {"file_name": file_name, "line": csv_line}
            for csv_line in rng.sample(csv_lines, len(csv_lines))
        ]
    files = [
        {"file_name": name, "header": header} for name, (_, header) in layouts.items()
    ]
    files.append(
        {"file_name": "Flights_2022_11.csv", "header": ",".join(default_columns)}
    )
    return files, [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]


def _is_non_finite(value) -> bool:
    return isinstance(value, float) and not math.isfinite(value)
