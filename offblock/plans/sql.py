"""DuckDB reference queries that compute the expected output of the batch jobs in tests."""

from offblock import sql
from offblock.schema import (
    CALENDAR_COLUMNS,
    CLOCK_COLUMNS,
    LEDGER_METRICS,
    RECORD_TYPES,
)
from offblock.sql import format_each

CLEAN_FLIGHTS = (
    f"SELECT {sql.FORMATTED_TIMES} FROM {sql.cleaned('flights', 'flight_id,')}"
)

PREPARE_TRAINING_DATA = f"""
SELECT flight_id, {format_each("{0}::VARCHAR AS {0}", CALENDAR_COLUMNS)},
    Origin AS OriginAirport, Dest AS DestAirport, Airline, {sql.time_of_day_sql("DepTime")} AS time_of_day,
    CRSElapsedTime, Distance, {sql.minutes("CRSDepTime")} AS CRSDepTimeMinutes,
    {sql.minutes("CRSArrTime")} AS CRSArrTimeMinutes, DepDelayMinutes,
    (25 * (floor({sql.draw("sample")} * 4) + 1))::INT AS smallest_pct, {sql.SPLIT} AS split
FROM {sql.cleaned("flights", "flight_id,")}
WHERE DepDelayMinutes <= 600
"""

TRAIN_TEST_SPLIT = f"""
SELECT flight_id, Origin, Year, DepDelayMinutes, {sql.SPLIT} AS split FROM flights WHERE {sql.HAS_USABLE_LABEL}
"""

_UNPARSABLE_FIELDS = "\nUNION ALL ".join(
    f"""SELECT line_id, place, '{name}' AS name FROM cells
    WHERE header_name = '{name.lower()}' AND text <> '' AND {sql.parse_field("text", dtype)} IS NULL"""
    for name, dtype in RECORD_TYPES.items()
    if dtype != "string"
)
QUARANTINE_BAD_LINES = f"""
WITH lines AS MATERIALIZED {sql.DELIVERED_LINES},
cells AS MATERIALIZED (
    SELECT line_id, place, names[place] AS header_name, fields[place] AS text
    FROM lines, unnest(range(1, len(names) + 1)) t(place)),
leftmost AS (SELECT line_id, arg_min(name, place) AS name FROM ({_UNPARSABLE_FIELDS}) GROUP BY 1),
judged AS (
    SELECT *, CASE WHEN line = header THEN 'header'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN name IS NOT NULL THEN 'bad_value' END AS reason
    FROM lines LEFT JOIN leftmost USING (line_id))
SELECT line_id, file_name, reason, len(fields)::INT AS n_fields,
    CASE WHEN reason = 'bad_value' THEN name END AS bad_column, line
FROM judged WHERE reason IS NOT NULL
"""

_BROKEN_RULES = {
    "clock": format_each(
        "{0} < 0 OR {0} > 2400 OR {0} % 100 > 59", CLOCK_COLUMNS, " OR "
    ),
    "calendar": """Year <> year(FlightDate) OR Month <> month(FlightDate)
        OR DayOfMonth <> day(FlightDate) OR DayOfWeek <> isodow(FlightDate)""",
    "label": """NOT isnan(DepDelay) AND NOT isnan(DepDelayMinutes)
        AND DepDelayMinutes <> greatest(DepDelay, 0)""",
    "duration": "CRSElapsedTime <= 0 OR Distance <= 0",
    "nan": "isnan(DepDelayMinutes) OR isnan(AirTime)",
    "no_departure": "Cancelled = 0 AND (DepTime IS NULL OR DepDelayMinutes IS NULL)",
}
VALIDATE_FLIGHT_RECORDS = "\nUNION ALL ".join(
    f"SELECT flight_id, '{rule}' AS rule, FlightDate FROM flights WHERE {condition}"
    for rule, condition in _BROKEN_RULES.items()
)

REFRESH_MONTHS = f"""
WITH delivered AS (
    SELECT 2022 AS Year, {sql.FILE_MONTH} AS Month, 'csv' AS source, Cancelled, DepDelayMinutes
    FROM {sql.DELIVERED_RECORDS} WHERE file_name LIKE 'Flights_2022%'),
kept AS (
    SELECT Year, Month, 'stored' AS source, Cancelled, DepDelayMinutes
    FROM flights ANTI JOIN delivered USING (Year, Month))
SELECT Year, Month, source, count(*) AS n_rows, count(*) FILTER (Cancelled = 1) AS n_cancelled,
    sum(DepDelayMinutes) FILTER (isfinite(DepDelayMinutes)) AS delay_minutes
FROM (FROM delivered UNION ALL FROM kept) GROUP BY ALL
"""

_RESTATED = "CASE WHEN r.revision_id IS NULL THEN f.{0} ELSE r.{0} END AS {0}"
MERGE_FLIGHT_REVISIONS = f"""
SELECT flight_id, FlightDate, Origin,
    {format_each(_RESTATED, ("DepTime", "DepDelayMinutes", "ArrTime", "ArrDelayMinutes"))}, revision_id
FROM flights f
LEFT JOIN {sql.latest("flight_revisions", "flight_id", "revised_at DESC, revision_id DESC")} r
    USING (flight_id)
WHERE withdrawn IS NOT TRUE
"""

REVISED_FLIGHTS = f"""(
    SELECT f.* REPLACE ({format_each(_RESTATED, ("DepTime", "DepDelayMinutes", "ArrTime", "ArrDelayMinutes"))})
    FROM main.flights f
    LEFT JOIN {sql.latest("flight_revisions", "flight_id", "revised_at DESC, revision_id DESC")} r USING (flight_id)
    WHERE withdrawn IS NOT TRUE)"""
_MODELLING_ROWS_BY_FLIGHT = f"""
    SELECT flight_id, smallest_pct, split, count(*) AS n, any_value(DepDelayMinutes) AS delay,
        any_value(time_of_day) AS time_of_day, list(prepared ORDER BY Airline) AS content
    FROM ({PREPARE_TRAINING_DATA}) prepared GROUP BY ALL"""
REFRESH_TRAINING_SETS = f"""
SELECT flight_id, CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(a.n, 0) AS n_before, coalesce(b.n, 0) AS n_after, a.delay AS old_delay, b.delay AS new_delay,
    a.time_of_day AS old_time_of_day, b.time_of_day AS new_time_of_day, smallest_pct, split
FROM ({_MODELLING_ROWS_BY_FLIGHT}) a
FULL JOIN (WITH flights AS {REVISED_FLIGHTS} {_MODELLING_ROWS_BY_FLIGHT}) b USING (flight_id, smallest_pct, split)
WHERE a.content IS DISTINCT FROM b.content
"""

READ_RESULTS_LEDGER = f"SELECT * FROM {sql.LEDGER_RUNS}"

UPSERT_RESULTS = f"""
SELECT bucket, run_key, {format_each("{0}", LEDGER_METRICS)}, report_id FROM {sql.LATEST_REPORTS}
UNION ALL
SELECT *, NULL FROM {sql.LEDGER_ENTRIES} ANTI JOIN {sql.KEYED_REPORTS} USING (bucket, run_key)
"""

_RECENT = f"""LATERAL (SELECT count(*) AS n_{{1}}, avg(DepDelayMinutes) AS {{1}}_delay FROM flights h
    WHERE h.{{0}} = f.{{0}} AND f.FlightDate - h.FlightDate BETWEEN 1 AND 28 AND {sql.HAS_USABLE_LABEL}) {{1}}_history"""
FLIGHT_HISTORY_FEATURES = f"""
WITH legs AS (
    SELECT f.flight_id, i.flight_id AS inbound_flight_id, i.DepDelayMinutes AS inbound_delay,
        ({sql.minutes("f.CRSDepTime")} - {sql.minutes("i.CRSArrTime")})::INT AS turn_minutes
    FROM flights f JOIN flights i ON i.Tail_Number = f.Tail_Number AND i.FlightDate = f.FlightDate
        AND i.Dest = f.Origin AND i.Cancelled = 0 AND i.CRSDepTime < f.CRSDepTime
    QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY i.CRSDepTime DESC, i.flight_id DESC) = 1)
SELECT f.flight_id, n_origin, origin_delay, n_carrier, carrier_delay, inbound_flight_id, inbound_delay, turn_minutes
FROM flights f LEFT JOIN legs USING (flight_id),
    {_RECENT.format("Origin", "origin")},
    {_RECENT.format("Operating_Airline", "carrier")}
"""
