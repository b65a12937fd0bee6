"""DuckDB reference queries for tests: the expected streaming output once all data has arrived."""

from offblock import sql
from offblock.schema import FLIGHT_TYPES, LEDGER_METRICS

NULL_PROFILE = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS null_count,
    count({name}) FILTER ({sql.missing(name)}) AS nan_count, 5 * null_count > 4 * n_rows AS sparse
    FROM flights"""
    for name in FLIGHT_TYPES
)

AIRPORT_DAILY_DELAY = f"""
SELECT Origin, FlightDate, count(*) AS n_flights, count(*) FILTER (Cancelled = 1) AS n_cancelled,
    count(*) FILTER {sql.HAS_USABLE_LABEL} AS n_labelled,
    count(*) FILTER (isfinite(DepDelayMinutes) AND DepDelayMinutes > 600) AS n_outliers,
    avg(DepDelayMinutes) FILTER {sql.HAS_USABLE_LABEL} AS mean_delay,
    max(DepDelayMinutes) FILTER {sql.HAS_USABLE_LABEL} AS max_delay
FROM flights WHERE Origin IS NOT NULL AND FlightDate IS NOT NULL GROUP BY ALL
"""

DAILY_FORECAST_ERRORS = f"""
SELECT model, scored_at::DATE AS scored_on, count(*) AS n_forecasts, count(error) AS n_pairs,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT model, scored_at,
        CASE WHEN isfinite(prediction) AND {sql.HAS_USABLE_LABEL} THEN prediction - DepDelayMinutes END AS error
    FROM (SELECT DISTINCT * FROM forecast_log) LEFT JOIN flights USING (flight_id))
GROUP BY ALL
"""

LATEST_RUN_REPORTS = f"""
SELECT bucket, run_key, report_id, n_reports, {sql.format_each("{0}", LEDGER_METRICS)}
FROM {sql.LATEST_REPORTS}
JOIN (SELECT bucket, run_key, count(DISTINCT report_id) AS n_reports FROM {sql.KEYED_REPORTS} GROUP BY ALL)
    USING (bucket, run_key)
"""
