"""DuckDB reference queries that compute each report's expected output for the tests."""

from offblock import sql
from offblock.schema import (
    CALENDAR_COLUMNS,
    CAUSE_COLUMNS,
    CLOCK_COLUMNS,
    CORE_COLUMNS,
    FLIGHT_TYPES,
    RECORD_TYPES,
    REDUNDANT_COLUMNS,
)
from offblock.sql import (
    CATEGORICAL_FEATURES,
    LATE_SHARE,
    NUMERIC_FEATURES,
    SPLIT,
    IS_TRAIN,
    HAS_USABLE_LABEL,
    format_each,
    union_each,
)

# Completeness

_COUNT_NULLS = (
    "'{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS null_count"
)

SPARSE_COLUMN_PROFILE = f"""
WITH joined AS MATERIALIZED {sql.named("flights")}
SELECT *, 5 * null_count > 4 * n_rows AS dropped
FROM ({union_each(f"SELECT {_COUNT_NULLS} FROM joined", (*FLIGHT_TYPES, "Airline"))})
"""

NULL_REPORT = f"""
SELECT column_name, null_count, 100 * null_count / n_rows AS null_pct
FROM ({SPARSE_COLUMN_PROFILE})
WHERE null_count > 0 AND NOT dropped AND column_name NOT IN ({format_each("'{0}'", REDUNDANT_COLUMNS)})
"""

_MONTHLY_NULLS = f"SELECT Year, Month, {_COUNT_NULLS} FROM flights GROUP BY Year, Month"
NULL_RATES_BY_MONTH = f"""
SELECT *, null_count / n_rows AS null_share,
    sum(null_count) OVER (PARTITION BY column_name) / (SELECT count(*) FROM flights) AS overall_share,
    5 * null_count > 4 * n_rows AS sparse
FROM ({union_each(_MONTHLY_NULLS, (name for name in RECORD_TYPES if name not in ("Year", "Month")))})
"""

_GAPS = "\nUNION ALL ".join(
    f"SELECT flight_id, Cancelled, '{name}' AS name FROM flights WHERE {sql.missing(name)}"
    for name in CORE_COLUMNS
)
DROPPED_ROW_PATTERNS = f"""
SELECT pattern, n_missing, count(*) AS n_flights, count(*) FILTER (Cancelled = 1) AS n_cancelled,
    count(*) / (SELECT count(*) FROM flights) AS share
FROM (
    SELECT flight_id, Cancelled, string_agg(name, ',' ORDER BY name) AS pattern, count(*)::INT AS n_missing
    FROM ({_GAPS}) GROUP BY ALL)
GROUP BY pattern, n_missing
"""

_FATES = ("no_airline", "cancelled", "incomplete", "outliers", "kept")
CLEANING_FUNNEL = f"""
SELECT Year, Month, count(DISTINCT flight_id) AS n_raw, count(*) AS n_joined,
    {format_each("count(*) FILTER (fate = '{0}') AS n_{0}", _FATES)}
FROM (
    SELECT *, CASE WHEN Airline IS NULL THEN 'no_airline'
        WHEN NOT ({sql.IS_COMPLETE}) AND Cancelled = 1 THEN 'cancelled'
        WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete'
        WHEN DepDelayMinutes > 600 THEN 'outliers' ELSE 'kept' END AS fate
    FROM {sql.named("flights")})
GROUP BY ALL
"""

CLEANING_SHAPES = f"""
WITH assessed AS MATERIALIZED (
    FROM ({SPARSE_COLUMN_PROFILE}) WHERE column_name NOT IN ({format_each("'{0}'", REDUNDANT_COLUMNS)}))
SELECT 1 AS place, 'raw' AS step, count(*) AS n_rows, {len(FLIGHT_TYPES)} AS n_columns FROM flights
UNION ALL SELECT 2, 'named', max(n_rows), count(*)::INT FROM assessed
UNION ALL SELECT 3, 'dense', max(n_rows), count(*)::INT FROM assessed WHERE NOT dropped
UNION ALL SELECT 4, 'cleaned', (SELECT count(*) FROM {sql.cleaned("flights")}), count(*)::INT + 1
    FROM assessed WHERE NOT dropped AND column_name NOT IN ({format_each("'{0}'", CAUSE_COLUMNS)})
"""

# Records

JOIN_AIRLINE_NAMES = f"SELECT flight_id, FlightDate, Operating_Airline, Airline FROM {sql.named('flights')}"

AIRLINE_LOOKUP_GAPS = """
SELECT Operating_Airline, n_flights, n_matches, n_names,
    CASE WHEN Operating_Airline IS NULL THEN 'no_code' WHEN n_matches = 0 THEN 'unmatched'
        WHEN n_names = 0 THEN 'unnamed' WHEN n_matches > 1 THEN 'multiplied' ELSE 'ok' END AS status,
    CASE WHEN status = 'unmatched' THEN lookalike END AS suggested_code
FROM (
    SELECT *,
        (SELECT count(*) FROM airlines WHERE Code = Operating_Airline) AS n_matches,
        (SELECT count(DISTINCT Description) FROM airlines WHERE Code = Operating_Airline) AS n_names,
        (SELECT min(Code) FROM airlines
            WHERE upper(trim(Code)) = upper(trim(Operating_Airline))) AS lookalike
    FROM (SELECT Operating_Airline, count(*) AS n_flights FROM flights GROUP BY 1))
"""

FORMAT_CLOCK_TIMES = f"""
SELECT {sql.FORMATTED_TIMES}
FROM (SELECT flight_id, {format_each("{0}", CLOCK_COLUMNS)}, DepTime // 100 AS flight_hour FROM flights)
"""

REPEATED_FLIGHT_RECORDS = f"""
SELECT min(flight_id) AS first_flight_id, FlightDate, Operating_Airline, Flight_Number_Operating_Airline,
    Origin, Dest, CRSDepTime, max(flight_id) AS last_flight_id, count(*) AS n_records,
    count(DISTINCT row({format_each("{0}", RECORD_TYPES)})) AS n_versions
FROM flights GROUP BY ALL HAVING count(*) > 1
"""

# Columns

_AUDIT = """SELECT '{0}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
    coalesce(max(n), 0) AS top_count, count(*) = 1 AS is_constant
    FROM (SELECT count(*) AS n FROM complete GROUP BY {0})"""
COLUMN_CARDINALITY_AUDIT = f"""
WITH complete AS MATERIALIZED (FROM flights WHERE {sql.IS_COMPLETE}) {union_each(_AUDIT, CORE_COLUMNS)}
"""

_CORRELATION = f"""SELECT '{{0}}' AS column_name, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT {{0}}) > 1 AND count(DISTINCT DepDelayMinutes) > 1
        THEN corr({{0}}, DepDelayMinutes) END AS correlation
    FROM flights WHERE {HAS_USABLE_LABEL} AND isfinite({{0}}::DOUBLE)"""
LABEL_CORRELATIONS = union_each(
    _CORRELATION,
    (
        name
        for name, dtype in RECORD_TYPES.items()
        if dtype in ("int", "double") and name != "DepDelayMinutes"
    ),
)

# Delays

DELAY_BY_AIRLINE_TIME_OF_DAY = f"""
SELECT Airline, {sql.time_of_day_sql("DepTime")} AS time_of_day, count(*) AS n_flights,
    avg(DepDelayMinutes) AS mean_delay, max(DepDelayMinutes) AS max_delay, {LATE_SHARE} AS late_share
FROM {sql.named("flights")}
WHERE Airline IS NOT NULL AND isfinite(DepDelayMinutes) AND {sql.IS_COMPLETE} GROUP BY ALL
"""

DELAY_BY_CATEGORY = union_each(
    f"""SELECT '{{0}}' AS column_name, {{0}}::VARCHAR AS category, count(*) AS n_flights,
    avg(DepDelayMinutes) AS mean_delay, stddev_pop(DepDelayMinutes) AS stddev_delay, {LATE_SHARE} AS late_share
    FROM flights WHERE {HAS_USABLE_LABEL} GROUP BY {{0}}""",
    CATEGORICAL_FEATURES,
)

DELAY_OUTLIERS_BY_AIRLINE = """
SELECT Operating_Airline, count(*) - count(delay) AS n_unlabelled, count(*) FILTER (delay <= 600) AS n_kept,
    count(*) FILTER (delay > 600) AS n_outliers, coalesce(sum(delay) FILTER (delay > 600), 0) AS outlier_minutes,
    CASE WHEN sum(delay) > 0 THEN outlier_minutes / sum(delay) END AS outlier_share, max(delay) AS max_delay
FROM (SELECT *, CASE WHEN isfinite(DepDelayMinutes) THEN DepDelayMinutes END AS delay FROM flights)
GROUP BY Operating_Airline
"""

CITY_PAIR_DELAYS = f"""
SELECT split_part(OriginCityName, ',', 1) AS origin_city, split_part(DestCityName, ',', 1) AS dest_city,
    count(*) AS n_flights, count(DISTINCT Operating_Airline) AS n_airlines, avg(DepDelayMinutes) AS mean_delay,
    list_sort(list(DepDelayMinutes))[(count(*) + 1) // 2] AS median_delay,
    list_sort(list(DepDelayMinutes))[(9 * count(*) + 9) // 10] AS p90_delay
FROM flights WHERE {HAS_USABLE_LABEL} AND OriginCityName IS NOT NULL AND DestCityName IS NOT NULL GROUP BY 1, 2
"""

_CAUSE = """SELECT Operating_Airline, Year, '{0}' AS cause,
    count(*) FILTER (isfinite({0}) AND {0} > 0) AS n_flights,
    coalesce(sum({0}) FILTER (isfinite({0}) AND {0} > 0), 0) AS delay_minutes
    FROM flights GROUP BY Operating_Airline, Year"""
DELAY_CAUSE_SHARES = f"""
SELECT *, delay_minutes / sum(delay_minutes) OVER carrier_year AS share
FROM ({union_each(_CAUSE, CAUSE_COLUMNS)})
WINDOW carrier_year AS (PARTITION BY Operating_Airline, Year)
QUALIFY sum(delay_minutes) OVER carrier_year > 0
"""

TIME_OF_DAY_LEAK = f"""
SELECT *, n_flights / sum(n_flights) OVER (PARTITION BY scheduled_bucket) AS share
FROM (
    SELECT {sql.time_of_day_sql("CRSDepTime")} AS scheduled_bucket, {sql.time_of_day_sql("DepTime")} AS actual_bucket,
        count(*) AS n_flights, avg(DepDelayMinutes) AS mean_delay
    FROM flights WHERE {HAS_USABLE_LABEL} AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL GROUP BY ALL)
"""

# Deliveries

_HEADER_FIELDS = f"""(SELECT file_name, position::INT AS position, names[position] AS raw_name,
        replace(trim(names[position], ' ' || chr(9)), ' ', '_') AS name
    FROM (SELECT *, {sql.fields("header")} AS names FROM monthly_files WHERE trim(header) <> ''),
        unnest(range(1, len(names) + 1)) t(position))"""

NORMALIZE_HEADER_NAMES = f"""
SELECT h.*, known_as,
    count(*) OVER file = {len(RECORD_TYPES)} AND count(DISTINCT known_as) OVER file = {len(RECORD_TYPES)} AS file_fits
FROM {_HEADER_FIELDS} h
LEFT JOIN (SELECT unnest([{format_each("'{0}'", RECORD_TYPES)}]) AS known_as) ON lower(known_as) = lower(name)
WINDOW file AS (PARTITION BY file_name)
"""

INFER_FILE_TYPES = f"""
SELECT file_name, position, name AS column_name,
    CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
        WHEN bool_and(value = trim(value) AND {sql.parse_field("value", "date")} IS NOT NULL)
            FILTER (value IS NOT NULL) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(value) AS n_values, count(line_id) - count(value) AS n_empty
FROM (
    SELECT file_name, position, name, line_id, nullif(fields[position], '') AS value
    FROM {_HEADER_FIELDS} LEFT JOIN {sql.DELIVERED_LINES} USING (file_name) WHERE {sql.IS_EXPECTED_FILE})
GROUP BY file_name, position, name
"""

MISFILED_ROWS = f"""
SELECT file_name, count(*) AS n_rows, count(*) FILTER (Year IS NULL) AS n_year_filled,
    count(*) FILTER (Year <> year(first_day)) AS n_year_changed,
    count(*) FILTER (FlightDate < first_day) AS n_late,
    count(*) FILTER (FlightDate >= first_day + INTERVAL 1 MONTH) AS n_early,
    (max(first_day - FlightDate) FILTER (FlightDate < first_day))::INT AS max_days_late
FROM (SELECT *, make_date({sql.FILE_YEAR}, {sql.FILE_MONTH}, 1) AS first_day FROM {sql.DELIVERED_RECORDS})
GROUP BY file_name
"""

# Samples

SAMPLE_FLIGHTS = f"""
SELECT flight_id, Origin, Year, {format_each(sql.draw("sample") + " < {0} / 100 AS in_{0}", ("25", "50", "75"))}
FROM flights
"""

SAMPLE_LADDER_BALANCE = f"""
SELECT pct, dataset, count(flight_id) AS n_rows, count(DISTINCT Origin) AS n_origins,
    avg(DepDelayMinutes) AS mean_delay, stddev_pop(DepDelayMinutes) AS stddev_delay
FROM (FROM unnest([25, 50, 75, 100]) p(pct), unnest(['data', 'train', 'test']) d(dataset))
LEFT JOIN (SELECT *, {sql.draw("sample")} AS drawn, {SPLIT} AS split FROM flights WHERE {HAS_USABLE_LABEL})
    ON drawn < pct / 100 AND dataset IN ('data', split)
GROUP BY ALL
"""

# Features

FEATURE_ROLES = """
WITH roles AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
        CASE WHEN column_name = 'DepDelayMinutes' THEN 'label' WHEN column_name = 'flight_id' THEN 'excluded'
            WHEN column_type = 'VARCHAR' THEN 'categorical'
            WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'continuous' ELSE 'ignored' END AS role
    FROM (DESCRIBE flights))
SELECT *, CASE WHEN role IN ('categorical', 'continuous')
    THEN (row_number() OVER (ORDER BY role, position) - 1)::INT END AS slot
FROM roles
"""

DERIVE_SCHEDULE_FEATURES = f"""
SELECT DISTINCT schedule_id, {format_each("{0}::VARCHAR AS {0}", CALENDAR_COLUMNS)},
    Origin AS OriginAirport, Dest AS DestAirport,
    {format_each("split_part({0}, ',', 1) AS {0}", ("OriginCityName", "DestCityName"))},
    {sql.minutes("CRSDepTime")} AS CRSDepTimeMinutes, {sql.minutes("CRSArrTime")} AS CRSArrTimeMinutes,
    CRSElapsedTime, Distance
FROM flight_schedule
"""


def _category_index_ctes(source_sql: str) -> str:
    """Build the CTEs `rows`, `cells` (unpivoted categories), `vocabulary` (training categories) and `indexed`."""
    unpivot_template = f"""SELECT flight_id, {IS_TRAIN} AS trains, '{{0}}' AS column_name, {{0}} AS category,
        list_position({list(CATEGORICAL_FEATURES)}, '{{0}}') AS block FROM rows"""
    return f"""rows AS MATERIALIZED {source_sql}, cells AS MATERIALIZED ({union_each(unpivot_template, CATEGORICAL_FEATURES)}),
    vocabulary AS MATERIALIZED (
        SELECT column_name, category,
            (row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, category) - 1)::INT AS idx,
            (row_number() OVER (ORDER BY block, count(*) DESC, category) - 1)::INT AS position
        FROM cells WHERE trains AND category IS NOT NULL GROUP BY block, column_name, category),
    indexed AS (
        SELECT c.*, v.position, v.category AS known,
            coalesce(idx, (SELECT count(*) FROM vocabulary w WHERE w.column_name = c.column_name))::INT AS idx
        FROM cells c LEFT JOIN vocabulary v ON v.column_name = c.column_name AND v.category = c.category)"""


def _min_max_scale_sql(name: str) -> str:
    train_min, train_max = (
        f"{agg_func}({name}) FILTER {IS_TRAIN} OVER ()" for agg_func in ("min", "max")
    )
    return f"CASE WHEN {train_max} = {train_min} THEN 0.5 ELSE ({name} - {train_min}) / ({train_max} - {train_min}) END"


INDEX_CATEGORIES = f"""
WITH {_category_index_ctes(sql.FEATURE_ROWS)},
slots AS (
    SELECT column_name, idx, category FROM vocabulary
    UNION ALL
    SELECT name, (SELECT count(*) FROM vocabulary WHERE column_name = name)::INT, NULL
    FROM unnest({list(CATEGORICAL_FEATURES)}) t(name))
SELECT column_name, idx, slots.category, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test
FROM slots LEFT JOIN indexed USING (column_name, idx) GROUP BY ALL
"""

ONE_HOT_ENCODE = f"""
WITH {_category_index_ctes(sql.FEATURE_ROWS)}
SELECT flight_id, {SPLIT} AS split, (SELECT count(*) FROM vocabulary)::INT AS width,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS ones
FROM indexed GROUP BY flight_id
"""

MIN_MAX_SCALE = f"""
SELECT flight_id, {SPLIT} AS split, {_min_max_scale_sql("CRSElapsedTime")} AS elapsed_scaled,
    {_min_max_scale_sql("Distance")} AS distance_scaled, {_min_max_scale_sql("CRSDepTime")} AS dep_time_scaled,
    {_min_max_scale_sql("CRSArrTime")} AS arr_time_scaled
FROM {sql.FEATURE_ROWS} WHERE {sql.HAS_FINITE_NUMERICS}
"""

_SCALED_ENTRIES = "\nUNION ALL ".join(
    f"SELECT flight_id, (SELECT count(*) FROM vocabulary) + {offset}, {_min_max_scale_sql(name)} FROM rows"
    for offset, name in enumerate(NUMERIC_FEATURES)
)
LINEAR_FEATURE_VECTORS = f"""
WITH {_category_index_ctes(sql.EXAMPLES)}
SELECT flight_id, position::INT AS position, entry, ((SELECT count(*) FROM vocabulary) + 4)::INT AS width
FROM (SELECT flight_id, position, 1.0::DOUBLE AS entry FROM indexed WHERE position IS NOT NULL
    UNION ALL {_SCALED_ENTRIES})
WHERE entry <> 0
"""

TREE_FEATURE_VECTORS = f"""
WITH {_category_index_ctes(sql.EXAMPLES)}
SELECT flight_id, {SPLIT} AS split, DepDelayMinutes, list_concat(indices, [{format_each("{0}", NUMERIC_FEATURES)}]) AS features
FROM rows JOIN (SELECT flight_id, list(idx::DOUBLE ORDER BY block) AS indices FROM indexed GROUP BY 1)
    USING (flight_id)
"""

UNSEEN_CATEGORIES = "WITH planned AS (SELECT DISTINCT * FROM flight_schedule) " + union_each(
    f"""SELECT '{{0}}' AS column_name, {{0}}::VARCHAR AS category, count(*) AS n_planned,
    count(*) / (SELECT count(*) FROM planned) AS share, min(FlightDate) AS first_date
    FROM planned ANTI JOIN (FROM flights WHERE {HAS_USABLE_LABEL}) USING ({{0}}) GROUP BY {{0}}""",
    CATEGORICAL_FEATURES,
)

GROUP_MEAN_BASELINE = f"""
WITH used AS (SELECT *, CRSDepTime // 100 AS hour, {IS_TRAIN} AS trains FROM flights WHERE {HAS_USABLE_LABEL}),
means AS (
    SELECT Operating_Airline, hour, avg(DepDelayMinutes) AS mean, count(*) AS n FROM used WHERE trains GROUP BY ALL)
SELECT flight_id, DepDelayMinutes, coalesce(mean, (SELECT avg(DepDelayMinutes) FROM used WHERE trains)) AS prediction,
    CASE WHEN n IS NULL THEN 'overall' ELSE 'airline_hour' END AS basis,
    coalesce(n, (SELECT count(*) FROM used WHERE trains)) AS n_basis
FROM used LEFT JOIN means USING (Operating_Airline, hour) WHERE NOT trains
"""

# Forecasts

_PAIRS = f"""(SELECT *, abs(prediction - DepDelayMinutes) AS abs_error
    FROM {sql.latest("forecast_log", "flight_id, model", "scored_at DESC, forecast_id DESC")}
    JOIN flights USING (flight_id) WHERE isfinite(prediction) AND {HAS_USABLE_LABEL})"""

REGRESSION_METRICS = f"""
SELECT model, count(*) AS n_pairs, sqrt(avg(abs_error ^ 2)) AS rmse, avg(abs_error ^ 2) AS mse, avg(abs_error) AS mae,
    CASE WHEN count(DISTINCT DepDelayMinutes) > 1 THEN 1 - mse / var_pop(DepDelayMinutes) END AS r2,
    avg((prediction - mean_delay) ^ 2) AS explained_variance
FROM (SELECT *, avg(DepDelayMinutes) OVER (PARTITION BY model) AS mean_delay FROM {_PAIRS}) GROUP BY model
"""

ERRORS_BY_SEGMENT = f"""
SELECT model, dimension,
    CASE dimension WHEN 'airline' THEN Operating_Airline WHEN 'origin' THEN Origin
        ELSE strftime(FlightDate, '%Y-%m') END AS segment,
    count(*) AS n_pairs, avg(DepDelayMinutes) AS mean_delay, avg(prediction) AS mean_prediction,
    avg(abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse
FROM {_PAIRS}, unnest(['airline', 'origin', 'month']) t(dimension) GROUP BY ALL
"""

FORECAST_CALIBRATION = f"""
SELECT model, (10 * place // n + 1)::INT AS decile, count(*) AS n_pairs, min(prediction) AS min_prediction,
    max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(DepDelayMinutes) AS mean_delay,
    {LATE_SHARE} AS late_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY prediction, flight_id) - 1 AS place,
        count(*) OVER (PARTITION BY model) AS n
    FROM {_PAIRS})
GROUP BY ALL
"""

WORST_FORECAST_MISSES = f"""
SELECT model, Origin,
    (row_number() OVER (PARTITION BY model, Origin ORDER BY abs_error DESC, flight_id))::INT AS miss_rank,
    flight_id, FlightDate, DepDelayMinutes, prediction, abs_error
FROM {_PAIRS} QUALIFY miss_rank <= 5
"""

MODEL_HEAD_TO_HEAD = f"""
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_flights,
    count(*) FILTER (a.abs_error < b.abs_error) AS wins_a, count(*) FILTER (a.abs_error > b.abs_error) AS wins_b,
    count(*) FILTER (a.abs_error = b.abs_error) AS ties, avg(a.abs_error) AS mae_a, avg(b.abs_error) AS mae_b
FROM {_PAIRS} a JOIN {_PAIRS} b ON a.flight_id = b.flight_id AND a.model < b.model GROUP BY ALL
"""

# Ledgers

BEST_MODEL_PER_SIZE = f"""
WITH runs AS MATERIALIZED (FROM {sql.LEDGER_RUNS} WHERE model IS NOT NULL AND rmse IS NOT NULL)
SELECT bucket, pct, (SELECT count(*) FROM runs r WHERE r.bucket = w.bucket AND r.pct = w.pct) AS n_runs,
    run_key, model, rmse, train_time,
    (SELECT min(rmse) FROM runs r WHERE r.bucket = w.bucket AND r.pct = w.pct AND r.model <> w.model) AS runner_up_rmse
FROM {sql.latest("runs", "bucket, pct", "rmse, run_key")} w
"""

EXECUTOR_SPEEDUP = f"""
WITH runs AS MATERIALIZED (
    FROM {sql.LEDGER_RUNS} WHERE model IS NOT NULL AND train_time > 0 AND NOT regexp_matches(run_key, '-0[0-9]'))
SELECT model, pct, executors, count(*) AS n_buckets, median(speedup) AS median_speedup,
    min(speedup) AS min_speedup, max(speedup) AS max_speedup, median(speedup) * 2 / executors AS efficiency
FROM (
    SELECT model, pct, more.executors, two.train_time / more.train_time AS speedup
    FROM runs more JOIN runs two USING (bucket, model, pct) WHERE two.executors = 2 AND more.executors > 2)
GROUP BY model, pct, executors
"""

# Drift

_SHIFT = """SELECT '{{0}}' AS feature, '{kind}' AS kind, (SELECT count(*) FROM past) AS n_examples,
    (SELECT count(*) FROM planned WHERE {known}) AS n_planned,
    (SELECT count(*) FROM planned WHERE ({known}) IS NOT TRUE) AS n_missing,
    (SELECT {distance} FROM (
        SELECT sum(a) OVER {frame} / nullif(sum(a) OVER (), 0) - sum(b) OVER {frame} / nullif(sum(b) OVER (), 0) AS gap
        FROM (SELECT v, sum(a) AS a, sum(1 - a) AS b FROM (
            SELECT {{0}} AS v, 1 AS a FROM past UNION ALL SELECT {{0}}, 0 FROM planned WHERE {known}) GROUP BY v))
    )::DOUBLE AS distance"""
_CATEGORY_SHIFT = _SHIFT.format(
    kind="categorical",
    known="{0} IS NOT NULL",
    distance="sum(abs(gap)) / 2",
    frame="(PARTITION BY v)",
)
_NUMBER_SHIFT = _SHIFT.format(
    kind="continuous",
    known="isfinite({0})",
    distance="max(abs(gap))",
    frame="(ORDER BY v)",
)
FEATURE_DRIFT = f"""
WITH past AS MATERIALIZED {sql.EXAMPLES},
planned AS MATERIALIZED {sql.FEATURE_ROWS.replace("FROM flights", "FROM (SELECT DISTINCT * FROM flight_schedule)")}
{union_each(_CATEGORY_SHIFT, CATEGORICAL_FEATURES)} UNION ALL {union_each(_NUMBER_SHIFT, NUMERIC_FEATURES)}
"""

COLUMN_PRESENCE_BY_FILE = f"""
WITH deliveries AS (
    SELECT file_name, list_transform({sql.fields("header")}, lambda n: lower(replace(trim(n), ' ', '_'))) AS names
    FROM monthly_files WHERE {sql.IS_DELIVERY_FILE} AND trim(header) <> ''),
lines AS MATERIALIZED (SELECT file_name, {sql.fields("line")} AS fields FROM monthly_lines WHERE trim(line) <> ''),
places AS (
    SELECT file_name, column_name, list_position(names, column_name) AS place
    FROM deliveries, (SELECT DISTINCT unnest(names) AS column_name FROM deliveries))
SELECT file_name, column_name, place IS NOT NULL AS in_header, count(fields) AS n_rows,
    count(fields) FILTER (place IS NULL) AS n_excused,
    count(fields) FILTER (place IS NOT NULL AND coalesce(fields[place], '') = '') AS n_empty
FROM places LEFT JOIN lines USING (file_name) GROUP BY file_name, column_name, place
"""

LEDGER_COMMITS = f"""
WITH reports AS (SELECT DISTINCT bucket, run_key, finished_at, report_id, rmse FROM {sql.KEYED_REPORTS})
SELECT r.bucket, row_number() OVER (PARTITION BY r.bucket ORDER BY finished_at, report_id) AS commit_number,
    r.run_key, report_id,
    CASE WHEN lag(report_id) OVER earlier IS NULL AND e.run_key IS NULL THEN 'insert' ELSE 'replace' END AS action,
    lag(report_id) OVER earlier AS replaced_report_id,
    CASE WHEN lag(report_id) OVER earlier IS NULL THEN e.rmse ELSE lag(r.rmse) OVER earlier END AS replaced_rmse,
    r.rmse, lead(report_id) OVER earlier IS NULL AS is_current
FROM reports r LEFT JOIN {sql.LEDGER_ENTRIES} e ON e.bucket = r.bucket AND e.run_key = r.run_key
WINDOW earlier AS (PARTITION BY r.bucket, r.run_key ORDER BY finished_at, report_id)
"""

TRACE_KNOCK_ON_DELAYS = """
WITH RECURSIVE delayed AS (FROM flights WHERE isfinite(LateAircraftDelay) AND LateAircraftDelay > 0),
links AS MATERIALIZED (
    SELECT f.flight_id, i.flight_id AS parent
    FROM delayed f JOIN flights i ON i.Tail_Number = f.Tail_Number AND i.FlightDate = f.FlightDate
        AND i.Dest = f.Origin AND i.Cancelled = 0 AND i.CRSDepTime < f.CRSDepTime
    QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY i.CRSDepTime DESC, i.flight_id DESC) = 1),
ancestors(flight_id, ancestor, n_hops) AS (
    SELECT flight_id, parent, 1 FROM links
    UNION ALL SELECT a.flight_id, l.parent, a.n_hops + 1 FROM ancestors a JOIN links l ON l.flight_id = a.ancestor),
traced AS (SELECT flight_id, max(n_hops) AS n_hops, arg_max(ancestor, n_hops) AS root FROM ancestors GROUP BY 1)
SELECT f.flight_id, f.LateAircraftDelay, coalesce(n_hops, 0) AS n_hops,
    root AS root_flight_id, r.Origin AS root_origin, r.DepDelayMinutes AS root_delay,
    CASE WHEN root IS NOT NULL THEN sum(f.LateAircraftDelay) OVER (PARTITION BY root) END AS root_knock_on_minutes
FROM delayed f LEFT JOIN traced USING (flight_id) LEFT JOIN flights r ON r.flight_id = root
"""
