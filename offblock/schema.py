"""Column names, types and groups for flight records and related tables."""

FLIGHT_ID = "flight_id"
LABEL = "DepDelayMinutes"

# Schema of a raw flight record, in the usual source column order.
RECORD_TYPES = {
    "Year": "int",
    "Quarter": "int",
    "Month": "int",
    "DayOfMonth": "int",
    "DayOfWeek": "int",
    "FlightDate": "date",
    "Marketing_Airline_Network": "string",
    "Operated_or_Branded_Code_Share_Partners": "string",
    "DOT_ID_Marketing_Airline": "bigint",
    "IATA_Code_Marketing_Airline": "string",
    "Flight_Number_Marketing_Airline": "int",
    "Originally_Scheduled_Code_Share_Airline": "string",
    "Operating_Airline": "string",
    "DOT_ID_Operating_Airline": "bigint",
    "IATA_Code_Operating_Airline": "string",
    "Tail_Number": "string",
    "Flight_Number_Operating_Airline": "int",
    "OriginAirportID": "bigint",
    "OriginAirportSeqID": "bigint",
    "OriginCityMarketID": "bigint",
    "Origin": "string",
    "OriginCityName": "string",
    "OriginStateFips": "int",
    "OriginStateName": "string",
    "OriginWac": "int",
    "DestAirportID": "bigint",
    "DestAirportSeqID": "bigint",
    "DestCityMarketID": "bigint",
    "Dest": "string",
    "DestCityName": "string",
    "DestStateFips": "int",
    "DestStateName": "string",
    "DestWac": "int",
    "CRSDepTime": "int",
    "DepTime": "int",
    "DepDelay": "double",
    "DepDelayMinutes": "double",
    "DepDel15": "double",
    "DepartureDelayGroups": "double",
    "DepTimeBlk": "string",
    "TaxiOut": "double",
    "WheelsOff": "int",
    "WheelsOn": "int",
    "TaxiIn": "double",
    "CRSArrTime": "int",
    "ArrTime": "int",
    "ArrDelay": "double",
    "ArrDelayMinutes": "double",
    "ArrDel15": "double",
    "ArrivalDelayGroups": "double",
    "ArrTimeBlk": "string",
    "Cancelled": "double",
    "CancellationCode": "string",
    "Diverted": "double",
    "CRSElapsedTime": "double",
    "ActualElapsedTime": "double",
    "AirTime": "double",
    "Flights": "double",
    "Distance": "double",
    "DistanceGroup": "int",
    "CarrierDelay": "double",
    "WeatherDelay": "double",
    "NASDelay": "double",
    "SecurityDelay": "double",
    "LateAircraftDelay": "double",
    "FirstDepTime": "int",
    "DivAirportLandings": "int",
    "Div1Airport": "string",
    "Div2Airport": "string",
    "Duplicate": "string",
}
FLIGHT_TYPES = {FLIGHT_ID: "bigint", **RECORD_TYPES}

# Columns that duplicate information in other columns. The last is the row index left by pandas exports.
REDUNDANT_COLUMNS = (
    "Quarter",
    "Marketing_Airline_Network",
    "DOT_ID_Marketing_Airline",
    "IATA_Code_Marketing_Airline",
    "Flight_Number_Marketing_Airline",
    "Operating_Airline",
    "IATA_Code_Operating_Airline",
    "Tail_Number",
    "Flight_Number_Operating_Airline",
    "OriginAirportID",
    "OriginAirportSeqID",
    "OriginCityMarketID",
    "OriginStateFips",
    "OriginStateName",
    "OriginWac",
    "DestAirportID",
    "DestAirportSeqID",
    "DestCityMarketID",
    "DestStateFips",
    "DestStateName",
    "DestWac",
    "DepDel15",
    "DepTimeBlk",
    "WheelsOff",
    "WheelsOn",
    "ArrDel15",
    "ArrTimeBlk",
    "Diverted",
    "DistanceGroup",
    "__index_level_0__",
)

# Minutes of delay by cause, populated only for flights that arrive at least 15 minutes late.
CAUSE_COLUMNS = (
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

# Sparse columns, populated only for code-share swaps, cancellations, gate returns or diversions.
RARE_COLUMNS = (
    "Originally_Scheduled_Code_Share_Airline",
    "CancellationCode",
    "FirstDepTime",
    "Div1Airport",
    "Div2Airport",
)

# Columns that are populated for every completed flight and retained after cleaning.
CORE_COLUMNS = tuple(
    name
    for name in RECORD_TYPES
    if name not in REDUNDANT_COLUMNS + CAUSE_COLUMNS + RARE_COLUMNS
)
CLOCK_COLUMNS = ("CRSDepTime", "DepTime", "CRSArrTime", "ArrTime")
CALENDAR_COLUMNS = ("Year", "Month", "DayOfMonth", "DayOfWeek")

CLEANED_TYPES = {
    **{
        name: "string" if name in CLOCK_COLUMNS else RECORD_TYPES[name]
        for name in CORE_COLUMNS
    },
    "Airline": "string",
    "time_of_day": "string",
}

MODELLING_TYPES = {
    FLIGHT_ID: "bigint",
    **dict.fromkeys(CALENDAR_COLUMNS, "string"),
    "OriginAirport": "string",
    "DestAirport": "string",
    "Airline": "string",
    "time_of_day": "string",
    "CRSElapsedTime": "double",
    "Distance": "double",
    "CRSDepTimeMinutes": "int",
    "CRSArrTimeMinutes": "int",
    LABEL: "double",
}

SCHEDULE_TYPES = {
    "schedule_id": "bigint",
    **{
        name: RECORD_TYPES[name]
        for name in (
            *CALENDAR_COLUMNS,
            "FlightDate",
            "Operating_Airline",
            "Flight_Number_Operating_Airline",
            "Origin",
            "OriginCityName",
            "Dest",
            "DestCityName",
            "CRSDepTime",
            "CRSArrTime",
            "CRSElapsedTime",
            "Distance",
        )
    },
}

FORECAST_TYPES = {
    "forecast_id": "bigint",
    FLIGHT_ID: "bigint",
    "model": "string",
    "scored_at": "timestamp_ntz",
    "prediction": "double",
}

# Metrics recorded for each run in a results ledger; `train_time` and `inference_time` are in seconds.
ERROR_METRICS = ("rmse", "mse", "mae", "r2", "explained_variance")
LEDGER_METRICS = (*ERROR_METRICS, "train_time", "inference_time")

RUN_REPORT_TYPES = {
    "report_id": "bigint",
    "bucket": "string",
    "model": "string",
    "pct": "int",
    "executors": "int",
    "finished_at": "timestamp_ntz",
    **dict.fromkeys(LEDGER_METRICS, "double"),
}
