"""Features derived from earlier flights: rolling delays and the aircraft's inbound leg."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.flights import has_usable_label
from offblock.functions.clock import hhmm_to_minutes
from offblock.operators.joins import broadcast_if_small
from offblock.operators.ranking import latest_per_key
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.tables import materialized, read_table, write_parquet
from offblock.workspace import Workspace

HISTORY_DAYS = 28

_STOP_KEY = ("Tail_Number", "FlightDate", "Origin")


def compute_rolling_delays(
    flights: DataFrame, key: str, name: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute the rolling `n_<name>` and `<name>_delay` for each key and date that has flights.

    These are the count and mean of usable delays from 1 to `days` days earlier, and are null if that
    window is empty. Delays are pre-aggregated by day, so even the busiest airport has one row per day.
    """
    daily = (
        flights.dropna(subset=[key, "FlightDate"])
        .groupBy(key, "FlightDate")
        .agg(
            F.count_if(has_usable_label()).alias("n"),
            F.sum(F.when(has_usable_label(), F.col(LABEL))).alias("total"),
        )
    )
    lookback_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("FlightDate").cast("long"))
        .rangeBetween(-days, -1)
    )
    n = F.sum("n").over(lookback_window)
    total = F.sum("total").over(lookback_window)
    return daily.select(
        key,
        "FlightDate",
        n.alias(f"n_{name}"),
        F.try_divide(total, n).alias(f"{name}_delay"),
    )


def with_inbound_leg(departures: DataFrame, flights: DataFrame) -> DataFrame:
    """Add `inbound_flight_id`, `inbound_delay` and `turn_minutes` from the aircraft's inbound leg.

    The inbound leg is the aircraft's latest non-cancelled, same-day flight into the origin with a strictly
    earlier scheduled departure. Ties go to the highest ID. If there is none, all three columns are null.

    Legs are deduplicated by scheduled departure time, which bounds the array size per join key even
    when a placeholder tail number is shared by a large fraction of all flights.
    """
    arrivals = (
        flights.filter(F.col("Cancelled") == 0)
        .withColumn("Origin", F.col("Dest"))
        .select(*_STOP_KEY, "CRSDepTime", FLIGHT_ID, LABEL, "CRSArrTime")
        .dropna(subset=[*_STOP_KEY, "CRSDepTime"])
    )
    legs_by_stop = (
        latest_per_key(arrivals, [*_STOP_KEY, "CRSDepTime"], [FLIGHT_ID])
        .groupBy(*_STOP_KEY)
        .agg(
            F.collect_list(
                F.struct("CRSDepTime", FLIGHT_ID, LABEL, "CRSArrTime")
            ).alias("_legs")
        )
    )
    dep_time, leg = F.col("CRSDepTime"), F.col("_leg")
    turnaround = F.try_subtract(
        hhmm_to_minutes(dep_time), hhmm_to_minutes(leg["CRSArrTime"])
    )
    return (
        departures.join(legs_by_stop, list(_STOP_KEY), "left")
        .withColumn(
            "_leg",
            F.array_max(
                F.filter("_legs", lambda candidate: candidate["CRSDepTime"] < dep_time)
            ),
        )
        .withColumns(
            {
                "inbound_flight_id": leg[FLIGHT_ID],
                "inbound_delay": leg[LABEL],
                "turn_minutes": turnaround,
            }
        )
        .drop("_legs", "_leg")
    )


def flight_history_features(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Write each flight's rolling origin and carrier delays and inbound leg to `history_features`.

    Every flight gets a row; null codes, dates and times never match. To avoid target leakage, features
    exclude the flight's own delay and all later days. Rerunning overwrites the table.
    """
    flights = read_table(spark, data_dir, "flights")
    departures = flights.select(
        FLIGHT_ID, *_STOP_KEY, "Operating_Airline", "CRSDepTime"
    )
    with (
        materialized(
            compute_rolling_delays(flights, "Origin", "origin", days)
        ) as origin_delays,
        materialized(
            compute_rolling_delays(flights, "Operating_Airline", "carrier", days)
        ) as carrier_delays,
    ):
        features = (
            with_inbound_leg(departures, flights)
            .join(broadcast_if_small(origin_delays), ["Origin", "FlightDate"], "left")
            .join(
                broadcast_if_small(carrier_delays),
                ["Operating_Airline", "FlightDate"],
                "left",
            )
            .fillna(0, ["n_origin", "n_carrier"])
            .select(
                FLIGHT_ID,
                *("n_origin", "origin_delay", "n_carrier", "carrier_delay"),
                *("inbound_flight_id", "inbound_delay", "turn_minutes"),
            )
        )
        return write_parquet(
            features, Workspace.at(spark, root).path("history_features")
        )
