"""Root cause tracing for knock-on delays, which are delays attributed to a late inbound aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.values import is_finite
from offblock.operators.joins import resolve_roots
from offblock.plans.history import with_inbound_leg
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.tables import materialize, read_table

KNOCK_ON_COLUMN = "LateAircraftDelay"


def trace_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late-aircraft delay to its root: the same aircraft's flight that day where the delay began.

    The traversal follows inbound legs for as long as they also have a late-aircraft delay.
    `root_knock_on_minutes` is the total delay propagated from the root. A flight without an inbound
    leg has zero hops and a null root, though it may be the root of other flights.
    """
    flights = read_table(spark, data_dir, "flights")
    delayed_flights = flights.filter(
        is_finite(F.col(KNOCK_ON_COLUMN)) & (F.col(KNOCK_ON_COLUMN) > 0)
    )
    edges = materialize(
        with_inbound_leg(delayed_flights, flights).select(
            FLIGHT_ID, KNOCK_ON_COLUMN, "inbound_flight_id"
        )
    )
    has_parent = F.col("inbound_flight_id").isNotNull()

    traced = resolve_roots(edges.filter(has_parent), FLIGHT_ID, "inbound_flight_id")
    traced = traced.withColumnRenamed("inbound_flight_id", "root_flight_id")
    root_totals = traced.groupBy("root_flight_id").agg(
        F.sum(KNOCK_ON_COLUMN).alias("root_knock_on_minutes")
    )
    root_attributes = flights.select(FLIGHT_ID, "Origin", LABEL).toDF(
        "root_flight_id", "root_origin", "root_delay"
    )
    roots = materialize(root_totals.join(root_attributes, "root_flight_id"))
    untraced = edges.filter(~has_parent).select(
        FLIGHT_ID, KNOCK_ON_COLUMN, F.lit(0).alias("n_hops")
    )
    return (
        traced.join(roots, "root_flight_id")
        .select(
            FLIGHT_ID,
            KNOCK_ON_COLUMN,
            "n_hops",
            "root_flight_id",
            "root_origin",
            "root_delay",
            "root_knock_on_minutes",
        )
        .unionByName(untraced, allowMissingColumns=True)
    )
