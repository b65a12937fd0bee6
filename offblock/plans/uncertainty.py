"""Probabilistic forecasts: disruption probabilities and delay prediction intervals."""

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import (
    SCHEDULE_ROLES,
    select_training_examples,
    has_label,
    is_cancelled,
    is_late,
    deduplicate_schedule,
    trains,
    with_schedule_features,
)
from offblock.functions.clock import hhmm_hour, time_of_day
from offblock.models.families import LINEAR, LOGISTIC
from offblock.models.scoring import PREDICTION, predict, predict_all_rows
from offblock.models.training import fit_model
from offblock.operators.nulls import drop_incomplete_rows
from offblock.operators.ranking import value_at_position, with_positions
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.saved_models import fit_record, model_set
from offblock.sources.tables import (
    materialized,
    read_table,
    create_small_table,
    table_path,
    write_parquet,
)
from offblock.workspace import AtomicStage, Workspace

log = logging.getLogger(__name__)

OUTCOMES = ("on_time", "late", "cancelled")

_CALIBRATION_TYPES = {
    "time_of_day": "string",
    "n_calibration": "bigint",
    "below": "double",
    "above": "double",
}


def outcome() -> Column:
    """Classify a flight as one of `OUTCOMES`, or null if it is not cancelled and has no finite delay."""
    return F.when(is_cancelled(), "cancelled").when(
        has_label(), F.when(is_late(), "late").otherwise("on_time")
    )


def fit_outcome_model(
    flights: DataFrame, strength: float = 0.05
) -> tuple[PipelineModel, dict]:
    """Fit a multinomial logistic regression on the training split and evaluate it on the test split.

    The L2 penalty is `strength` times the squared coefficients of the standardised features. The returned
    metadata includes the `outcomes` seen in training, ordered as in the model's probability vector, the
    `log_loss`, and the `baseline_log_loss` of always predicting the training class frequencies.
    """
    examples = (
        with_schedule_features(flights)
        .withColumn("outcome", outcome())
        .filter(SCHEDULE_ROLES.has_numbers())
    )
    examples = drop_incomplete_rows(examples, [*SCHEDULE_ROLES.categorical, "outcome"])
    class_counts = dict(
        sorted(examples.filter(trains()).groupBy("outcome").count().collect())
    )
    n_train = sum(class_counts.values())
    if not n_train:
        raise ValueError("There are no rows to train on")
    examples = examples.withColumn(
        "outcome",
        (F.array_position(F.lit(list(class_counts)), F.col("outcome")) - 1).cast("int"),
    )
    # MLlib halves the penalty and standardises by the sample rather than the population standard deviation.
    reg_param = 2 * strength * (n_train - 1) / n_train
    roles = replace(SCHEDULE_ROLES, label="outcome")
    model = fit_model(
        LOGISTIC, examples.filter(trains()), roles, FLIGHT_ID, reg_param=reg_param
    )

    def log_loss(probabilities: Column) -> Column:
        return F.avg(
            F.coalesce(-F.log(F.get(probabilities, F.col("outcome"))), F.lit(math.inf))
        )

    test_metrics = model.transform(examples.filter(~trains())).agg(
        F.count("*").alias("n_test"),
        log_loss(vector_to_array("probability")).alias("log_loss"),
        log_loss(F.lit([count / n_train for count in class_counts.values()])).alias(
            "baseline_log_loss"
        ),
    )
    return model, {
        "outcomes": list(class_counts),
        "n_train": n_train,
        **test_metrics.first().asDict(),
    }


def score_disruption_risk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write `disruption_risk`: each scheduled flight's probability of being on time, late or cancelled.

    Unlike the delay models, this model also trains on cancelled flights and outliers. An outcome not
    seen in training has probability 0. A flight missing a numeric feature has null probabilities.
    """
    workspace = Workspace.at(spark, root)
    model, metadata = _fit_save_and_reload(
        workspace, data_dir, "disruption", fit_outcome_model
    )
    log.info(
        "The test log loss is %(log_loss)s, against %(baseline_log_loss)s for the training shares",
        metadata,
    )
    scheduled_flights = deduplicate_schedule(
        read_table(spark, data_dir, "flight_schedule"), SCHEDULE_ROLES.features
    )
    probabilities = F.map_from_arrays(
        F.lit(metadata["outcomes"]), vector_to_array("probability")
    )
    probability_columns = [
        F.when(
            F.col("scored"),
            F.coalesce(F.try_element_at(probabilities, F.lit(name)), F.lit(0.0)),
        ).alias(f"p_{name}")
        for name in OUTCOMES
    ]
    scored = predict_all_rows(
        model,
        with_schedule_features(scheduled_flights),
        SCHEDULE_ROLES,
        keep=["schedule_id", *probability_columns],
    )
    return write_parquet(
        scored.drop("scored", "n_unseen", PREDICTION), workspace.path("disruption_risk")
    )


def residual_bounds(
    residuals: DataFrame, group_column: str, inverse_alpha: int = 10
) -> DataFrame:
    """Compute split conformal bounds on `residual` per group, with miscoverage rate 1 / `inverse_alpha`.

    `below` and `above` are the exact k-th smallest and k-th largest residuals, and `n_calibration` is
    the group size. The bounds are null if a group is too small for the requested coverage.
    """
    n = F.col("group_size")
    k = F.nullif(F.floor((n + 1) / (2 * inverse_alpha)), F.lit(0))
    residual_counts = residuals.groupBy(group_column, "residual").count()
    return (
        with_positions(residual_counts, [group_column], ["residual"], weight="count")
        .groupBy(group_column)
        .agg(
            F.sum("count").alias("n_calibration"),
            value_at_position("residual", k).alias("below"),
            value_at_position("residual", n + 1 - k).alias("above"),
        )
    )


def fit_delay_ranges(flights: DataFrame) -> tuple[PipelineModel, dict]:
    """Fit a ridge model on the training split and compute its `calibration` by time of day on the test split."""
    examples = select_training_examples(_with_time_of_day(flights))
    model = fit_model(LINEAR, examples.filter(trains()), SCHEDULE_ROLES, FLIGHT_ID)
    residual = (F.col(LABEL) - F.col(PREDICTION)).alias("residual")
    with materialized(
        predict(model, examples.filter(~trains())).select("time_of_day", residual)
    ) as residuals:
        return model, {
            "calibration": [
                row.asDict()
                for row in residual_bounds(residuals, "time_of_day").collect()
            ]
        }


def forecast_delay_ranges(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write `delay_ranges`: a 90% prediction interval for each scheduled flight's delay.

    The interval is the ridge prediction plus the residual bounds of held-out flights with the same
    scheduled time of day. It is null if the flight is missing a numeric feature or there are fewer
    than 19 such held-out flights.
    """
    workspace = Workspace.at(spark, root)
    model, metadata = _fit_save_and_reload(
        workspace, data_dir, "delay_ranges", fit_delay_ranges
    )
    # Small enough to broadcast: one row per time of day.
    calibration = F.broadcast(
        create_small_table(
            spark, (row.values() for row in metadata["calibration"]), _CALIBRATION_TYPES
        )
    )
    schedule = read_table(spark, data_dir, "flight_schedule")
    scheduled_flights = _with_time_of_day(
        deduplicate_schedule(schedule, SCHEDULE_ROLES.features)
    )
    scored = predict_all_rows(
        model,
        with_schedule_features(scheduled_flights),
        SCHEDULE_ROLES,
        keep=["schedule_id", "time_of_day"],
    )
    intervals = scored.join(calibration, "time_of_day", "left").select(
        "schedule_id",
        "time_of_day",
        F.coalesce("n_calibration", F.lit(0)).alias("n_calibration"),
        PREDICTION,
        (F.col(PREDICTION) + F.col("below")).alias("delay_low"),
        (F.col(PREDICTION) + F.col("above")).alias("delay_high"),
    )
    return write_parquet(intervals, workspace.path("delay_ranges"))


def _with_time_of_day(flights: DataFrame) -> DataFrame:
    return flights.withColumn(
        "time_of_day", time_of_day(hhmm_hour(F.col("CRSDepTime")))
    )


def _fit_save_and_reload(
    workspace: Workspace,
    data_dir: str,
    name: str,
    fit_fn: Callable[[DataFrame], tuple[PipelineModel, Mapping]],
) -> tuple[PipelineModel, dict]:
    """Fit a model on the flights, overwrite `schedule_models/<name>`, and reload the model and its metadata."""
    spark = workspace.spark
    path = workspace.path("schedule_models", name)

    def fit_and_save(attempt_workspace: Workspace) -> dict:
        with model_set(spark, attempt_workspace.path("schedule_models")) as models:
            if models.record_of(name) is None:
                models.add(name, *fit_fn(read_table(spark, data_dir, "flights")))
            return models.record_of(name)

    AtomicStage(
        workspace, f"schedule-{name}", [table_path(data_dir, "flights")], [path]
    ).run(fit_and_save)
    return PipelineModel.load(path), fit_record(spark, path)
