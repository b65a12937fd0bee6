"""Champion/challenger promotion: replace production models that a retrained model beats on holdout data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import SCHEDULE_ROLES_WITHOUT_YEAR, select_training_examples
from offblock.functions.metrics import root_mean_squared_error
from offblock.models.families import LINEAR
from offblock.models.scoring import PREDICTION, predict
from offblock.models.training import fit_model
from offblock.plans.updates import apply_revisions
from offblock.reports.forecasts import join_forecasts_to_actuals
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.registry import ModelRegistry
from offblock.sources.tables import materialized, read_table
from offblock.workspace import Workspace

HOLDOUT_START_DATE = date(2022, 1, 1)
CHALLENGER = "challenger"


def compare_with_challenger(forecasts: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare each logged model's RMSE with the challenger's on the same flights.

    `scored` holds labeled flights with a `challenger` prediction. `promoted` is true only if the
    challenger's RMSE is strictly lower. Both RMSEs are null for a model with no matched flights.
    """
    label = F.col(LABEL)
    metrics = (
        join_forecasts_to_actuals(forecasts, scored, [CHALLENGER])
        .groupBy("model")
        .agg(
            F.count("*").alias("n_pairs"),
            root_mean_squared_error(label, F.col(PREDICTION)).alias("incumbent_rmse"),
            root_mean_squared_error(label, F.col(CHALLENGER)).alias("challenger_rmse"),
        )
    )
    return (
        forecasts.select("model")
        .distinct()
        .join(metrics, "model", "left")
        .fillna(0, ["n_pairs"])
        .withColumn(
            "promoted",
            F.coalesce(
                F.col("challenger_rmse") < F.col("incumbent_rmse"), F.lit(False)
            ),
        )
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Retrain the ridge model on revised flights, and promote it over each model that it outperforms.

    The challenger is trained on flights before `held_out_from` and compared with each logged model on
    the holdout flights that model predicted. It is published to the `ModelRegistry` in `registry` with
    the model names it now serves. Without training data, no challenger is fitted and nothing is promoted.
    """
    flights = read_table(spark, data_dir, "flights")
    revised = apply_revisions(flights, read_table(spark, data_dir, "flight_revisions"))
    usable = select_training_examples(revised, SCHEDULE_ROLES_WITHOUT_YEAR).select(
        FLIGHT_ID, "FlightDate", LABEL, *SCHEDULE_ROLES_WITHOUT_YEAR.features
    )
    with materialized(usable) as examples:
        is_train = F.col("FlightDate") < held_out_from
        train = examples.filter(is_train)
        holdout = examples.filter(~is_train)
        if n_train := train.count():
            model = fit_model(
                LINEAR,
                train,
                SCHEDULE_ROLES_WITHOUT_YEAR,
                FLIGHT_ID,
                penalty="ridge",
                reg_param=1.0,
            )
            scored = predict(model, holdout, CHALLENGER)
        else:
            model, scored = None, holdout.withColumn(
                CHALLENGER, F.lit(None).cast("double")
            )
        comparison = compare_with_challenger(
            read_table(spark, data_dir, "forecast_log"), scored
        )
        decisions = comparison.select(
            "model",
            F.lit(n_train).cast("long").alias("n_train"),
            *comparison.columns[1:],
        )
        return ModelRegistry(spark, Workspace.at(spark, root).path("registry")).publish(
            model, decisions
        )
