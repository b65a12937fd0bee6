"""Linear models that predict delay from schedule features, and a baseline for comparison."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.concurrency import map_concurrently
from offblock.flights import (
    SCHEDULE_ROLES,
    SCHEDULE_ROLES_WITHOUT_YEAR,
    select_training_examples,
    has_usable_label,
    trains,
)
from offblock.functions.clock import hhmm_hour
from offblock.functions.metrics import mean_absolute_error, root_mean_squared_error
from offblock.models.explain import extract_linear_terms
from offblock.models.families import LINEAR
from offblock.models.scoring import PREDICTION, predict
from offblock.models.training import fit_model, fit_models, training_set
from offblock.models.tuning import grid_search
from offblock.operators.joins import broadcast_if_small
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.tables import materialize, read_table, create_small_table

_TERM_TYPES = {"term": "string", "category": "string", "coefficient": "double"}


def ridge_coefficients(
    spark: SparkSession, data_dir: str, reg_param: float = 1.0
) -> DataFrame:
    """Fit a ridge model and return its coefficients, in minutes of delay per category or numeric feature unit."""
    train_df = _read_training_examples(spark, data_dir)
    model = fit_model(
        LINEAR,
        train_df,
        SCHEDULE_ROLES,
        FLIGHT_ID,
        penalty="ridge",
        reg_param=reg_param,
    )
    return create_small_table(
        spark, extract_linear_terms(model, SCHEDULE_ROLES), _TERM_TYPES
    )


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficients for each `reg_param` in the grid; those that stay non-zero matter most."""
    param_grid = LINEAR.searching(penalty=["lasso"]).candidates
    with training_set(
        _read_training_examples(spark, data_dir), SCHEDULE_ROLES, [LINEAR], FLIGHT_ID
    ) as train_set:
        models = fit_models(LINEAR, train_set, param_grid)
    rows = (
        (params["reg_param"], *term)
        for params, model in zip(param_grid, models)
        for term in extract_linear_terms(model, SCHEDULE_ROLES)
    )
    return create_small_table(spark, rows, {"reg_param": "double", **_TERM_TYPES})


def linear_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold cross-validation error of the six linear candidates and identify the best one."""
    with training_set(
        _read_training_examples(spark, data_dir), SCHEDULE_ROLES, [LINEAR], FLIGHT_ID
    ) as train_set:
        return grid_search(LINEAR, train_set).scores(spark)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge model with an expanding window: train on all earlier years and test on the next.

    Year is excluded from the features because the test year never appears in the training data.
    `baseline_rmse` is the error of always predicting the training mean.
    """
    flight_date = F.col("FlightDate")
    delay = F.col(LABEL)
    examples = select_training_examples(
        read_table(spark, data_dir, "flights"), SCHEDULE_ROLES_WITHOUT_YEAR
    ).filter(flight_date.isNotNull())
    totals_df = examples.groupBy(F.year(flight_date).alias("year")).agg(
        F.count("*").alias("n"), F.sum(delay).alias("minutes")
    )
    yearly_totals = sorted(totals_df.collect())

    def backtest_year(year_idx: int) -> tuple:
        year, n_test, _ = yearly_totals[year_idx]
        n_train = sum(row["n"] for row in yearly_totals[:year_idx])
        training_mean = (
            sum(row["minutes"] for row in yearly_totals[:year_idx]) / n_train
        )
        model = fit_model(
            LINEAR,
            examples.filter(flight_date < date(year, 1, 1)),
            SCHEDULE_ROLES_WITHOUT_YEAR,
            FLIGHT_ID,
        )
        metrics = predict(
            model,
            examples.filter(flight_date.between(date(year, 1, 1), date(year, 12, 31))),
        ).agg(
            root_mean_squared_error(delay, F.col(PREDICTION)),
            mean_absolute_error(delay, F.col(PREDICTION)),
            root_mean_squared_error(delay, F.lit(training_mean)),
        )
        return year, n_train, n_test, *metrics.first()

    schema = {"test_year": "int", "n_train": "bigint", "n_test": "bigint"}
    schema |= dict.fromkeys(("rmse", "mae", "baseline_rmse"), "double")
    return create_small_table(
        spark,
        map_concurrently(spark, backtest_year, range(1, len(yearly_totals)), workers=4),
        schema,
    )


def group_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's delay as the training mean for its carrier and scheduled departure hour.

    Groups with no training data fall back to the overall training mean; `basis` records which was used.
    """
    group_cols = ["Operating_Airline", "hour"]
    flights = read_table(spark, data_dir, "flights").filter(has_usable_label())
    flights = flights.withColumn("hour", hhmm_hour(F.col("CRSDepTime")))
    group_totals = materialize(
        flights.filter(trains())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("minutes"))
    )
    n_train, overall_mean = group_totals.agg(
        F.sum("n"), F.sum("minutes") / F.sum("n")
    ).first()
    return (
        flights.filter(~trains())
        .join(broadcast_if_small(group_totals), group_cols, "left")
        .select(
            FLIGHT_ID,
            LABEL,
            F.coalesce(F.col("minutes") / F.col("n"), F.lit(overall_mean)).alias(
                PREDICTION
            ),
            F.when(F.col("n").isNull(), "overall")
            .otherwise("airline_hour")
            .alias("basis"),
            F.coalesce("n", F.lit(n_train or 0)).alias("n_basis"),
        )
    )


def _read_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_training_examples(read_table(spark, data_dir, "flights")).filter(
        trains()
    )
