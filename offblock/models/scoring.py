"""Score data with fitted pipelines and evaluate the predictions."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.metrics import error_metrics
from offblock.functions.values import named
from offblock.models.encoding import index_column, get_fitted_categories
from offblock.models.roles import FeatureRoles

PREDICTION = "prediction"


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = PREDICTION
) -> DataFrame:
    """Append the model's prediction column to `df`. All continuous features must be finite."""
    return model.transform(df).select(
        *map(named, df.columns), F.col(PREDICTION).alias(output_col)
    )


def predict_all_rows(
    model: PipelineModel,
    df: DataFrame,
    roles: FeatureRoles,
    keep: Sequence[str | Column],
) -> DataFrame:
    """Score data that may have missing values, in one pass and without dropping rows.

    Returns the `keep` columns plus `scored`, `n_unseen` and `prediction`. If a continuous feature is
    null or non-finite, `scored` is false and `prediction` is null. `n_unseen` counts the categorical
    values that are null or were not seen in training; these do not prevent a prediction.
    """
    is_scored = F.col("scored")
    # VectorAssembler rejects missing values, so zero-fill the continuous features of unscorable rows.
    filled_df = df.withColumn(
        "scored", F.coalesce(roles.has_numbers(), F.lit(False))
    ).withColumns(
        {name: F.when(is_scored, named(name)).otherwise(0) for name in roles.continuous}
    )
    return model.transform(filled_df).select(
        *keep,
        is_scored,
        _count_unseen(model, roles).alias("n_unseen"),
        F.when(is_scored, F.col(PREDICTION)).alias(PREDICTION),
    )


def evaluate(df: DataFrame, label: str, prediction_col: str = PREDICTION) -> dict:
    """Compute `n_rows` and the five error metrics for a prediction column in a single pass."""
    metrics_df = df.agg(
        F.count("*").alias("n_rows"),
        *error_metrics(named(label), named(prediction_col)),
    )
    return metrics_df.first().asDict()


def _count_unseen(model: PipelineModel, roles: FeatureRoles) -> Column:
    unseen_flags = (
        (named(index_column(name)) == len(categories)).cast("int")
        for name, categories in zip(roles.categorical, get_fitted_categories(model))
    )
    return sum(unseen_flags, F.lit(0))
