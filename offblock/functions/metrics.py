"""Aggregate expressions for regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_squared_error(label: Column, prediction: Column) -> Column:
    """Compute the mean squared error (MSE)."""
    error = label - prediction
    return F.avg(error * error)


def root_mean_squared_error(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error (RMSE), in the same units as the label."""
    return F.sqrt(mean_squared_error(label, prediction))


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return F.avg(F.abs(label - prediction))


def is_non_constant(value: Column) -> Column:
    """Return whether a group's values differ. Rounding can give a constant column nonzero variance."""
    return F.min(value) < F.max(value)


def error_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return `rmse`, `mse`, `mae`, `r2` and `explained_variance` as single-pass aggregates.

    `r2` is null for a constant label. `explained_variance` follows MLlib's definition: the mean squared
    deviation of the predictions from the mean label. It is in squared label units, not a ratio.
    """
    mse = mean_squared_error(label, prediction)
    bias = F.avg(prediction) - F.avg(label)
    return [
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        mean_absolute_error(label, prediction).alias("mae"),
        F.when(is_non_constant(label), 1 - F.try_divide(mse, F.var_pop(label))).alias(
            "r2"
        ),
        (F.var_pop(prediction) + bias * bias).alias("explained_variance"),
    ]
