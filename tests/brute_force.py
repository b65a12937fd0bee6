"""Reference ridge and lasso regression in NumPy, derived from the objectives independently of MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from offblock import sql
from tests.tables import run_sql

LABEL = "DepDelayMinutes"


def load_examples(data_dir: str) -> pd.DataFrame:
    """Load the examples in a data directory, adding the `trains` flag and the `fold` index."""
    split_columns = f"{sql.IS_TRAIN} AS trains, floor(3 * {sql.draw('fold')}) AS fold"
    return run_sql(
        data_dir, f"SELECT *, {split_columns} FROM {sql.EXAMPLES}"
    ).to_pandas()


def build_design_matrix(
    df: pd.DataFrame, features: Sequence[tuple[str, str | None]]
) -> np.ndarray:
    """Build a matrix with one column per feature: a one-hot indicator or a numeric value."""
    columns = [
        df[name] if category is None else df[name] == category
        for name, category in features
    ]
    return np.column_stack(columns).astype(float)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model, with coefficients keyed by (term, category) on the original feature scale."""

    coefficients: dict[tuple[str, str | None], float]
    intercept: float

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return (
            build_design_matrix(df, list(self.coefficients))
            @ np.array(list(self.coefficients.values()))
            + self.intercept
        )

    def rmse(self, df: pd.DataFrame) -> float:
        return float(np.sqrt(np.mean((df[LABEL] - self.predict(df)) ** 2)))

    def lasso_objective(self, df: pd.DataFrame, reg_param: float) -> float:
        feature_stds = build_design_matrix(df, list(self.coefficients)).std(axis=0)
        return (
            self.rmse(df) ** 2 / 2
            + reg_param * np.abs(list(self.coefficients.values())) @ feature_stds
        )


def fit_linear(
    df: pd.DataFrame,
    penalty: str,
    reg_param: float,
    categorical_cols: Sequence[str] = sql.CATEGORICAL_FEATURES,
) -> LinearFit:
    """Fit ridge (normal equations) or lasso (coordinate descent) on standardised features."""
    features = [
        (name, value) for name in categorical_cols for value in df[name].unique()
    ]
    features += [(name, None) for name in sql.NUMERIC_FEATURES]
    x = build_design_matrix(df, features)
    y = df[LABEL].to_numpy()
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
    x_scaled = (x - x.mean(axis=0)) / scale
    gram = x_scaled.T @ x_scaled / len(y)
    xty = x_scaled.T @ (y - y.mean()) / len(y)
    if penalty == "ridge":
        weights = np.linalg.solve(
            gram + reg_param / y.std() * np.eye(len(features)), xty
        )
    else:
        weights = np.zeros(len(features))
        for _ in range(5000):
            prev_weights = weights.copy()
            for j in range(len(features)):
                rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
                weights[j] = np.sign(rho) * max(abs(rho) - reg_param, 0)
            if np.abs(weights - prev_weights).max() < 1e-10:
                break
    coefficients = weights / scale
    return LinearFit(
        dict(zip(features, coefficients)), y.mean() - x.mean(axis=0) @ coefficients
    )
