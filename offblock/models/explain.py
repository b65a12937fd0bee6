"""Extract coefficients and feature importances from fitted pipelines, by original feature name."""

from pyspark.ml import PipelineModel

from offblock.models.encoding import get_fitted_bounds, get_fitted_categories
from offblock.models.roles import FeatureRoles

INTERCEPT = "intercept"


def extract_linear_terms(
    model: PipelineModel, roles: FeatureRoles
) -> list[tuple[str, str | None, float]]:
    """Return (term, category, coefficient) for each input of a linear pipeline and for its intercept.

    Min-max scaling is reversed, so coefficients of continuous features are in their original units.
    """
    regression = model.stages[-1]
    weights = iter(regression.coefficients.toArray().tolist())
    terms = [
        (name, category, next(weights))
        for name, categories in zip(roles.categorical, get_fitted_categories(model))
        for category in categories
    ]
    intercept = regression.intercept
    for name, (low, high), weight in zip(
        roles.continuous, get_fitted_bounds(model), weights
    ):
        coefficient = weight / (high - low) if high > low else 0.0
        intercept -= coefficient * low
        terms.append((name, None, coefficient))
    return [*terms, (INTERCEPT, None, intercept)]


def extract_tree_importances(
    model: PipelineModel, roles: FeatureRoles
) -> dict[str, float]:
    """Return each feature's importance in a tree ensemble, as its share of the total variance reduction."""
    return dict(
        zip(roles.features, model.stages[-1].featureImportances.toArray().tolist())
    )
