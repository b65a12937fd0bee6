"""Pipelines that encode feature columns into the vector column `features`."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    MinMaxScalerModel,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from offblock.functions.values import quote_identifier
from offblock.models.roles import FeatureRoles

FEATURES_COLUMN = "features"
SCALED_COLUMN = "continuous_scaled"

# MLlib names each one-hot position after its category and rejects empty names. Prefixing every
# value makes the empty string a valid category without changing the sort order.
_CATEGORY_MARKER = "="


def index_column(name: str) -> str:
    """Return the index column name for a categorical column. Dots are replaced because OneHotEncoder rejects them."""
    return name.replace(".", "_") + "_index"


def one_hot_column(name: str) -> str:
    """Return the one-hot vector column name for a categorical column."""
    return f"{name}_onehot"


def index_categories(
    columns: Sequence[str], input_columns: Sequence[str] | None = None
) -> StringIndexer:
    """Build an indexer that numbers each column's categories from 0 by descending frequency, breaking ties by code point.

    With n training categories, null and unseen values share index n. If given, `input_columns` are
    read instead of `columns`, which still determine the output names.
    """
    return StringIndexer(
        inputCols=[quote_identifier(name) for name in input_columns or columns],
        outputCols=[index_column(name) for name in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def one_hot_encode(columns: Sequence[str]) -> Pipeline:
    """Build a pipeline that one-hot encodes each column. Null and unseen values become all-zero vectors.

    The encoder drops the last position of each vector, which is the one reserved for unseen values.
    """
    prefixed_columns = [f"{name}_marked" for name in columns]
    prefix_exprs = ", ".join(
        f"concat('{_CATEGORY_MARKER}', {quote_identifier(src)}) AS {quote_identifier(dst)}"
        for src, dst in zip(columns, prefixed_columns)
    )
    encoder = OneHotEncoder(
        inputCols=[index_column(name) for name in columns],
        outputCols=[one_hot_column(name) for name in columns],
        dropLast=True,
    )
    prefix_stage = SQLTransformer(statement=f"SELECT *, {prefix_exprs} FROM __THIS__")
    return Pipeline(
        stages=[prefix_stage, index_categories(columns, prefixed_columns), encoder]
    )


def assemble_vector(
    columns: Sequence[str], output_column: str = FEATURES_COLUMN
) -> VectorAssembler:
    """Build an assembler that concatenates numeric and vector columns. It fails on null or NaN values."""
    return VectorAssembler(
        inputCols=[quote_identifier(name) for name in columns], outputCol=output_column
    )


def scale_to_range(columns: Sequence[str]) -> Pipeline:
    """Build a pipeline that min-max scales the columns into the vector `continuous_scaled`, using training bounds.

    Out-of-range values are not clipped. A feature that is constant in training is scaled to 0.5.
    """
    scaler = MinMaxScaler(inputCol="continuous", outputCol=SCALED_COLUMN)
    return Pipeline(stages=[assemble_vector(columns, "continuous"), scaler])


def linear_features(roles: FeatureRoles) -> Pipeline:
    """Build the feature pipeline for linear models: one-hot vectors followed by scaled continuous features."""
    stages, feature_columns = [], []
    if roles.categorical:
        stages += one_hot_encode(roles.categorical).getStages()
        feature_columns += map(one_hot_column, roles.categorical)
    if roles.continuous:
        stages += scale_to_range(roles.continuous).getStages()
        feature_columns.append(SCALED_COLUMN)
    return Pipeline(stages=[*stages, assemble_vector(feature_columns)])


def tree_features(roles: FeatureRoles) -> Pipeline:
    """Build the feature pipeline for tree models: category indices followed by unscaled continuous features.

    The column metadata marks the indices as nominal, so trees split them as unordered sets.
    """
    indexers = [index_categories(roles.categorical)] if roles.categorical else []
    feature_columns = [*map(index_column, roles.categorical), *roles.continuous]
    return Pipeline(stages=[*indexers, assemble_vector(feature_columns)])


def get_fitted_categories(model: PipelineModel) -> list[list[str]]:
    """Return the training categories of each categorical column in a fitted pipeline, in index order."""
    has_prefix = any(isinstance(stage, SQLTransformer) for stage in model.stages)
    return [
        [
            label.removeprefix(_CATEGORY_MARKER) if has_prefix else label
            for label in labels
        ]
        for stage in model.stages
        if isinstance(stage, StringIndexerModel)
        for labels in stage.labelsArray
    ]


def get_fitted_bounds(model: PipelineModel) -> list[tuple[float, float]]:
    """Return the training minimum and maximum of each scaled feature in a fitted pipeline."""
    return [
        bounds
        for stage in model.stages
        if isinstance(stage, MinMaxScalerModel)
        for bounds in zip(stage.originalMin.tolist(), stage.originalMax.tolist())
    ]


def vector_width(encoded_df: DataFrame) -> int:
    """Return the size of the `features` vector."""
    return encoded_df.schema[FEATURES_COLUMN].metadata["ml_attr"]["num_attrs"]


def category_cardinalities(encoded_df: DataFrame) -> dict[int, int]:
    """Map each nominal feature's index in `features` to its cardinality, including the unseen category."""
    nominal_attrs = (
        encoded_df.schema[FEATURES_COLUMN]
        .metadata["ml_attr"]["attrs"]
        .get("nominal", [])
    )
    return {attr["idx"]: len(attr["vals"]) for attr in nominal_attrs}


def max_cardinality(encoded_df: DataFrame) -> int:
    """Return the highest cardinality of any nominal feature in `features`, including the unseen category."""
    return max(category_cardinalities(encoded_df).values(), default=0)
