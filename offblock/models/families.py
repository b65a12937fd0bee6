"""Model families: three regressors and a classifier, each with its feature encoder and hyperparameter grid."""

import inspect
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from offblock.functions.draws import SEED
from offblock.models import block_trees, moments
from offblock.models.encoding import linear_features, max_cardinality, tree_features
from offblock.models.roles import FeatureRoles
from offblock.models.shared_inputs import inputs_of
from offblock.models.tree_export import to_mllib_model
from offblock.sources import files

# Elastic net mixing parameter (L1 ratio) for each penalty.
PENALTIES = {"ridge": 0.0, "lasso": 1.0}
BOOSTING_ROUNDS = 20
# At this row count, MLlib's GBT caches about 170 MB per task and rereads it on every pass.
MAX_ROWS_PER_TASK = 500_000


def linear_regression(
    encoded: DataFrame, label: str, penalty: str = "ridge", reg_param: float = 1.0
) -> Model:
    """Fit least squares with an unpenalised intercept and a penalty on the standardised coefficients.

    With up to 4,096 features, the solver needs only one pass over the data. Lasso iterations are then
    cheap, so the tolerance is much tighter than MLlib's default. Large datasets are first compressed by
    `moments` so that all candidates share that pass; in that case the model has no training summary.
    """
    estimator = LinearRegression(
        labelCol=label,
        elasticNetParam=PENALTIES[penalty],
        regParam=reg_param,
        maxIter=1000,
        tol=1e-10,
    )
    with inputs_of(encoded) as inputs:
        if not moments.should_compress(inputs):
            return estimator.fit(encoded)
        return _drop_training_summary(
            estimator.fit(moments.get_compressed_inputs(inputs, label)),
            encoded.sparkSession,
        )


def logistic_regression(
    encoded: DataFrame, label: str, reg_param: float = 0.1
) -> Model:
    """Fit multinomial logistic regression with unpenalised intercepts and an L2 penalty on standardised coefficients."""
    model = LogisticRegression(
        labelCol=label, family="multinomial", regParam=reg_param, tol=1e-9
    ).fit(encoded)
    # The training summary references the session, which is not serializable once it has observed a query.
    return _drop_training_summary(model, encoded.sparkSession)


def random_forest(
    encoded: DataFrame,
    label: str,
    max_depth: int = 5,
    num_trees: int = 10,
    max_bins: int = 400,
) -> Model:
    """Fit a random forest regressor. `max_bins` is raised to the highest feature cardinality if needed.

    Large datasets are trained with `block_trees`. Both paths return a standard MLlib model.
    """
    estimator = RandomForestRegressor(
        labelCol=label,
        maxDepth=max_depth,
        numTrees=num_trees,
        maxBins=max(max_bins, max_cardinality(encoded)),
        seed=SEED,
    )
    with inputs_of(encoded) as inputs:
        if not block_trees.can_use_block_trees(
            encoded, inputs.n_rows, max_depth, estimator.getMaxBins()
        ):
            return estimator.fit(_limit_partition_size(encoded, inputs.n_rows))
        trees = block_trees.train_forest(
            block_trees.get_packed_rows(inputs, label, estimator.getMaxBins()),
            max_depth,
            num_trees,
        )
    model = to_mllib_model(
        encoded.sparkSession,
        estimator,
        RandomForestRegressionModel,
        trees,
        [1.0] * num_trees,
    )
    tree_weights = [1 / num_trees] * num_trees
    block_trees.ENSEMBLES[model] = block_trees.Ensemble(
        trees, tree_weights, max_depth, estimator.getMaxBins()
    )
    return model


def gradient_boosting(
    encoded: DataFrame,
    label: str,
    max_depth: int = 5,
    num_trees: int = BOOSTING_ROUNDS,
    max_bins: int = 400,
    checkpoint_interval: int = 2,
    cache_node_ids: bool = False,
) -> Model:
    """Fit gradient-boosted trees with squared loss. `max_bins` and large datasets are handled as in `random_forest`.

    `checkpoint_interval` and `cache_node_ids` affect performance only. The residuals' lineage includes
    every earlier tree, so each job would serialize all of them with its tasks. Frequent checkpoints
    truncate that lineage and limit recomputation after an executor is lost.
    """
    files.enable_checkpoints(encoded.sparkSession)
    estimator = GBTRegressor(
        labelCol=label,
        maxDepth=max_depth,
        maxIter=num_trees,
        stepSize=0.1,
        maxBins=max(max_bins, max_cardinality(encoded)),
        checkpointInterval=checkpoint_interval,
        cacheNodeIds=cache_node_ids,
        seed=SEED,
    )
    tree_weights = [1.0] + [estimator.getStepSize()] * (num_trees - 1)
    with inputs_of(encoded) as inputs:
        if not block_trees.can_use_block_trees(
            encoded, inputs.n_rows, max_depth, estimator.getMaxBins()
        ):
            return estimator.fit(_limit_partition_size(encoded, inputs.n_rows))
        packed_rows = block_trees.get_packed_rows(inputs, label, estimator.getMaxBins())
        trees = block_trees.train_boosted_trees(
            packed_rows, max_depth, tree_weights, checkpoint_interval, cache_node_ids
        )
    model = to_mllib_model(
        encoded.sparkSession, estimator, GBTRegressionModel, trees, tree_weights
    )
    block_trees.ENSEMBLES[model] = block_trees.Ensemble(
        trees, tree_weights, max_depth, estimator.getMaxBins()
    )
    return model


def _drop_training_summary(model: Model, spark: SparkSession) -> Model:
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def _limit_partition_size(encoded: DataFrame, n_rows: int) -> DataFrame:
    n_partitions = math.ceil(n_rows / MAX_ROWS_PER_TASK)
    return (
        encoded.repartition(n_partitions)
        if n_partitions > 1 and n_partitions > encoded.rdd.getNumPartitions()
        else encoded
    )


@dataclass(frozen=True)
class Family:
    """A model family: its feature encoder, fit function and hyperparameter grid.

    `order_matters` is true if the fitted model depends on the partitioning and sort order of the rows.
    `passes` estimates the number of full passes over the data for a given set of hyperparameters.
    """

    name: str
    encoder: Callable[[FeatureRoles], Pipeline]
    fit: Callable[..., Model]
    grid: Mapping[str, Sequence]
    order_matters: bool
    passes: Callable[..., float] = lambda **params: 1

    @property
    def candidates(self) -> list[dict]:
        """All hyperparameter combinations in the grid, with the last parameter varying fastest."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    def packs_once(
        self, encoded: DataFrame, n_rows: int, candidates: Sequence[Mapping]
    ) -> bool:
        """Return whether all candidates train on the same packed blocks, so the rows are only needed for packing."""
        if self.fit not in (random_forest, gradient_boosting):
            return False
        defaults = {
            name: param.default
            for name, param in inspect.signature(self.fit).parameters.items()
        }
        param_maps = [defaults | dict(params) for params in candidates]
        bin_counts = {
            max(params["max_bins"], max_cardinality(encoded)) for params in param_maps
        }
        return len(bin_counts) == 1 and all(
            block_trees.can_use_block_trees(
                encoded, n_rows, params["max_depth"], *bin_counts
            )
            for params in param_maps
        )

    def searching(self, **grid: Sequence) -> "Family":
        """Return a copy of this family with the given grid entries overridden or added."""
        return replace(self, grid={**self.grid, **grid})


LINEAR = Family(
    "lr",
    linear_features,
    linear_regression,
    {"penalty": ("ridge", "lasso"), "reg_param": (0.1, 0.5, 1.0)},
    order_matters=False,
)
FOREST = Family(
    "rf",
    tree_features,
    random_forest,
    {"max_depth": (5, 10), "num_trees": (5, 10), "max_bins": (388, 400)},
    order_matters=True,
    passes=lambda max_depth=5, num_trees=10, **kwargs: max_depth * num_trees / 3,
)
BOOSTING = Family(
    "gbt",
    tree_features,
    gradient_boosting,
    {"max_depth": (5, 10), "max_bins": (388, 400)},
    order_matters=True,
    passes=lambda max_depth=5, num_trees=BOOSTING_ROUNDS, **kwargs: max_depth
    * num_trees,
)
FAMILIES = (LINEAR, FOREST, BOOSTING)
LOGISTIC = Family(
    "logistic", linear_features, logistic_regression, {}, order_matters=False
)

# Spark SQL type of each hyperparameter's column in reports.
PARAMETER_TYPES = {
    "penalty": "string",
    "reg_param": "double",
    "max_depth": "int",
    "num_trees": "int",
    "max_bins": "int",
    "checkpoint_interval": "int",
    "cache_node_ids": "boolean",
}
