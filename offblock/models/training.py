"""Partition and cache training data once, then fit models on it."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.concurrency import OnceCache
from offblock.functions.draws import assign_fold
from offblock.functions.metrics import root_mean_squared_error
from offblock.functions.values import named
from offblock.models import block_trees
from offblock.models.encoding import FEATURES_COLUMN
from offblock.models.families import MAX_ROWS_PER_TASK, Family
from offblock.models.fit_queue import FIT_QUEUE
from offblock.models.roles import FeatureRoles
from offblock.models.scoring import PREDICTION
from offblock.models.shared_inputs import inputs_of, sharing
from offblock.sources.event_log import step
from offblock.sources.tables import materialized

log = logging.getLogger(__name__)

NUM_FOLDS = 3
FOLD_COLUMN = "_fold"

# Encoders and models store every category, so warn when a column's approximate cardinality exceeds this.
HIGH_CARDINALITY_THRESHOLD = 100_000

# Below this, a task's histogram overhead exceeds the cost of processing its rows.
MIN_ROWS_PER_TASK = 60_000
# (min, max) for block-based trees: the equivalent lower bound, and the row count that packs into about 64 MB.
BLOCK_ROWS_PER_TASK = (600_000, 2_000_000)


@dataclass(frozen=True)
class TrainingSet:
    """Cached training data with feature, label and fold columns, and the number of concurrent fits allowed on it."""

    rows: DataFrame
    roles: FeatureRoles
    fold_sizes: tuple[int, ...]
    parallel_fits: int
    _encoders: OnceCache = field(default_factory=OnceCache, repr=False)

    @property
    def size(self) -> int:
        """The total row count."""
        return sum(self.fold_sizes)

    def with_roles(self, roles: FeatureRoles) -> "TrainingSet":
        """Return a copy that reuses the cached data, for fitting on a subset of the features."""
        return replace(self, roles=roles, _encoders=OnceCache())

    def encoder(self, family: Family, holdout_fold: int | None) -> PipelineModel:
        """Return the family's encoder, fitted on all rows outside `holdout_fold` (if any).

        Fitted encoders are cached and shared by families that use the same encoding.
        """
        train_df = self.rows.filter(_not_in_fold(holdout_fold))
        return self._encoders.get(
            (family.encoder, holdout_fold),
            lambda _: family.encoder(self.roles).fit(train_df),
        )

    def in_turn(
        self, task: Callable, items: Iterable, passes: Callable[..., float]
    ) -> list:
        """Run `task` on each item through the shared fit queue, prioritised by estimated passes times row count."""
        return FIT_QUEUE.run(
            self.rows.sparkSession,
            task,
            items,
            lambda item: passes(item) * self.size,
            self.parallel_fits,
        )


@contextmanager
def training_set(
    rows: DataFrame,
    roles: FeatureRoles,
    families: Sequence[Family],
    key: str | None = None,
    folds: int = NUM_FOLDS,
    partitions: int | None = None,
    order: Sequence[str] = (),
) -> Iterator[TrainingSet]:
    """Cache training data for the given model families, and unpersist it on exit.

    Folds are assigned from the `key` column; without one, row IDs are generated and materialized first.
    Tree models sample by partition and row position, so for them the data is hash-partitioned by key
    into `partitions` and sorted. This keeps the model deterministic across reruns and when a partition is
    recomputed after a failure. Ties on the key are broken by the `order` columns, then by all features
    and the label.

    `partitions` defaults to `tasks_per_tree_fit`, which scales with the cluster. Set it explicitly to
    get the same forest on clusters of different sizes.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    columns = [named(name) for name in (*roles.features, roles.label)]
    with ExitStack() as exit_stack:
        if key is None:
            rows = exit_stack.enter_context(
                materialized(
                    rows.select(*columns, F.monotonically_increasing_id().alias("_key"))
                )
            )
        else:
            rows = rows.select(*columns, named(key).alias("_key"))
        rows = rows.withColumn(FOLD_COLUMN, assign_fold(F.col("_key"), folds))
        if partitions or any(family.order_matters for family in families):
            partitions = partitions or tasks_per_tree_fit(rows.count(), cores)
            rows = rows.repartition(partitions, "_key").sortWithinPartitions(
                "_key", *map(named, order), *columns
            )

        rows = rows.drop("_key").persist()
        exit_stack.callback(rows.unpersist)
        fold_sizes = _count_rows_per_fold(rows, roles, folds)
        n_tasks = partitions or tasks_per_fit(sum(fold_sizes), cores)
        # A fit spends much of its time between jobs, so oversubscribe the cores to keep them busy.
        yield TrainingSet(
            rows, roles, fold_sizes, parallel_fits=max(3 * cores // (n_tasks + 1), 2)
        )


def tasks_per_fit(
    n_rows: int,
    cores: int,
    min_rows: int = MIN_ROWS_PER_TASK,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> int:
    """Return the partition count for a fit: one per core, unless partitions would be too small or too large.

    Large datasets get a multiple of the core count, because each pass waits for its last task.
    """
    n_waves = math.ceil(n_rows / (max_rows * cores))
    return max(min(math.ceil(n_rows / min_rows), n_waves * cores), 1)


def tasks_per_tree_fit(n_rows: int, cores: int) -> int:
    """Like `tasks_per_fit`, but with larger partitions when there are enough rows for block-based training."""
    if n_rows > block_trees.MIN_ROWS:
        return tasks_per_fit(n_rows, cores, *BLOCK_ROWS_PER_TASK)
    return tasks_per_fit(n_rows, cores)


@dataclass(frozen=True)
class Encoded:
    """A fitted encoder, its encoded training and holdout splits, and the record of the encoding step."""

    encoder: PipelineModel
    rows: DataFrame
    held_out: DataFrame | None
    label: str
    step: dict

    @classmethod
    def learn(
        cls,
        family: Family,
        training: TrainingSet,
        holdout_fold: int | None = None,
        candidates: Sequence[Mapping] = (),
    ) -> "Encoded":
        """Fit the family's encoder on all rows outside `holdout_fold` (if any), and cache the encoded data.

        The holdout fold is cached separately, so training and scoring each scan only their own split.
        Caching is skipped if there is no holdout fold and the given `candidates` all train on the same
        packed blocks, which are a fifth of the size of the feature vectors.
        """
        step_name = (
            "encoding" if holdout_fold is None else f"fold{holdout_fold}_encoding"
        )
        with step(training.rows.sparkSession, step_name) as encoding_step:
            label = training.roles.label
            encoder = training.encoder(family, holdout_fold)

            def encode_split(predicate: Column) -> DataFrame:
                # Filter first, because Spark does not push predicates down through an indexer.
                split_df = encoder.transform(training.rows.filter(predicate))
                # The family name keeps this cache entry distinct from other families with the same encoder.
                split_df = split_df.select(
                    FEATURES_COLUMN, named(label), FOLD_COLUMN, F.lit(family.name)
                )
                if holdout_fold is not None or not family.packs_once(
                    split_df, training.size, candidates
                ):
                    split_df.persist().count()
                return split_df

            train_df = encode_split(_not_in_fold(holdout_fold))
            holdout_df = (
                None
                if holdout_fold is None
                else encode_split(F.col(FOLD_COLUMN) == holdout_fold)
            )
        return cls(encoder, train_df, holdout_df, label, encoding_step)

    @property
    def parts(self) -> list[DataFrame]:
        """The training split and, if present, the holdout split."""
        return [
            split_df for split_df in (self.rows, self.held_out) if split_df is not None
        ]

    def release(self) -> None:
        """Unpersist the cached splits."""
        for split_df in self.parts:
            split_df.unpersist()

    def fit(self, family: Family, params: Mapping) -> PipelineModel:
        """Fit a regressor on the training split and return the full pipeline, including the encoder."""
        regressor = family.fit(self.rows, self.label, **params)
        return PipelineModel([*self.encoder.stages, regressor])

    def rmse(self, model: PipelineModel, split_df: DataFrame) -> float:
        """Compute the RMSE of a pipeline returned by `fit` on one of the splits in `parts`.

        Trees trained on blocks are also scored on blocks, because MLlib does a set lookup at every tree split.
        """
        regressor = model.stages[-1]
        if ensemble := block_trees.ENSEMBLES.get(regressor):
            with inputs_of(split_df) as inputs:
                return ensemble.rmse(inputs, self.label)
        return (
            regressor.transform(split_df)
            .agg(root_mean_squared_error(named(self.label), F.col(PREDICTION)))
            .first()[0]
        )


@contextmanager
def encodings(
    family: Family,
    training: TrainingSet,
    without_folds: Iterable[int | None],
    passes: float,
    candidates: Sequence[Mapping] = (),
) -> Iterator[dict[int | None, Encoded]]:
    """Encode the data once per holdout fold in `without_folds`, and keep it cached for the duration of the context.

    Encoding is queued at the same priority as a fit with `passes` passes, so the data is not cached early.
    Fits on the same encoding share their derived inputs. `candidates` is passed to `Encoded.learn`.
    """
    encoded_by_fold = {}

    def encode(fold: int | None) -> None:
        encoded_by_fold[fold] = Encoded.learn(family, training, fold, candidates)

    try:
        training.in_turn(encode, without_folds, lambda fold: passes)
        with ExitStack() as exit_stack:
            for encoding in encoded_by_fold.values():
                for split_df in encoding.parts:
                    exit_stack.enter_context(sharing(split_df))
            yield encoded_by_fold
    finally:
        for encoding in encoded_by_fold.values():
            encoding.release()


def fit_models(
    family: Family, training: TrainingSet, candidates: Sequence[Mapping]
) -> list[PipelineModel]:
    """Fit one pipeline per candidate on the full training set, sharing a single encoding."""

    def estimate_passes(params: Mapping) -> float:
        return family.passes(**params)

    with encodings(
        family, training, [None], max(map(estimate_passes, candidates)), candidates
    ) as encoded_by_fold:
        return training.in_turn(
            lambda params: encoded_by_fold[None].fit(family, params),
            candidates,
            estimate_passes,
        )


def fit_model(
    family: Family,
    rows: DataFrame,
    roles: FeatureRoles,
    key: str | None = None,
    **params,
) -> PipelineModel:
    """Fit a single pipeline of the given family on `rows`."""
    with training_set(rows, roles, [family], key) as training:
        return fit_models(family, training, [params])[0]


def _not_in_fold(fold: int | None) -> Column:
    return F.lit(True) if fold is None else F.col(FOLD_COLUMN) != fold


def _count_rows_per_fold(
    rows: DataFrame, roles: FeatureRoles, folds: int
) -> tuple[int, ...]:
    counts = rows.agg(
        *(F.count_if(F.col(FOLD_COLUMN) == fold) for fold in range(folds)),
        *(F.approx_count_distinct(named(name), rsd=0.2) for name in roles.categorical),
    ).first()
    fold_sizes = counts[:folds]
    cardinalities = counts[folds:]
    if not any(fold_sizes):
        raise ValueError("There are no rows to train on")
    if high_cardinality_cols := [
        name
        for name, n in zip(roles.categorical, cardinalities)
        if n > HIGH_CARDINALITY_THRESHOLD
    ]:
        log.warning(
            "%s have very many values; exclude them as features if they are ids",
            high_cardinality_cols,
        )
    return tuple(fold_sizes)
