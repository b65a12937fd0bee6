"""Deterministic sampling, splitting and fold assignment based on a hash of the row key.

Spark's seeded sampling depends on partitioning, so results vary with the cluster, the file layout
and sometimes task retries. Hashing the key avoids this: a flight is assigned to the same sample,
split and fold in every run and environment.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.8
SAMPLE_PCTS = (25, 50, 75, 100)


def draw(key: Column, salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of `<salt>:<seed>:<key>`.

    Different salts produce independent values.
    """
    return F.conv(F.substring(_salted_hash(key, salt, seed), 1, 8), 16, 10).cast(
        "bigint"
    ) / float(2**32)


def is_draw_below(key: Column, salt: str, share: float, seed: int = SEED) -> Column:
    """Return whether `draw` is below `share`. Compares hex strings to avoid a numeric conversion."""
    threshold = math.ceil(share * 2**32)
    return (
        _salted_hash(key, salt, seed) < f"{max(threshold, 0):08x}"
        if threshold < 2**32
        else key.isNotNull()
    )


def in_sample(key: Column, fraction: float, seed: int = SEED) -> Column:
    """Return whether the row is sampled at this fraction. Smaller samples are subsets of larger ones."""
    return is_draw_below(key, "sample", fraction, seed)


def smallest_sample_pct(
    key: Column, pcts: Sequence[int] = SAMPLE_PCTS, seed: int = SEED
) -> Column:
    """Return the smallest percentage in `pcts` whose sample contains the row, or null if none does."""
    pct_by_bucket = [
        min((pct for pct in pcts if pct > lower_bound), default=None)
        for lower_bound in range(100)
    ]
    bucket = F.floor(draw(key, "sample", seed) * 100).cast("int")
    return F.get(F.lit(pct_by_bucket), bucket)


def in_training(key: Column, share: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return whether the row belongs to the training set rather than the test set."""
    return is_draw_below(key, "split", share, seed)


def assign_split(
    key: Column, share: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign the row to the `train` or `test` split."""
    return F.when(in_training(key, share, seed), "train").otherwise("test")


def assign_fold(key: Column, n_folds: int, seed: int = SEED) -> Column:
    """Assign the row a zero-based cross-validation fold."""
    return F.floor(draw(key, "fold", seed) * n_folds).cast("int")


def _salted_hash(key: Column, salt: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
