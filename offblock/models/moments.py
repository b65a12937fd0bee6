"""Compress a large dataset into a few synthetic rows that give the same least-squares fit.

Under any penalty, a least-squares fit depends only on the means and covariances of the features and
label. MLlib recomputes these for every candidate and scans the data again for the training summary.
This module computes them in one pass, then builds rows with the same moments for all candidates to share.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.models.encoding import FEATURES_COLUMN, vector_width
from offblock.models.shared_inputs import SharedInputs
from offblock.sources.tables import materialized

# Below roughly this row count, job overhead dominates the cost of a fit.
MIN_ROWS = 150_000
# At this many features, the compressed rows take 64 MB.
MAX_WIDTH = 2_000


def should_compress(inputs: SharedInputs) -> bool:
    """Return whether fitting is cheaper on the compressed data, which has two dense rows per feature."""
    if "ml_attr" not in inputs.encoded.schema[FEATURES_COLUMN].metadata:
        return False
    n_features = vector_width(inputs.encoded)
    return n_features <= MAX_WIDTH and inputs.n_rows > max(
        MIN_ROWS, n_features**3 / 400
    )


def get_compressed_inputs(inputs: SharedInputs, label: str) -> DataFrame:
    """Return synthetic rows with the same means and covariances as the inputs, cached per label."""
    return inputs.held(
        ("moments", label), lambda: _compress_inputs(inputs.encoded, label)
    )


@contextmanager
def _compress_inputs(encoded: DataFrame, label: str) -> Iterator[DataFrame]:
    values = _rows_from_moments(*_moments(encoded, label))
    compressed_df = encoded.sparkSession.createDataFrame(
        pa.table({"inputs": list(values[:, :-1]), "label": values[:, -1]})
    )
    with materialized(compressed_df) as materialized_df:
        features = array_to_vector(F.col("inputs")).alias(
            FEATURES_COLUMN, metadata=encoded.schema[FEATURES_COLUMN].metadata
        )
        yield materialized_df.select(features, F.col("label").alias(label))


def _moments(encoded: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and population covariance matrix of the features and label, with the label last."""
    input_df = encoded.select(
        FEATURES_COLUMN,
        named(label).cast("double").alias("label"),
        F.lit(1.0).alias("one"),
    )
    assembled_df = (
        VectorAssembler(inputCols=input_df.columns, outputCol="row")
        .transform(input_df)
        .select("row")
    )
    gramian = (
        RowMatrix(MLUtils.convertVectorColumnsFromML(assembled_df))
        .computeGramianMatrix()
        .toArray()
    )
    if not np.isfinite(gramian).all():
        raise ValueError("Features and labels must be finite")
    means = gramian[-1, :-1] / gramian[-1, -1]
    return means, gramian[:-1, :-1] / gramian[-1, -1] - np.outer(means, means)


def _rows_from_moments(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Build two rows per principal axis, symmetric about the mean. Constant columns stay exactly constant."""
    stddevs = np.sqrt(covariances.diagonal().clip(0))
    scales = np.outer(stddevs, stddevs)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.divide(covariances, scales, out=np.zeros_like(scales), where=scales > 0)
    )
    offsets = (eigenvectors * np.sqrt(len(means) * eigenvalues.clip(0))).T * stddevs
    return np.concatenate([means + offsets, means - offsets])
