"""Utilities for running this package's array code in Spark tasks, on chunks of bounded size."""

import ctypes
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.sessions import with_settings
from offblock.sources import files

CHUNK_BYTES = 2**21

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parent.parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in sorted(package_dir.rglob("*.py")):
            zip_file.write(path, path.relative_to(package_dir.parent))
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, files.new_folder_path(spark, package_dir.name) + ".zip"
    )
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(archive.getvalue())
    context.addPyFile(hadoop_path.toString())
    _shipped_app_ids.add(context.applicationId)


def resolve_tokenizer_path(name: str) -> str:
    """Return the URI of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], name).resolve()}"


def read_model_file(spark: SparkSession, path: str, limit_bytes: int = 2**27) -> bytes:
    """Read a vocabulary file from any file system Spark can access, checking that it is small enough to broadcast."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > limit_bytes:
        raise ValueError(
            f"{path} has more than {limit_bytes} bytes, which is too much for a vocabulary"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def limit_batch_size(df: DataFrame, limit_bytes: int = 2**23) -> DataFrame:
    """Limit the size of Arrow batches sent to Python. The executor and worker each hold several copies of a batch."""
    return with_settings(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(limit_bytes)}
    )


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_size` bytes or list elements. A single value is never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1).tolist(),
        len(values),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        if end > start:
            yield values.slice(start, end - start)


def iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield the batches, releasing unused memory to the OS before each one and after the last.

    Workers are reused across jobs, so their allocators would otherwise retain each job's peak memory.
    """
    malloc_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda pad: None)
    for batch in chain(batches, [None]):
        pa.default_memory_pool().release_unused()
        malloc_trim(0)
        if batch is not None:
            yield batch


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to a string or array column one chunk at a time.

    Only that column is sent to Python, and worker memory scales with the chunk size rather than the partition size.
    """
    ship_library(spark)

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_releasing_memory(batches):
            yield from map(func, iter_chunks(batch, chunk_size))

    return F.arrow_udf(apply_to_chunks, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Null is treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, the inverse of `flatten_bytes`. Offsets are measured in elements of `data`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
