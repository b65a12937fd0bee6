"""Count the keys (such as words or n-grams) in texts and sum their log probabilities per text.

The tables of a count-based language model grow with the corpus, so they cannot be broadcast. Joining
every key occurrence to them would shuffle many times the corpus size, with heavy skew on hot keys.
Instead, log probabilities for the most frequent keys are computed once and broadcast, up to a fixed
byte limit, and only the remaining keys are joined. Scores do not depend on this cutoff.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.functions.values import named
from offblock.llm.key_index import KeyIndex
from offblock.llm.rows import store
from offblock.llm.workers import iter_chunks, iter_releasing_memory, ship_library

# Each task pre-aggregates its counts and flushes them once it has buffered more than this many keys.
HELD_KEYS = 2**20
COMMON_BYTES = 2**24

# Log probabilities are rounded to multiples of this so that their sums don't depend on summation order.
_GRAIN = 2.0**-34


class KeyExtractor(NamedTuple):
    """Defines how texts are split into keys: the keys' SQL type and a function that yields them in chunks.

    Each chunk is a pair of arrays: the source text index of each key, and the keys. Every text has at least one key.
    """

    kind: str
    read: Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]


class CountModel(Protocol):
    """A model in which a text's probability is the product of its keys' probabilities."""

    keys: KeyExtractor
    counts: DataFrame

    def probabilities(self, keys: DataFrame) -> DataFrame:
        """Given distinct `key` values, return each one's `probability` and whether it was seen in training (`known`)."""


class _LogProbTable(NamedTuple):
    index: KeyIndex
    log10_p: np.ndarray


def count_keys(
    docs: DataFrame, keys: KeyExtractor, text_column: str = "text"
) -> DataFrame:
    """Return each `key` in the full texts with its count `n`, pre-aggregating within tasks before the shuffle."""
    ship_library(docs.sparkSession)
    partial_counts = docs.select(named(text_column)).mapInArrow(
        partial(_count_partition_keys, keys), f"key {keys.kind}, n long"
    )
    return store(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    id_column: str = "doc_id",
    text_column: str = "text",
    common_bytes: int = COMMON_BYTES,
) -> DataFrame:
    """Score each full text with every model in a single pass over the texts.

    Returns one row per input row, with its id and a struct of `n_keys`, `n_known` and `log10_p` named
    after each model. Null text is scored as empty. Ids may be null or duplicated, other columns are
    ignored, and empty input returns an empty DataFrame. At most `common_bytes` are broadcast per model.
    """
    spark = docs.sparkSession
    ship_library(spark)
    frequent_lookups = [
        (
            model.keys,
            spark.sparkContext.broadcast(_collect_frequent_keys(model, common_bytes)),
        )
        for model in models.values()
    ]
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        named(id_column).alias("id"),
        named(text_column).alias("text"),
    )
    column_types = {"model": "int", "n": "long", "log10_p": "double"}
    column_types |= {
        f"key_{model_index}": model.keys.kind
        for model_index, model in enumerate(models.values())
    }
    schema = (
        texts.drop("text")
        .withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
        .schema
    )
    # Materialize so that a retry cannot assign different row ids.
    partial_scores = store(
        texts.mapInArrow(
            partial(_compute_partial_scores, frequent_lookups, to_arrow_schema(schema)),
            schema,
        )
    )

    score_dfs = [
        partial_scores.dropna(subset="log10_p").select(
            "row", "id", "model", "n", "log10_p", F.lit(True).alias("known")
        )
    ]
    for model_index, model in enumerate(models.values()):
        rare_df = partial_scores.select(
            "row", "id", "model", "n", F.col(f"key_{model_index}").alias("key")
        ).dropna(subset="key")
        scored_df = rare_df.join(
            store(_lookup_log_probs(model, rare_df.select("key").distinct())), "key"
        )
        score_dfs.append(
            scored_df.select(
                "row", "id", "model", "n", F.col("n") * F.col("log10_p"), "known"
            )
        )

    def aggregate_scores(model_index: int) -> Column:
        matches_model = F.col("model") == model_index
        return F.struct(
            F.sum(F.when(matches_model, F.col("n"))).alias("n_keys"),
            F.sum(
                F.when(matches_model & F.col("known"), F.col("n")).otherwise(0)
            ).alias("n_known"),
            F.sum(F.when(matches_model, F.col("log10_p"))).alias("log10_p"),
        )

    by_row = reduce(DataFrame.union, score_dfs).groupBy("row", "id")
    return (
        by_row.agg(*map(aggregate_scores, range(len(models))))
        .drop("row")
        .toDF(id_column, *models)
    )


def _lookup_log_probs(model: CountModel, keys: DataFrame) -> DataFrame:
    log10_p = F.rint(F.log10("probability") / _GRAIN) * _GRAIN
    return model.probabilities(keys).select("key", log10_p.alias("log10_p"), "known")


def _collect_frequent_keys(model: CountModel, limit_bytes: int) -> _LogProbTable:
    """Collect the most frequent keys that fit in `limit_bytes`, along with their `log10_p`.

    The cutoff is chosen from a histogram of the counts, which has at most 500 buckets.
    """
    bucket = F.floor(8 * F.log2("n"))
    entry_bytes = (
        F.octet_length("key") + 12 if model.keys.kind == "string" else F.lit(16)
    )
    histogram = model.counts.groupBy(bucket).agg(F.sum(entry_bytes)).collect()
    top_buckets = [
        cutoff
        for cutoff, _ in histogram
        if sum(size for other, size in histogram if other >= cutoff) <= limit_bytes
    ]
    frequent_df = model.counts.where(bucket.isin(top_buckets))
    log_probs = (
        _lookup_log_probs(model, frequent_df.select("key")).drop("known").toArrow()
    )
    log_probs = log_probs.join(frequent_df.toArrow(), "key", use_threads=False).sort_by(
        [("n", "descending")]
    )
    return _LogProbTable(
        KeyIndex(log_probs["key"].combine_chunks()), log_probs["log10_p"].to_numpy()
    )


def _count_partition_keys(
    keys: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_values(found: pa.Array) -> list:
        if pa.types.is_integer(found.type):
            return list(np.unique(found.to_numpy(), return_counts=True))
        return pc.value_counts(found).flatten()

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table({"key": sums["key"], "n": sums["n_sum"]})

    buffer = []
    for batch in iter_releasing_memory(batches):
        for texts in iter_chunks(batch.column(0)):
            for _, found in keys.read(texts):
                buffer.append(pa.table(count_values(found), ["key", "n"]))
                if sum(map(len, buffer)) > 2 * HELD_KEYS:
                    buffer = [merge_counts(buffer)]
                    if len(buffer[0]) > HELD_KEYS:
                        yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _compute_partial_scores(
    common: list[tuple[KeyExtractor, Broadcast]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each text, chunk and model, yield a row with the frequent keys' total score and a row per rare key."""
    for batch in iter_releasing_memory(batches):
        first_row = 0
        for texts in iter_chunks(batch["text"]):
            row_ids = batch.select(["row", "id"]).slice(first_row, len(texts))
            first_row += len(texts)
            for model_index, (extractor, log_probs) in enumerate(common):
                for text_indices, found in extractor.read(texts):
                    for scores in _score_chunk(
                        text_indices, found, log_probs.value, f"key_{model_index}"
                    ):
                        yield _to_partial_score_batch(
                            scores, row_ids, model_index, schema
                        )


def _score_chunk(
    text_indices: np.ndarray, found: pa.Array, log_probs: _LogProbTable, key_column: str
) -> Iterator[pa.RecordBatch]:
    key_indices = log_probs.index.places(found)
    is_frequent = key_indices >= 0
    frequent_text_indices = text_indices[is_frequent]
    counts = np.bincount(frequent_text_indices)
    sums = np.bincount(
        frequent_text_indices, log_probs.log10_p[key_indices[is_frequent]]
    )
    yield pa.record_batch(
        {
            "text": np.flatnonzero(counts),
            "n": counts[counts > 0],
            "log10_p": sums[counts > 0],
        }
    )

    rare_keys = pa.table(
        {"text": text_indices[~is_frequent], key_column: found.filter(~is_frequent)}
    )
    rare_counts = rare_keys.group_by(
        rare_keys.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    yield from rare_counts.rename_columns({"count_all": "n"}).to_batches()


def _to_partial_score_batch(
    scores: pa.RecordBatch, row_ids: pa.RecordBatch, model: int, schema: pa.Schema
) -> pa.RecordBatch:
    row_ids = row_ids.take(scores["text"])
    arrays_by_name = {
        "row": row_ids["row"],
        "id": row_ids["id"],
        "model": pa.repeat(model, len(scores)),
    }
    arrays_by_name |= zip(scores.column_names, scores.columns)
    columns = [
        arrays_by_name.get(field.name, pa.nulls(len(scores))).cast(field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)
