"""A byte-level prediction by partial matching (PPM) language model, pretrained on a corpus.

Follows Cleary and Witten (1984), with Moffat's update exclusion (1990) and Howard's escape method D
(1993). For each context of up to `order` bytes, a trie stores the counts of the bytes that followed
it. Each byte is first looked up in its longest context. On a miss, the model applies the escape
probability, excludes the bytes seen in that context, and backs off to the next shorter one. After the
empty context, it falls back to a uniform distribution over the remaining bytes. A text's code length
is the sum over its bytes and its end-of-text marker.

The trie is stored as one table per depth and traversed with a chain of joins. The traversal runs only
once per distinct n-gram (a byte and the `order` bytes before it, packed into a long).
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from posixpath import join

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.rows import store
from offblock.llm.text_scores import KeyExtractor, count_keys
from offblock.llm.workers import flatten_bytes
from offblock.sources import files

SYMBOLS = 256
# This byte never occurs in UTF-8. It pads the context before a text and is the end-of-text marker.
BOUNDARY = 0xFF
LONGEST_ORDER = 6
GRAMS_PER_PORTION = 5 * 2**19

# Method D subtracts this from each byte's count and assigns it to the escape symbol.
_DISCOUNT = 0.5


@dataclass(frozen=True)
class PartialMatchModel:
    """A PPM model: training n-gram counts and one trie node table (`context`, `total`, `followers`) per depth."""

    counts: DataFrame
    trie: tuple[DataFrame, ...]
    fold_case: bool

    @property
    def keys(self) -> KeyExtractor:
        """The key extractor that splits texts into this model's n-grams."""
        return _ngram_keys(len(self.trie) - 1, self.fold_case)

    def extended(
        self, docs: DataFrame, text_column: str = "text"
    ) -> "PartialMatchModel":
        """Return a model equivalent to training on both the original corpus and `docs`. Only `docs` is scanned."""
        counts = self.counts.unionByName(count_keys(docs, self.keys, text_column))
        counts = store(counts.groupBy("key").agg(F.sum("n").alias("n")))
        return PartialMatchModel(
            counts, _build_trie(counts, len(self.trie) - 1), self.fold_case
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. The header is written last, so a partial save cannot be loaded."""
        self.counts.write.parquet(join(path, "counts"))
        for depth, nodes in enumerate(self.trie):
            nodes.write.parquet(join(path, "trie", str(depth)))
        header = {"order": len(self.trie) - 1, "fold_case": self.fold_case}
        files.write_text(
            self.counts.sparkSession, join(path, "model.json"), json.dumps(header)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PartialMatchModel":
        """Load a model written by `save`."""
        if (header_json := files.read_text(spark, join(path, "model.json"))) is None:
            raise FileNotFoundError(f"{path} holds no complete model")
        header = json.loads(header_json)
        trie = (
            spark.read.parquet(join(path, "trie", str(depth)))
            for depth in range(header["order"] + 1)
        )
        return cls(
            spark.read.parquet(join(path, "counts")), tuple(trie), header["fold_case"]
        )

    def probabilities(self, keys: DataFrame) -> DataFrame:
        """Return the `probability` of each n-gram's last byte, and whether it is `known` in the longest context."""
        order = len(self.trie) - 1
        initial_state = {
            "probability": F.lit(1.0),
            "found": F.lit(False),
            "excluded": F.array().cast("array<int>"),
        }
        full_order_df = store(
            _match_contexts(keys.withColumns(initial_state), self.trie[order], order)
        )
        backoff_df = full_order_df.filter(~F.col("found"))
        for depth in reversed(range(order)):
            # Broadcast the top two levels, which have at most 257 nodes of 256 counts each.
            backoff_df = _match_contexts(
                backoff_df,
                F.broadcast(self.trie[depth]) if depth < 2 else self.trie[depth],
                depth,
            )
        n_candidates = F.when(F.col("found"), 1).otherwise(SYMBOLS - F.size("excluded"))
        escaped_df = backoff_df.select(
            "key", F.col("probability") / n_candidates, F.lit(False)
        )
        return (
            full_order_df.filter("found")
            .select("key", "probability", F.col("found").alias("known"))
            .union(escaped_df)
        )


def train_partial_matching(
    docs: DataFrame, text_column: str = "text", order: int = 5, fold_case: bool = True
) -> PartialMatchModel:
    """Train a PPM model by counting all n-grams and building the trie, without truncation or pruning.

    With `fold_case`, ASCII letters are lowercased in both training and scoring. Null texts are treated
    as empty, and duplicate rows are counted each time. With empty input, every byte has a probability
    of 1 / 256. Other columns are ignored.

    Under update exclusion, a byte is counted in a shorter context only when it is new to the longer one.
    Its count there is therefore the number of longer contexts that contain it, regardless of input order.
    """
    if not 0 <= order <= LONGEST_ORDER:
        raise ValueError(f"The order must lie between 0 and {LONGEST_ORDER}")
    counts = count_keys(docs, _ngram_keys(order, fold_case), text_column)
    return PartialMatchModel(counts, _build_trie(counts, order), fold_case)


def _ngram_keys(order: int, fold_case: bool) -> KeyExtractor:
    return KeyExtractor("long", partial(_extract_ngrams, order, fold_case))


def _build_trie(counts: DataFrame, order: int) -> tuple[DataFrame, ...]:
    trie = [
        _build_trie_nodes(
            counts.select(
                _key_context(order).alias("context"), _key_symbol().alias("symbol"), "n"
            )
        )
    ]
    for depth in reversed(range(order)):
        shorter_context = (F.col("context") % SYMBOLS**depth).alias("context")
        edges = trie[0].select(
            shorter_context, F.explode(F.map_keys("followers")).alias("symbol")
        )
        trie.insert(
            0,
            _build_trie_nodes(
                edges.groupBy("context", "symbol").agg(F.count("*").alias("n"))
            ),
        )
    return tuple(trie)


def _key_context(depth: int) -> Column:
    return F.shiftright("key", 8) % SYMBOLS**depth


def _key_symbol() -> Column:
    return (F.col("key") % SYMBOLS).cast("int")


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    followers = F.map_from_entries(F.collect_list(F.struct("symbol", "n")))
    return store(
        edges.groupBy("context").agg(
            F.sum("n").alias("total"), followers.alias("followers")
        )
    )


def _match_contexts(ngrams_df: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Look up the bytes that are not yet `found` in their contexts of length `depth`.

    An unseen context, or one whose bytes are all excluded, is skipped with no escape penalty.
    """
    # Give resolved rows a unique negative join key, so they match nothing and cause no partition skew.
    context = F.when(F.col("found"), -1 - F.col("key")).otherwise(_key_context(depth))
    count = F.try_element_at("followers", _key_symbol())
    total = F.aggregate(
        "excluded",
        F.col("total"),
        lambda acc, symbol: acc - F.try_element_at("followers", symbol),
    )
    n_candidates = F.size("followers") - F.size("excluded")
    step_prob = F.when(count.isNotNull(), (count - _DISCOUNT) / total).when(
        n_candidates > 0, _DISCOUNT * n_candidates / total
    )
    return (
        ngrams_df.withColumn("context", context)
        .join(nodes, "context", "left")
        .select(
            "key",
            (F.col("probability") * F.coalesce(step_prob, F.lit(1.0))).alias(
                "probability"
            ),
            (F.col("found") | count.isNotNull()).alias("found"),
            F.when(
                ~F.col("found") & count.isNull(),
                F.coalesce(F.map_keys("followers"), "excluded"),
            ).alias("excluded"),
        )
    )


def _extract_ngrams(
    order: int, fold_case: bool, texts: pa.Array
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield chunks of row indices and n-grams, one per byte and end-of-text marker. A text may span chunks."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts) if fold_case else texts)
    pad_positions = np.concatenate(
        [np.repeat(offsets[:-1], order), offsets[1:], np.repeat(offsets[-1], 7)]
    )
    padded = np.insert(data, pad_positions, BOUNDARY)
    starts = offsets + (order + 1) * np.arange(len(offsets))
    within_text = np.ones(starts[-1], bool)
    within_text[np.subtract.outer(starts[1:], np.arange(1, order + 1))] = False
    uint64_windows = np.ndarray(starts[-1], ">u8", padded, strides=(1,))
    for start in range(0, starts[-1], GRAMS_PER_PORTION):
        chunk = slice(start, start + GRAMS_PER_PORTION)
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(starts.clip(chunk.start, chunk.stop)),
        )
        ngrams = uint64_windows[chunk] >> np.uint64(8 * (7 - order))
        yield row_indices[within_text[chunk]], pa.array(
            ngrams[within_text[chunk]].view(np.int64)
        )
