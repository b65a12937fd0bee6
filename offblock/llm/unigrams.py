"""Word unigram model with additive smoothing, used as a baseline for other language model scores."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.text_scores import KeyExtractor, count_keys
from offblock.llm.words import split_words

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""


@dataclass(frozen=True)
class UnigramModel:
    """A trained unigram model: per-token counts, total token count, vocabulary size and smoothing constant."""

    keys: KeyExtractor
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float

    def probabilities(self, keys: DataFrame) -> DataFrame:
        """Return each token's smoothed probability, reserving one vocabulary slot for unknown tokens."""
        count = F.coalesce("n", F.lit(0))
        probability = (count + self.smoothing) / (
            self.n_tokens + self.smoothing * (self.n_distinct + 1)
        )
        joined_df = keys.join(self.counts, "key", "left")
        return joined_df.select(
            "key", probability.alias("probability"), (count > 0).alias("known")
        )


def train_unigrams(
    docs: DataFrame, text_column: str = "text", smoothing: float = 0.1
) -> UnigramModel:
    """Train a unigram model by counting each full text's ASCII-lowercased words plus one end-of-text token.

    A null or empty text contributes only the end token, and duplicate rows are counted each time. With
    empty input, every token is unknown and has a probability of 1. Other columns are ignored.
    """
    extractor = KeyExtractor("string", _extract_tokens)
    counts = count_keys(docs, extractor, text_column)
    n_tokens, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
    return UnigramModel(extractor, counts, n_tokens or 0, n_distinct, smoothing)


def _extract_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    words, offsets = split_words(pc.ascii_lower(texts))
    text_indices = np.arange(len(texts), dtype=np.int32)
    tokens = pa.concat_arrays(
        [words, pa.repeat(pa.scalar(END_TOKEN, words.type), len(texts))]
    )
    yield np.concatenate(
        [np.repeat(text_indices, np.diff(offsets)), text_indices]
    ), tokens
