"""Utilities for splitting text into words on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offblock.llm.workers import flatten_bytes, lengths_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the per-text offsets. Null texts have no words.

    A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed or carriage return.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ],
    )


def word_end_offsets(texts: pa.Array) -> np.ndarray:
    """Return the end offset of each word from `split_words` in the buffer returned by `flatten_bytes`."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    return np.flatnonzero(in_word & ~continues_word[1:]) + 1
