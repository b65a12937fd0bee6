"""Fast encoding with the tokenizers library by caching the token ids of each distinct word."""

from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offblock.llm.workers import to_binary_array, flatten_bytes, lengths_to_offsets

REMEMBERED_BYTES = 40 * 2**20
WORDS_PER_CALL = 20_000

# Punctuation to split off the end of a word, provided the tokenizer does the same. Otherwise each
# word would be cached in several variants.
MARKS = ",.!?"
_IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (ascii_letters, MARKS)
)


class WordEncoder:
    """A tokenizer with a size-limited cache of token ids for recent words.

    The cache is used only for tokenizers that discard whitespace, since only then does encoding
    word by word give the same result as encoding the whole text. Other tokenizers encode whole texts.

    When broadcast, an encoder keeps its cache across tasks and is released when its worker moves
    on to another job.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe_words = ["It's", "42", "Café,", "(fine)", "it", "is", "."]
        probe_text = "".join(
            word + space
            for word, space in zip(
                probe_words, [" ", "\n", "\t", "\r\n", "  ", "\x0b", "\x0c"]
            )
        )
        self.drops_white_space = self._encode_text(probe_text) == b"".join(
            map(self._encode_text, probe_words)
        )
        added_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.detaches_marks = not set(added_chars) & set(MARKS) and all(
            self._encode_text(f"so{mark}it{mark}")
            == self._encode_text(f"so {mark}it {mark}")
            for mark in MARKS
        )
        self.spellings = _build_letter_normalization_map(self.tokenizer)
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the per-text offsets."""
        texts = texts.fill_null("")
        if not self.drops_white_space:
            packed_ids, offsets = flatten_bytes(
                pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
            )
            return packed_ids.view("<u4"), offsets // 4
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(texts) if self.detaches_marks else texts
        )
        words = word_lists.flatten().dictionary_encode()
        packed_ids, offsets = flatten_bytes(
            self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        )
        return (
            packed_ids.view("<u4"),
            offsets[lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())]
            // 4,
        )

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's packed token ids. The cache is two Arrow arrays, a fifth the size of a dict."""
        if self.known_words.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self.known_words, self.known_ids = pa.array([], pa.string()), pa.array(
                [], pa.binary()
            )
        input_indices = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(uncached)
        )
        batches = (
            uncached[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(uncached), WORDS_PER_CALL)
        )
        self.known_ids = pa.concat_arrays(
            [self.known_ids, *map(self._encode_new, batches)]
        )
        self.known_words = pa.concat_arrays([self.known_words, uncached])
        return self.known_ids.take(cache_indices)

    def _encode_new(self, words: list[str]) -> pa.Array:
        """Encode uncached words.

        Words of simple Latin letters go directly to the model, at a quarter of the cost of the full tokenizer pipeline.
        """
        tokenize = self.tokenizer.model.tokenize
        has_only_mapped_letters = frozenset(map(chr, self.spellings)).issuperset
        ids, offsets = [], [0]
        for word in words:
            if word and has_only_mapped_letters(word):
                ids += [token.id for token in tokenize(word.translate(self.spellings))]
            else:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, "<u4"), np.array(offsets))


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their normalized form, excluding those at which the tokenizer splits a word."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(map(str.isalpha, added_tokens)):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    candidates = {
        letter: "".join(pre_tokenize(letter))
        for letter in filter(str.isalpha, map(chr, range(0x250)))
    }
    return {
        ord(letter): normalized
        for letter, normalized in candidates.items()
        if pre_tokenize(f"a{letter}a") == [f"a{normalized}a"]
    }


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero(_IS_MARK[data[1:]]) + 1
    positions = positions[_IS_LETTER[data[positions - 1]]]
    return to_binary_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    ).view(pa.string())
