"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are interleaved, one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of
all languages that contain it. Hits are counted per text and language, each count is corrected for
that filter's false positive rate, and the highest-scoring language is predicted.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.rows import store, unique_column_name, with_struct_fields
from offblock.llm.workers import (
    make_chunked_udf,
    iter_chunks,
    lengths_to_offsets,
    iter_releasing_memory,
    ship_library,
)

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
TEXT_BYTES_PER_CHUNK = 2**18
WINDOW_CHARS = 2**19
MAX_BUFFERED_NGRAMS = 2**21

# Odd multipliers: one for the rolling n-gram hash, and three to select an n-gram's Bloom filter slots.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_MULTIPLIERS = tuple(
    map(np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93))
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model. Bit `i % 8` of `slots[i // 8]` belongs to language `i`, most frequent language first."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        has_letter = np.zeros(len(texts), bool)
        mask_counts = np.zeros((len(self.slots), len(texts) * 256))
        for rows, code_points in _iter_code_point_windows(texts):
            row_starts = np.searchsorted(rows, np.arange(rows[0], rows[-1] + 1))
            has_letter[rows[row_starts]] |= np.logical_or.reduceat(
                _build_character_tables()[1][code_points[: len(rows)]], row_starts
            )
            for ngram_hashes, valid in _hash_ngrams(code_points):
                probes = _probe_slots(ngram_hashes[valid], self.slots.shape[1])
                bin_offsets = rows[: len(valid)][valid] * 256
                for plane, counts in zip(self.slots, mask_counts):
                    masks = plane[probes[0]] & plane[probes[1]] & plane[probes[2]]
                    counts += np.bincount(bin_offsets + masks, minlength=len(counts))
        mask_counts = mask_counts.reshape(len(self.slots), len(texts), 256)
        hits = np.hstack(mask_counts @ _BYTE_TO_BITS)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        scores = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        scores = scores.clip(0, 1)
        labels = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(has_letter, labels, UNDETERMINED_LANGUAGE), np.where(
            has_letter, scores.max(axis=1), 0.0
        )


def train_language_filters(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    min_share: float = 2e-6,
    min_ratio: float = 0.2,
    filter_bytes: int = 2**23,
) -> LanguageFilters:
    """Build a Bloom filter of characteristic n-grams for each language in the labelled documents.

    An n-gram is characteristic of a language if its relative frequency there is at least `min_share`,
    and at least `min_ratio` times that in any other language. A filter therefore holds at most
    1 / `min_share` entries, and quotations or label noise do not saturate it as the corpus grows. The
    model size is capped at `filter_bytes`. Rows with a null text or label are ignored, duplicate rows
    are counted each time, and empty input produces a model with no languages.
    """
    ship_library(docs.sparkSession)
    labelled = docs.select(
        named(label_column).cast("string").alias("lang"),
        named(text_column).alias("text"),
    ).dropna()
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = store(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = tuple(
        row["lang"]
        for row in sorted(
            totals.collect(), key=lambda row: (-row["total"], row["lang"])
        )
    )

    frequencies = counts.join(totals, "lang").select(
        "gram", (F.col("n") / F.col("total")).alias("share"), "lang"
    )
    characteristic_ngrams = (
        frequencies.filter(F.col("share") >= min_share)
        .groupBy("gram")
        .agg(
            F.max("share").alias("highest"),
            F.collect_list(F.struct("lang", "share")).alias("uses"),
        )
        .select("gram", "highest", F.inline("uses"))
        .filter(F.col("share") >= min_ratio * F.col("highest"))
    )
    profiles = characteristic_ngrams.groupBy("lang").agg(
        F.collect_list("gram").alias("grams")
    )

    n_planes = max(math.ceil(len(languages) / 8), 1)
    slots = np.zeros((n_planes, 2 ** int(math.log2(filter_bytes / n_planes))), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language, ngram_hashes in store(profiles).toLocalIterator():
        index = languages.index(language)
        slot_indices = np.unique(
            _probe_slots(
                np.array(ngram_hashes, np.int64).view(np.uint64), slots.shape[1]
            )
        )
        slots[index // 8, slot_indices] |= 1 << index % 8
        fill_ratios[index] = len(slot_indices) / slots.shape[1]
    return LanguageFilters(languages, slots, fill_ratios ** len(_PROBE_MULTIPLIERS))


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language as `lang_pred` and its corrected n-gram hit rate over the full text as `score`.

    Null texts and texts without letters get `und` with score 0, as does every text if the model has
    no languages. Ties go to the language with the most training text. Long texts are processed in
    windows, which does not affect the result. All rows are kept, including duplicates. Existing
    `lang_pred` and `score` columns are overwritten, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(filters)

    def classify(texts: pa.Array) -> pa.Array:
        labels, scores = broadcast_model.value.classify(texts)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    classify_udf = make_chunked_udf(
        docs.sparkSession,
        classify,
        "lang_pred string, score double",
        TEXT_BYTES_PER_CHUNK,
    )
    return with_struct_fields(
        docs, classify_udf(named(text_column)), ["lang_pred", "score"]
    )


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    text_column: str = "text",
    min_score: float = 0.35,
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `min_score` in one of the model's languages.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not filters.languages:
        return docs.filter(named(text_column).rlike(r"\p{L}"))
    row_column = unique_column_name(docs, "_row")
    nested = docs.select(
        F.struct(*map(named, docs.columns)).alias(row_column),
        named(text_column).alias("text"),
    )
    scored = identify_language(nested, filters)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (F.col("score") >= min_score)
    ).select(f"{row_column}.*")


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables by code point: lowercased letters and marks (0 otherwise), and an is-letter flag."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    # Unicode planes 4 to 13 are unassigned, and higher planes contain no letters.
    for code_point in range(0x40000):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


def _iter_code_point_windows(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate the texts, each padded with a space on both sides, and yield windows of row indices and code points.

    The code points overlap the next window just enough to complete the n-grams that start in this one.
    """
    strings = texts.fill_null("").to_pylist()
    offsets = lengths_to_offsets([len(text) + 2 for text in strings])
    joined = "".join(piece for text in strings for piece in (" ", text, " "))
    for start in range(0, len(joined), WINDOW_CHARS):
        rows = np.repeat(
            np.arange(len(strings)), np.diff(offsets.clip(start, start + WINDOW_CHARS))
        )
        window = joined[start : start + WINDOW_CHARS + MAX_NGRAM_LENGTH - 1]
        yield rows, np.frombuffer(window.encode("utf-32-le"), np.uint32).astype(np.intp)


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every window position and a mask of n-grams within a single word.

    The first or last character may be a separator, which distinguishes word prefixes and suffixes.
    """
    normalized = _build_character_tables()[0][code_points]
    in_word = normalized != 0
    normalized = normalized.astype(np.uint64)
    hashes = (normalized + np.uint64(1)) * _ROLLING_HASH_MULTIPLIER
    yield hashes[:WINDOW_CHARS], in_word[:WINDOW_CHARS]
    interior_in_word = np.ones(len(normalized), bool)
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) + normalized[offset:]
        ) * _ROLLING_HASH_MULTIPLIER
        yield hashes[:WINDOW_CHARS], (
            interior_in_word[:-1] if offset > 1 else in_word[:-1] | in_word[1:]
        )[:WINDOW_CHARS]
        interior_in_word = interior_in_word[:-1] & in_word[offset:]


def _probe_slots(ngram_hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = np.uint64(65 - n_slots.bit_length())
    return [
        ((ngram_hashes * multiplier) >> shift).view(np.int64)
        for multiplier in _PROBE_MULTIPLIERS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language for each batch, pre-aggregated to reduce shuffle size."""
    for batch in iter_releasing_memory(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            partial_counts = []
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                TEXT_BYTES_PER_CHUNK,
            ):
                for ngram_hashes, valid in (
                    pair
                    for _, code_points in _iter_code_point_windows(texts)
                    for pair in _hash_ngrams(code_points)
                ):
                    partial_counts.append(
                        pa.table(
                            pc.value_counts(
                                ngram_hashes[valid].view(np.int64)
                            ).flatten(),
                            ["gram", "n"],
                        )
                    )
                    if sum(map(len, partial_counts)) > MAX_BUFFERED_NGRAMS:
                        yield from _sum_ngram_counts(language, partial_counts)
                        partial_counts = []
            if partial_counts:
                yield from _sum_ngram_counts(language, partial_counts)


def _sum_ngram_counts(language: str, counts: list[pa.Table]) -> list[pa.RecordBatch]:
    summed = (
        pa.concat_tables(counts)
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    columns = [pa.repeat(language, len(summed)), summed["gram"], summed["n_sum"]]
    return pa.table(columns, ["lang", "gram", "n"]).to_batches()
