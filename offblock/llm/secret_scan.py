"""Detect secrets using known regex patterns and a zstandard compression-based novelty score.

Credentials are random, so they compress poorly regardless of what the compressor has already seen.
Names, paths and placeholders repeat nearby text or consist of common words. Each token in a sensitive
context is therefore compressed after its surrounding text, using a dictionary of identifiers, and
flagged if it takes close to one byte per character.

A value is in a sensitive context if it is assigned to a credential-like identifier, follows a
credential keyword, is a URL password or a private key body, or starts with a known issuer prefix.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.rows import unique_column_name
from offblock.llm.workers import make_chunked_udf

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MASK = "<secret>"

# Patterns reported regardless of novelty score, as (kind, regex, minimum capture group length).
KNOWN_PATTERNS = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
SECRET_KINDS = (*(kind for kind, _, _ in KNOWN_PATTERNS), "novel")

# An identifier is sensitive if one of its subwords ends with a listed suffix or equals a listed word.
CREDENTIAL_SUFFIXES = (
    "apikey",
    "credential",
    "passphrase",
    "passwd",
    "password",
    "privatekey",
    "secret",
    "token",
)
CREDENTIAL_WORDS = (
    "auth",
    "authorization",
    "key",
    "pass",
    "private",
    "pwd",
    "session",
    "signature",
)
# Token prefixes used by well-known issuers.
ISSUER_PREFIXES = r"gh[opsu]_|github_pat_|glpat-|xox[abp]-|[sr]k_(?:live|test)_|sk-"

# Words commonly found in identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account address admin application authentication authorization backend bucket buffer cache callback
    certificate change changeme client cluster column command config configuration connection content context
    create credentials current customer database default delete deployment development directory dummy element
    enabled encryption endpoint environ environment error example expired factory field file format function
    generate getenv handler header here identifier index input insert instance internal length local manager
    message method name number object options output parameter password path placeholder primary private
    process production project property provider public random redacted refresh registry replace request
    required resource response result sample secret server service session settings signature source staging
    status storage string system table test timeout token type undefined unknown update user username value
    variable version your
""".split()

_OPERATOR_PATTERN = r"""["']?[\x20\t]*(?:=>|:=|[:=]|\()|\x20is\x20"""
_PROSE_KEYWORD_PATTERN = r"\b(?:bearer|password|secret|token)\x20"
_KEY_HEADER_PATTERN = r"-----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----"

# Cheap prefilter that matches every text containing a sensitive context.
_PREFILTER_PATTERN = (
    rf"(?i)(?:{'|'.join(CREDENTIAL_SUFFIXES + CREDENTIAL_WORDS)})\w*(?:{_OPERATOR_PATTERN})"
    rf"|{_PROSE_KEYWORD_PATTERN}|://[^\s/@]*@|\b(?:{ISSUER_PREFIXES})|{_KEY_HEADER_PATTERN}"
)
# Matches the contexts. Each branch is anchored at a word boundary or marker, so the search runs in linear time.
_CONTEXT_PATTERN = re.compile(
    rf"\b(?P<issuer>{ISSUER_PREFIXES})"
    r"|://[^\s:/@]*+:(?P<url_password>[^\s/@]++)@"
    rf"|\b(?P<name>\w++)(?!://)(?:{_OPERATOR_PATTERN})"
    rf"|(?i:{_PROSE_KEYWORD_PATTERN})"
    rf"|{_KEY_HEADER_PATTERN}\s*+(?P<key>(?:[^-]++|-(?!----))++(?=-----END)|(?:[A-Za-z0-9+/=]{{16,}}+\s*+)++)",
    re.ASCII,
)
# The value after a context: an optional HTTP auth scheme, then a token or a quoted string without whitespace.
_AUTH_SCHEME_PATTERN = r"(?:(?i:basic|bearer|token)\x20++)?+"
_VALUE_PATTERN = re.compile(
    rf"""[\x20\t]*+(?:(["'`]){_AUTH_SCHEME_PATTERN}((?:(?!\1)\S)++)\1|["'`]?{_AUTH_SCHEME_PATTERN}([A-Za-z0-9+/_.=!#$%&*~@^-]++))"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{4,16}(?![a-z])")
_SUBWORD_PATTERN = re.compile(r"[A-Z]?[a-z]++|[A-Z]+(?![a-z])|[0-9]++")
_DATE_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_ALPHANUMERIC_PATTERN = re.compile(r"[A-Za-z0-9]++")


class Span(NamedTuple):
    """A detected secret, as a half-open range of code point offsets into the text."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for classifying a token in a sensitive context as a secret.

    The token must have at least `min_length` characters, not consist of plain words, and take at least
    `min_bytes_per_char` when compressed after the `context_chars` characters on each side of it. The default
    is the lowest threshold that maximizes precision on test credentials mixed with names and placeholders.
    """

    min_length: int = 12
    min_bytes_per_char: float = 0.8
    context_chars: int = 400


def learn_identifiers(
    docs: DataFrame,
    text_column: str = "text",
    n_words: int = 2000,
    novelty: NoveltyConfig = NoveltyConfig(),
) -> list[str]:
    """Return the top `n_words` words near candidate secrets by document frequency, most frequent last.

    All documents are counted. The candidates themselves are excluded, so a heavily duplicated
    credential does not end up in the compression dictionary.
    """

    def extract_context_words(texts: pa.Array) -> pa.Array:
        words_by_row = [[] for _ in range(len(texts))]
        for row, text in _iter_matching_texts(texts, _PREFILTER_PATTERN):
            contexts = (
                _surrounding_text(text, span, novelty)
                for span in _find_candidates(text, novelty)
            )
            words_by_row[row] = list(
                {
                    word.lower()
                    for context in contexts
                    for word in _WORD_PATTERN.findall(context)
                }
            )
        return pa.array(words_by_row, pa.list_(pa.string()))

    words = make_chunked_udf(docs.sparkSession, extract_context_words, "array<string>")(
        named(text_column)
    )
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    top_words = counts.orderBy(F.desc("count"), "word").limit(n_words).collect()
    return [row["word"] for row in reversed(top_words)]


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    spans_column: str = "secrets",
    identifiers: Sequence[str] | None = None,
    novelty: NoveltyConfig = NoveltyConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Add a column of the secret spans in each full text, sorted by start and then by `SECRET_KINDS` order.

    Known patterns use leftmost, non-overlapping matching within each kind. An assignment's span covers
    its value, or the keyword through the end of the value if `whole_matches` is set. A `novel` span is
    added unless other spans fully cover it. `identifiers` seed the compression dictionary and are learned
    from `docs` by default. Null and empty texts have no spans. All rows are preserved, including
    duplicates, an existing `spans_column` is overwritten, and empty input returns an empty DataFrame.
    """
    if identifiers is None:
        identifiers = learn_identifiers(docs, text_column, novelty=novelty)
    words = [*identifiers, *IDENTIFIER_WORDS]
    dictionary = "_".join(
        [*words, *map(str.title, words), *map(str.upper, words)]
    ).encode()
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            scan_texts(texts, dictionary, novelty, whole_matches), pa.list_(span_type)
        )

    return docs.withColumn(
        spans_column,
        make_chunked_udf(docs.sparkSession, scan, SPANS_SCHEMA)(named(text_column)),
    )


def redact_secrets(
    docs: DataFrame, text_column: str = "text", mask: str = MASK, **options
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with `mask`, leaving all other text and rows unchanged."""
    spans_column = unique_column_name(docs, "_secrets")
    scanned_df = find_secrets(docs, text_column, spans_column, **options).withColumn(
        spans_column, merge_spans(F.col(spans_column))
    )
    text = named(text_column)
    starts = F.concat(F.array(F.lit(0)), F.col(spans_column)["end"])
    ends = F.concat(F.col(spans_column)["start"], F.array(F.length(text)))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    masked = F.when(
        F.size(spans_column) > 0, F.array_join(clean_segments, mask)
    ).otherwise(text)
    return scanned_df.withColumn(text_column, masked).drop(spans_column)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into disjoint (`start`, `end`) structs. Input must be sorted by start."""
    # With the ends sorted independently, there is a gap wherever a start exceeds the previous end.
    bounds = F.arrays_zip(
        spans["start"].alias("start"), F.sort_array(spans["end"]).alias("end")
    )

    def merge_bounds(bounds: Column) -> Column:
        opening = F.filter(
            bounds,
            lambda span, i: (i == 0) | (span["start"] > F.get(bounds, i - 1)["end"]),
        )
        closing = F.filter(
            bounds,
            lambda span, i: F.coalesce(
                F.get(bounds, i + 1)["start"] > span["end"], F.lit(True)
            ),
        )
        return F.zip_with(
            opening,
            closing,
            lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
        )

    return F.transform(F.array(bounds), merge_bounds)[0]


def scan_texts(
    texts: pa.Array,
    dictionary: bytes,
    novelty: NoveltyConfig,
    whole_matches: bool = False,
) -> list[list[Span]]:
    """Return the sorted secret spans for each text."""
    spans_by_row = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for kind, pattern, min_length in KNOWN_PATTERNS:
        for row, text in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            spans_by_row[row] += [
                Span(kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]

    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        12, dict_size=len(dictionary), min_match=4
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=zstd_params
    )
    for row, text in _iter_matching_texts(texts, _PREFILTER_PATTERN):
        covered = bytearray(len(text))
        for _, start, end in spans_by_row[row]:
            covered[start:end] = b"\x01" * (end - start)
        for span in _find_candidates(text, novelty):
            if covered.find(0, span.start, span.end) >= 0 and _is_novel(
                compressor, text, span, novelty
            ):
                spans_by_row[row].append(span)
    return [
        sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
        for spans in spans_by_row
    ]


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for matching texts. Most don't match, so filter with Arrow's linear-time regex engine."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _find_candidates(text: str, novelty: NoveltyConfig) -> Iterator[Span]:
    """Yield spans of values in a sensitive context whose length and character mix suggest a credential."""
    position = 0
    while context := _CONTEXT_PATTERN.search(text, position):
        start, end = _find_value_span(context)
        value = text[start:end].rstrip(".\r\n\t ")
        position = context.end()
        if len(value) >= novelty.min_length:
            position = max(position, end)
            if _has_mixed_char_classes(value) and not _DATE_PATTERN.match(value):
                yield Span("novel", start, start + len(value))


def _find_value_span(context: re.Match) -> tuple[int, int]:
    """Return the offsets of a context's value, or (0, 0) if it has none or its identifier is not sensitive."""
    if context.lastgroup in ("url_password", "key"):
        return context.span(context.lastgroup)
    if context["name"]:
        parts = [part.lower() for part in _SUBWORD_PATTERN.findall(context["name"])]
        parts += [part.removesuffix("s") for part in parts]
        if not any(
            part in CREDENTIAL_WORDS or part.endswith(CREDENTIAL_SUFFIXES)
            for part in parts
        ):
            return 0, 0
    value_match = _VALUE_PATTERN.match(
        context.string, context.start() if context["issuer"] else context.end()
    )
    return value_match.span(value_match.lastindex) if value_match else (0, 0)


def _has_mixed_char_classes(value: str) -> bool:
    """Check whether uppercase, lowercase and digits alternate more often than in words, names and paths."""
    runs = _ALPHANUMERIC_PATTERN.findall(value)
    n_parts = len(_SUBWORD_PATTERN.findall(value))
    n_transitions = n_parts - len(runs)
    n_characters = sum(map(len, runs))
    return n_transitions >= (
        max(2, n_characters / 10)
        if any(map(str.isdigit, value))
        else max(3, n_characters / 4)
    )


def _surrounding_text(text: str, span: Span, novelty: NoveltyConfig) -> str:
    """Return the text around a candidate, with every occurrence of the candidate removed."""
    window = text[
        max(span.start - novelty.context_chars, 0) : span.end + novelty.context_chars
    ]
    return window.replace(text[span.start : span.end], " ")


def _is_novel(
    compressor: zstandard.ZstdCompressor, text: str, span: Span, novelty: NoveltyConfig
) -> bool:
    """Check whether the candidate's marginal compressed size reaches the threshold.

    Entropy coding would shrink a long random string just because its alphabet is small. The candidate
    is therefore compressed in blocks too short for entropy coding, so only matches can reduce its size.
    Each block is padded because the compressor skips match search on very short inputs.
    """
    block_size, padding = 30, bytes(range(1, 9)) * 3
    stream = compressor.compressobj()
    value = text[span.start : span.end].encode()

    def compressed_size(content: bytes) -> int:
        return len(
            stream.compress(content + padding)
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        )

    compressed_size(_surrounding_text(text, span, novelty).encode())
    overhead = compressed_size(b"\xff") - 1
    marginal_bytes = sum(
        compressed_size(value[i : i + block_size]) - overhead
        for i in range(0, len(value), block_size)
    )
    return marginal_bytes >= novelty.min_bytes_per_char * len(value)
