"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.embedding_dedup import find_embedding_duplicates
from offblock.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from offblock.llm.html_text import extract_text
from offblock.llm.jaccard_join import jaccard_join
from offblock.llm.language_id import identify_language, train_language_filters
from offblock.llm.packing import split_into_pieces, pack_pieces
from offblock.llm.partial_matching import train_partial_matching
from offblock.llm.rows import deduplicate_by_id, store
from offblock.llm.secret_scan import KNOWN_PATTERNS, MASK, find_secrets, merge_spans
from offblock.llm.sentence_pieces import encode_and_decode
from offblock.llm.text_scores import score_texts
from offblock.llm.token_counts import apply_edits, count_tokens
from offblock.llm.unigrams import train_unigrams
from offblock.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    longest_matching_rule,
    train_url_model,
)
from offblock.llm.workers import resolve_tokenizer_path
from offblock.sources.tables import read_table

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    round_trip_df = encode_and_decode(
        _read_texts(spark, data_dir), resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its connected component, and whether it is kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% of documents that are not `held_out`."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    filters = train_language_filters(docs.filter(~F.col("held_out")))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving the layout of blocks, lists and tables."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return extract_text(pages).select(
        "page_id", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of full known-pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(_read_texts(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_matches(kind) for kind, _, _ in KNOWN_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != "novel")), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document in it is kept."""
    docs = deduplicate_by_id(_read_texts(spark, data_dir), "doc_id", "text")
    digests = docs.select(
        "doc_id", F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    )
    return digests.join(find_exact_duplicates(docs), "doc_id", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
        "text_sha256",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict. URLs that match a rule are the labelled training data for classifying the rest."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(
        urls.withColumn(
            "verdict", longest_matching_rule(F.col("url"), URL_RULES)["verdict"]
        )
    )
    return filter_urls(urls, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after masking secrets, and the number of re-encoded characters.

    Rows are deduplicated by id, keeping the one with the lexicographically greatest text.
    """
    ranks_path = resolve_tokenizer_path(BPE_RANKS_FILE)
    docs = deduplicate_by_id(_read_texts(spark, data_dir), "doc_id", "text")
    docs = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text")))
    counts_df = store(count_tokens(docs, ranks_path).drop("text"))
    mask_edits = F.transform(
        merge_spans(F.col("secrets")),
        lambda span: span.withField("replacement", F.lit(MASK)),
    )
    edits_df = store(
        find_secrets(docs)
        .filter(F.size("secrets") > 0)
        .select("key", "text", mask_edits.alias("edits"))
    )
    edited_counts_df = apply_edits(edits_df.join(counts_df, "key"), ranks_path).select(
        "key",
        F.size("edits").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "reencoded_chars",
    )
    return counts_df.join(edited_counts_df.distinct(), "key", "left").select(
        "doc_id",
        "n_tokens",
        F.coalesce("n_edits", F.lit(0)).cast("long").alias("n_edits"),
        F.coalesce("n_tokens_edited", "n_tokens").alias("n_tokens_edited"),
        F.coalesce("reencoded_chars", F.lit(0)).alias("reencoded_chars"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model and a word unigram baseline.

    Both models are trained on the 90% of documents that are not `held_out`.
    """
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)
    )
    docs = _read_texts(spark, data_dir)
    unigrams = train_unigrams(docs.filter(~held_out))
    scores = score_texts(
        docs,
        {"words": unigrams, "bytes": train_partial_matching(docs.filter(~held_out))},
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_keys").alias("n_tokens"),
        F.col("words.n_known").alias("n_known"),
        F.lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_p").alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        (-math.log2(10) * F.col("bytes.log10_p") / F.col("bytes.n_keys")).alias(
            "bits_per_byte"
        ),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
