"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns. Null and empty texts are dropped in the first stage, and texts are never
truncated. Rows are deduplicated by id from the second stage on, rows with a null id are never
treated as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.exact_dedup import drop_exact_duplicates
from offblock.llm.jaccard_join import drop_near_duplicates
from offblock.llm.language_id import filter_known_languages, train_language_filters
from offblock.llm.packing import split_into_pieces, pack_pieces
from offblock.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from offblock.llm.rows import store, temporary_tables
from offblock.llm.secret_scan import redact_secrets
from offblock.llm.workers import limit_batch_size, resolve_tokenizer_path
from offblock.sources import files
from offblock.sources.tables import read_table


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the labelled languages."""
    docs = limit_batch_size(docs)
    return filter_known_languages(docs, train_language_filters(docs))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(limit_batch_size(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` if present. No rows are dropped; null text stays null."""
    redacted_df = redact_secrets(limit_batch_size(docs))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its ids and its position in a 2,048-token sequence."""
    return pack_pieces(
        split_into_pieces(
            limit_batch_size(docs),
            resolve_tokenizer_path(PACKING_TOKENIZER),
            END_OF_DOCUMENT,
        )
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory.

    Only the final output is retained. A stage's temporary tables are deleted once its output is written.
    Earlier stage outputs, which can still contain secrets, are deleted when the run finishes or fails.
    """
    docs = read_table(spark, data_dir, "documents")
    with files.scratch_folder(spark, "pipeline") as staging_dir:
        for name, stage in STAGES:
            path = files.new_folder_path(
                spark, name, None if stage is STAGES[-1][1] else staging_dir
            )
            with temporary_tables(spark):
                docs = store(stage(spark, docs, data_dir), path)
    return docs
