"""Exact deduplication using Karp-Miller-Rosenberg deterministic block naming.

Each text is split into fixed-size blocks, which are dictionary-encoded: sorting and comparing the
blocks themselves gives each distinct block a unique integer code (its "name"). Adjacent codes are
then paired and encoded in the same way until a single code represents the whole text. No step relies
on hash equality, so two texts share a deduplication key if and only if they are equal.

A text containing a block or pair that occurs nowhere else must be unique and is pruned immediately,
so levels after the first process little more than the true duplicates. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.rows import deduplicate_by_id, filter_by_ids, store

# Characters ignored when comparing texts: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing `WHITESPACE` characters. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    for character in reversed(WHITESPACE):
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4096,
) -> DataFrame:
    """Group documents whose texts are equal ignoring whitespace, and select one to keep per group.

    Returns the id, `keep_id`, `group_size` and `kept` for every document. Each group keeps the text with
    the most code points, breaking ties by smallest id. Null, empty and blank texts form one group.
    Rows are deduplicated by id; a row with a null id is kept as its own group. Other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = deduplicate_by_id(
        docs.select(named(id_column).alias("id"), named(text_column).alias("text")),
        "id",
        "text",
    )
    keys_df = _compute_dedup_keys(texts_df.filter(F.col("id").isNotNull()), block_bytes)
    groups_df = keys_df.groupBy("identity").agg(
        F.min(F.struct(-F.col("n_chars"), "id"))["id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    # Materialize the groups so that both join inputs are plain shuffles and AQE can split skewed partitions.
    duplicates_df = keys_df.join(store(groups_df), "identity").select(
        "id", "keep_id", "group_size"
    )
    keep_id = F.coalesce("keep_id", "id")
    return texts_df.join(duplicates_df, "id", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    duplicate_ids_df = (
        find_exact_duplicates(docs, id_column, text_column)
        .filter(~F.col("kept"))
        .select(named(id_column))
    )
    return filter_by_ids(docs, id_column, store(duplicate_ids_df), keep=False)


def _compute_dedup_keys(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return the `id`, `n_chars` and deduplication key (`identity`) of each text not pruned as unique."""
    normalized_df = texts_df.select(
        "id",
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        remove_whitespace(F.col("text")).cast("binary").alias("content"),
    )
    blocks = _cut(
        F.length("content"),
        block_bytes,
        lambda start: F.substring("content", start, block_bytes),
    )
    pairs = _cut(
        F.size("names"),
        2,
        lambda start: F.struct(F.get("names", start - 1), F.get("names", start)),
    )

    keys_df = None
    level = 0
    symbols_df = normalized_df.select("id", "n_chars", blocks.alias("symbols"))
    while True:
        encoded_df = store(_dictionary_encode_symbols(symbols_df))
        dedup_key = F.struct(
            F.lit(level).alias("level"), F.col("names")[0].alias("name")
        )
        resolved_df = encoded_df.filter(F.size("names") == 1).select(
            "id", "n_chars", dedup_key.alias("identity")
        )
        keys_df = keys_df.union(resolved_df) if keys_df else resolved_df
        pending_df = encoded_df.filter(F.size("names") > 1)
        if pending_df.isEmpty():
            return keys_df
        level = level + 1
        symbols_df = pending_df.select("id", "n_chars", pairs.alias("symbols"))


def _cut(length: Column, step: int, get_chunk) -> Column:
    """Return an array of the chunks starting at 1, 1 + step and so on. Zero length yields one empty chunk."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(length, F.lit(1)), F.lit(step)), get_chunk
    )


def _dictionary_encode_symbols(texts_df: DataFrame) -> DataFrame:
    """Encode `symbols` as integer codes in `names`, dropping texts with a symbol that occurs only once.

    Symbol counts are partially aggregated before the shuffle, and codes are assigned through a join
    whose skewed partitions AQE can split, so a block shared by most texts never lands in a single task.
    """
    exploded_df = texts_df.select(
        "id",
        "n_chars",
        F.size("symbols").alias("length"),
        F.posexplode_outer("symbols").alias("place", "symbol"),
    )
    repeated_df = exploded_df.groupBy("symbol").count().filter(F.col("count") > 1)
    dictionary_df = store(
        repeated_df.sortWithinPartitions("symbol").select(
            "symbol", F.monotonically_increasing_id().alias("name")
        )
    )
    return (
        exploded_df.join(dictionary_df, "symbol")
        .groupBy("id", "n_chars", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "name")))["name"].alias(
                "names"
            )
        )
        .filter(F.size("names") == F.col("length"))
        .drop("length")
    )
