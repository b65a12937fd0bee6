"""Synthetic data and helpers shared by the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "x",
    "  two  spaces \r\n and ▁marks ",
    "naïve café, 日本語のテキスト。 \U0001f600 \U000e0041 \x00 é ΟΔΟΣ İ",
    "it's 12,345.6 <s> <|endoftext|>",
    "a" * 5_000,
    " " * 300 + "end",
    "a very long text. " * 20_000,
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(num_partitions)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random six-letter words. Duplicates are possible but rare."""
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count)]


def components_and_degrees(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to (smallest id in its connected component, degree)."""
    components, degrees = {i: {i} for i in ids}, {}
    for a, b in edges:
        degrees[a], degrees[b] = degrees.get(a, 0) + 1, degrees.get(b, 0) + 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        i: (min(component), degrees.get(i, 0)) for i, component in components.items()
    }
