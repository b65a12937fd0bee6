"""Update token counts incrementally after edits, without re-encoding entire documents.

Each text is split into leaves at pre-token boundaries that do not depend on the wider context.
A segment tree over the leaves stores their character and token sums. An edit locates the affected
leaves by descending the character sums, re-encodes only those leaves, and updates their ancestors.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.workers import make_chunked_udf, read_model_file, ship_library

# Byte-level BPE pre-tokenizer. The possessive branch only avoids a deep backtracking stack on long whitespace runs.
PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
TOKEN_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
LEAF_CHARS = 256

# A pre-token always starts at the last whitespace character before non-whitespace, and at punctuation after
# a letter or digit. Both rules depend on at most one character before the boundary and two after it.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY_PATTERN = re.compile(
    rf"[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}]|(?<=[^\W_])[,.;:/，。、]"
)
_TOKEN_TREE_ARROW_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)

TokenCounter = Callable[[str], int]


class Edit(NamedTuple):
    """Replaces the code point range [`start`, `end`) of the original, unedited text with `replacement`."""

    start: int
    end: int
    replacement: str


class SegmentTree(NamedTuple):
    """Character and token sums in heap order: node 1 is the root, node i has children 2i and 2i + 1. Leaves may be empty."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from (character count, token count) leaves."""
        width = 1 << (max(len(leaves), 1) - 1).bit_length()
        sums = [
            [0] * width + [leaf[field] for leaf in leaves] + [0] * (width - len(leaves))
            for field in (0, 1)
        ]
        for values in sums:
            for node in range(width - 1, 0, -1):
                values[node] = values[2 * node] + values[2 * node + 1]
        return cls(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text bounds."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        offset = 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def put(self, node: int, leaf: tuple[int, int]) -> None:
        """Replace a leaf and update its ancestors' sums."""
        char_delta = leaf[0] - self.chars[node]
        token_delta = leaf[1] - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def count_tokens(
    docs: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `token_tree` for each full text. Store the tree for later use by `apply_edits`.

    `ranks_path` points to the rank file of a byte-level BPE vocabulary. Null text is treated as empty
    and has zero tokens. All rows are preserved, including duplicates, existing columns with these two
    names are overwritten, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_model_file(spark, ranks_path))

    def build_trees(texts: pa.Array) -> pa.Array:
        counter = token_counter(ranks.value)
        return pa.array(
            (
                SegmentTree.over(split_into_leaves(text or "", counter))
                for text in texts.to_pylist()
            ),
            _TOKEN_TREE_ARROW_TYPE,
        )

    trees_df = docs.withColumn(
        "token_tree",
        make_chunked_udf(spark, build_trees, TOKEN_TREE_SCHEMA)(named(text_column)),
    )
    return trees_df.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))


def apply_edits(
    docs: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """Apply text edits to the output of `count_tokens`, updating `token_tree` and `n_tokens`.

    Edits are an array of (`start`, `end`, `replacement`) structs, applied as described in `edit_text`;
    null is a no-op. Also adds or overwrites `reencoded_chars`, the number of characters re-encoded.
    All rows are preserved, null text is treated as empty, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_library(spark)
    ranks = spark.sparkContext.broadcast(read_model_file(spark, ranks_path))
    result_type = pa.struct(
        [
            ("text", pa.string()),
            ("token_tree", _TOKEN_TREE_ARROW_TYPE),
            ("reencoded_chars", pa.int64()),
        ]
    )

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        counter = token_counter(ranks.value)
        edited_rows = []
        for text, tree, row_edits in zip(texts, trees, edits):
            row_edits = [
                Edit(*edit.values()) for edit in row_edits.as_py() or [] if edit
            ]
            tree = (
                SegmentTree(**tree.as_py()) if tree.is_valid else SegmentTree.over([])
            )
            edited_rows.append(edit_text(text.as_py() or "", tree, row_edits, counter))
        return pa.array(edited_rows, result_type)

    edits = F.transform(
        named(edits_column),
        lambda edit: F.struct(*(edit[name].alias(name) for name in Edit._fields)),
    )
    edit_udf = F.arrow_udf(
        edit_batch, f"text string, token_tree {TOKEN_TREE_SCHEMA}, reencoded_chars long"
    )
    result = edit_udf(named(text_column), "token_tree", edits)
    fields = {text_column: result["text"]} | {
        name: result[name] for name in ("token_tree", "reencoded_chars")
    }
    return docs.withColumns(fields).withColumn(
        "n_tokens", F.col("token_tree.tokens")[1].cast("long")
    )


def edit_text(
    text: str, tree: SegmentTree, edits: Iterable[Edit], counter: TokenCounter
) -> tuple[str, SegmentTree, int]:
    """Apply edits and return the new text, its updated tree and the number of characters re-encoded.

    Edits are applied in position order, clamped to the text bounds and to the end of the previous edit.
    An edit with a null start or end is ignored, and a null replacement deletes the range. The tree is
    rebuilt if its character count does not match the text length.
    """
    if tree.chars[1] != len(text):
        tree = SegmentTree.over(split_into_leaves(text, counter))
    parts = []
    copied_until = 0
    n_encoded = 0
    overflow = {}
    for first_leaf, last_leaf, start, end, region_edits in list(
        _find_edited_regions(tree, _normalize_edits(edits, len(text)))
    ):
        region_parts, position = [], start
        for edit in region_edits:
            region_parts += [text[position : edit.start], edit.replacement]
            position = edit.end
        region = "".join([*region_parts, text[position:end]])
        parts += [text[copied_until:start], region]
        copied_until, n_encoded, leaves = (
            end,
            n_encoded + len(region),
            split_into_leaves(region, counter),
        )
        for i, node in enumerate(range(first_leaf, last_leaf + 1)):
            tree.put(node, leaves[i] if i < len(leaves) else (0, 0))
        if len(leaves) > last_leaf + 1 - first_leaf:
            overflow[last_leaf] = leaves[last_leaf + 1 - first_leaf :]
    if overflow:
        nodes = range(len(tree.chars) // 2, len(tree.chars))
        leaves = (
            leaf
            for node in nodes
            for leaf in [(tree.chars[node], tree.tokens[node]), *overflow.get(node, [])]
        )
        tree = SegmentTree.over([leaf for leaf in leaves if leaf[0]])
    return "".join([*parts, text[copied_until:]]), tree, n_encoded


def split_into_leaves(
    text: str, counter: TokenCounter, leaf_chars: int = LEAF_CHARS
) -> list[tuple[int, int]]:
    """Return (character count, token count) per leaf, ending each at the first boundary after `leaf_chars` characters."""
    offsets = [0]
    while boundary := _BOUNDARY_PATTERN.search(text, offsets[-1] + leaf_chars):
        offsets.append(boundary.start())
    return [
        (end - start, counter(text[start:end]))
        for start, end in pairwise([*offsets, len(text)])
    ]


@lru_cache(maxsize=1)
def token_counter(rank_file: bytes) -> TokenCounter:
    """Return a function that counts the tokens in a text. Cached so it is built once per worker process."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encode = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    return lambda text: len(encode(text))


def _normalize_edits(edits: Iterable[Edit], text_length: int) -> Iterator[Edit]:
    last_end = 0
    for edit in sorted(
        (edit for edit in edits if None not in edit[:2]), key=lambda edit: edit[:2]
    ):
        start = min(max(edit.start, last_end), text_length)
        last_end = min(max(edit.end, start), text_length)
        yield Edit(start, last_end, edit.replacement or "")


def _find_edited_regions(
    tree: SegmentTree, edits: Iterable[Edit]
) -> Iterator[tuple[int, int, int, int, list[Edit]]]:
    """Yield (first leaf, last leaf, start offset, end offset, edits) for each run of leaves affected by edits.

    Each edit's range is extended by two characters before and one after, since leaf boundaries depend on them.
    """
    region = None
    for edit in edits:
        (first_leaf, start), (last_leaf, last_leaf_start) = tree.leaf_at(
            edit.start - 2
        ), tree.leaf_at(edit.end)
        if region and first_leaf <= region[1]:
            first_leaf = region[0]
            start = region[2]
            region_edits = region[4]
        else:
            if region:
                yield region
            region_edits = []
        region_edits.append(edit)
        region = (
            first_leaf,
            last_leaf,
            start,
            last_leaf_start + tree.chars[last_leaf],
            region_edits,
        )
    if region:
        yield region
