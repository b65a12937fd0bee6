"""Reference implementations of the Merkle manifest, byte-level PPM model and repetition search, for small inputs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

END = 0xFF


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(row: Sequence) -> str:
    """Return the SHA-256 digest of a row's length-prefixed values."""
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root of the digests and each digest's proof as (position, siblings) pairs."""
    proofs, ranks = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, rank in zip(proofs, ranks):
            group, position = groups[rank // fan_out], rank % fan_out
            proof.append((position, group[:position] + group[position + 1 :]))
        nodes, ranks = [sha256("".join(group)) for group in groups], [
            rank // fan_out for rank in ranks
        ]
    return nodes[0], proofs


def build_manifest_rows(rows: Iterable[Sequence], fan_out: int = 16) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for each row. The first two fields must be id and source."""

    def sort_key(row: Sequence) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_digest(row),
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_digest, members)), fan_out)
        for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row[0], leaf_digest(row), subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(members, leaf_proofs)
    ]


def folded_root(node: str, proof: Iterable[tuple]) -> str:
    """Recompute the Merkle root from a digest and its inclusion proof."""
    for position, siblings in proof:
        node = sha256("".join([*siblings[:position], node, *siblings[position:]]))
    return node


class SequentialMatcher:
    """Prediction by partial matching (PPM) model that processes one byte at a time, as a compressor does."""

    def __init__(self, texts: Iterable[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += 1
                    if self.trie[context[start:]][symbol] > 1:
                        break

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = bytes([END] * self.order) + (text or "").encode().lower() + bytes([END])
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.trie.get(context[start:], {}).items()
                if s not in excluded
            }
            if symbol in counts:
                return (
                    probability * (2 * counts[symbol] - 1) / (2 * sum(counts.values()))
                )
            if counts:
                probability *= len(counts) / (2 * sum(counts.values()))
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def log10_p(self, text: str | None) -> float:
        return math.fsum(
            n * math.log10(self.probability(*step))
            for step, n in Counter(self.steps(text)).items()
        )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(
    words: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run (maximal repetition), checking every period at every position."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_length, 2 * period):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    """Join the words into text, dropping the repeats that follow each run's first period."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)
