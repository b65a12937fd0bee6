"""Jaccard similarity self-join on word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Identical
sets are deduplicated, and each distinct set is embedded as MinHash tokens. Buckets are split recursively
on the tokens at sampled positions, with a branching factor just high enough that a similar pair tends
to share at least one path while dissimilar pairs are separated. Small buckets are searched by brute
force on the sketches. In buckets that are dense, or still large at the maximum depth, all members become
candidates. The search is repeated until recall at the threshold reaches its target. Buckets too large
for one task are split with Spark; for the rest, the recursion continues inside the task.

Candidates are grouped into clusters, whose members are compared exactly in tiles. As a result there are
no false positives, no pair is counted twice, and a task emits one row per document regardless of how
many links it finds. Sketches cannot distinguish near-duplicates from pages that only share a template,
and would chain those into one huge cluster. Large clusters are therefore split first by prefix
filtering, which never separates a linked pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.components import (
    connected_components,
    aggregate_link_summaries,
    find_component_roots,
    summarize_links,
)
from offblock.llm.rows import (
    require_integer_id,
    deduplicate_by_id,
    filter_by_ids,
    store,
)
from offblock.llm.shingles import (
    compute_minhash_sketches,
    pairwise_intersection_sizes,
    compute_shingle_sets,
)
from offblock.llm.workers import (
    to_binary_array,
    make_chunked_udf,
    flatten_bytes,
    lengths_to_offsets,
    iter_releasing_memory,
    splitmix64_mix,
)

# Each level can cost a round of shuffles, so levels after the first split on several tokens at once.
TOKENS_PER_LEVEL = 4
TILE_SHINGLES = 2**20

# A bucket is dense if the similarity of random member pairs reaches this fraction of the threshold.
DENSE_FROM = 0.85
# To increase parallelism, a cluster is split into bucket-sized tiles, up to this many.
SMALL_TILES = 16
# Sample size for the majority vote on a cluster's core, so edits in one or two members do not remove shingles from it.
CORE_DRAWS = 7
SKETCHES = "fingerprint binary, size long, sketch array<int>, signature long"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity criteria and tuning parameters for the Chosen Path search.

    `recall` is the minimum probability of finding a pair exactly at the threshold; the probability rises
    quickly for more similar pairs. The remaining parameters affect only cost: buckets of up to `task_limit`
    sets are processed in a single task, buckets of up to `bucket_limit` sets are searched by brute force,
    recursion stops after `max_depth` levels, and exact comparison uses tiles of up to `tile_rows` rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    sketch_size: int = 128
    task_limit: int = 2**15
    bucket_limit: int = 128
    tile_rows: int = 1024
    max_depth: int = 5

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.sketch_size >= 64
        ):
            raise ValueError(
                "Expected a threshold in (0, 1], a recall in (0, 1) and a sketch of 64 or more"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a candidate pair. Uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 10, side="right"
            )
        )

    @cached_property
    def branching(self) -> float:
        """Average branching factor when splitting a bucket.

        Chosen so that a pair is expected to stay together in one branch even if its sketch similarity
        is two standard deviations below the threshold.
        """
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / self.sketch_size)
        return max(self.threshold - 2 * stddev, self.threshold / 2) ** -TOKENS_PER_LEVEL

    def runs_needed(self) -> int:
        """Return the number of search runs needed to reach the target recall.

        The paths shared by a pair form a branching process, and a run misses the pair if that process goes extinct.
        """
        min_matches = max(self.least_agreement, 1)
        pmf = self._agreement_odds()[min_matches:]
        similarity = np.arange(min_matches, self.sketch_size + 1) / self.sketch_size
        int_part, frac_part = divmod(self.branching, 1)
        survival_prob = np.ones_like(similarity)
        for _ in range(self.max_depth - 1):
            branch_failure_prob = 1 - similarity**TOKENS_PER_LEVEL * survival_prob
            survival_prob = 1 - branch_failure_prob**int_part * (
                1 - frac_part + frac_part * branch_failure_prob
            )
        n_runs = 1
        while pmf @ (1 - similarity * survival_prob) ** n_runs > 0.9 * (
            1 - self.recall
        ):
            n_runs += 1
        return n_runs

    def _agreement_odds(self) -> np.ndarray:
        n, p = self.sketch_size, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    search: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity at or above the threshold.

    Returns one row per document with its id, `class_id` (the smallest id in its connected component),
    `n_links` (the number of other directly linked documents, including exact duplicates) and `kept`.
    A text shorter than a shingle counts as one shingle; null and blank texts are never linked. Rows with
    the same id are treated as one document; rows with a null id are kept but not linked. Ids must be
    integers. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = deduplicate_by_id(
        docs.select(
            require_integer_id(docs, id_column), named(text_column).alias("text")
        ),
        "id",
        "text",
    )
    sketches = store(_compute_sketches(texts, search))
    valid_sketches = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    copies = store(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    duplicate_ids = store(valid_sketches.select("id").join(copies, "id", "left_anti"))
    sets = filter_by_ids(
        valid_sketches.drop("fingerprint"), "id", duplicate_ids, keep=False
    )
    # Materialize the edges, or each task would need a second Python worker to reduce the first worker's output.
    clusters = connected_components(store(_generate_candidate_edges(sets, search)))

    classes = copies.join(
        aggregate_link_summaries(_verify_clusters(clusters, copies, texts, search)),
        "id",
        "left",
    ).select(
        "fingerprint",
        (F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("class_id"),
    )
    join_key = F.when(F.col("id").isNotNull(), F.col("fingerprint")).alias(
        "fingerprint"
    )
    class_id = F.coalesce("class_id", "id")
    return (
        sketches.select("id", join_key)
        .join(classes, "fingerprint", "left")
        .select(
            F.col("id").alias(id_column),
            class_id.alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            class_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    search: ChosenPathConfig = ChosenPathConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` class, preserving all columns."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    duplicate_ids = (
        jaccard_join(docs, id_column, text_column, search)
        .filter(~F.col("kept"))
        .select(named(id_column))
    )
    return filter_by_ids(docs, id_column, store(duplicate_ids), keep=False)


def _compute_sketches(texts: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Compute the 128-bit fingerprint, size, MinHash sketch and signature of each text's shingle set.

    The signature packs one bit from each of 64 MinHash tokens.
    """

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(chunk, search.shingle_words)
        tokens = compute_minhash_sketches(sets, search.sketch_size)
        fields = {
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": pa.array(map(len, sets), pa.int64()),
            "sketch": pa.ListArray.from_arrays(
                np.arange(0, tokens.size + 1, search.sketch_size),
                tokens.view(np.int32).ravel(),
            ),
            "signature": pa.array(np.packbits(tokens[:, -64:] >> 31).view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    sketch_udf = make_chunked_udf(texts.sparkSession, sketch_chunk, SKETCHES, 2**19)
    return texts.select("id", sketch_udf(F.col("text")).alias("sketched")).select(
        "id", "sketched.*"
    )


def _generate_candidate_edges(sets: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Generate candidate edges, processing all runs together one level at a time.

    Bucketed rows carry an id but no sketch. Most sets land only in singleton buckets at the first
    level, so only the sketches of the remaining sets are read again.
    """
    root_seeds = F.array(
        *(F.xxhash64(F.lit(run)) for run in range(search.runs_needed()))
    )
    level = _find_shared_buckets(
        _assign_buckets(sets.withColumn("branches", root_seeds), 1, search), search
    )
    active_sets = store(filter_by_ids(sets, "id", level.select("id").distinct()))
    task_buckets, edges = [], []
    for depth in range(1, search.max_depth + 1):
        task_buckets.append(
            level.filter(~F.col("is_large")).select(
                "id", F.struct("path", F.lit(depth).alias("depth")).alias("bucket")
            )
        )
        if (large_buckets := level.filter("is_large")).isEmpty():
            break
        large_buckets = large_buckets.join(
            _estimate_density(large_buckets.join(active_sets, "id"), search), "path"
        )
        edges.append(
            large_buckets.filter(
                F.col("is_dense") | F.lit(depth == search.max_depth)
            ).select("id", "lead")
        )
        if depth < search.max_depth:
            seeds = F.flatten(
                F.collect_list(_branch_seeds(F.col("path"), search))
            ).alias("branches")
            sets_to_split = (
                large_buckets.filter(~F.col("is_dense"))
                .groupBy("id")
                .agg(seeds)
                .join(active_sets, "id")
            )
            level = _find_shared_buckets(
                _assign_buckets(sets_to_split, TOKENS_PER_LEVEL, search), search
            )

    buckets_by_id = (
        reduce(DataFrame.union, task_buckets)
        .groupBy("id")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    members = buckets_by_id.join(active_sets, "id").select(
        F.inline("buckets"), F.struct("id", "size", "sketch").alias("member")
    )
    buckets = members.groupBy("path", "depth").agg(
        F.collect_list("member").alias("members")
    )
    return reduce(
        DataFrame.union,
        edges,
        buckets.mapInArrow(partial(_search_buckets, search), "id long, peer long"),
    )


def _branch_seeds(path: Column, search: ChosenPathConfig) -> Column:
    """Return one seed per branch of a bucket, rounding the branching factor stochastically."""
    int_part, frac_part = divmod(search.branching, 1)
    n_branches = int(int_part) + (
        F.pmod(path, F.lit(2**20)) < frac_part * 2**20
    ).cast("int")
    return F.transform(
        F.sequence(F.lit(1), n_branches), lambda branch: F.xxhash64(path, branch)
    )


def _assign_buckets(
    sets: DataFrame, n_tokens: int, search: ChosenPathConfig
) -> DataFrame:
    """Assign each set to one bucket per seed in `branches` by hashing its tokens at the seed's sampled positions."""

    def hash_child_path(seed: Column) -> Column:
        positions = (
            F.pmod(F.hash(seed, F.lit(i)), F.lit(search.sketch_size))
            for i in range(n_tokens)
        )
        return F.xxhash64(seed, *(F.get("sketch", position) for position in positions))

    return sets.select(
        "id", F.explode(F.transform("branches", hash_child_path)).alias("path")
    )


def _find_shared_buckets(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return `path`, `id`, `lead` (the bucket's smallest id) and `is_large` for members of non-singleton buckets.

    Brute-force buckets with identical members are deduplicated, since every run tends to find the same ones.
    """
    buckets = members.groupBy("path").agg(
        F.count("*").alias("n"),
        F.min("id").alias("lead"),
        F.bit_xor(F.xxhash64("id")).alias("content"),
    )
    dedup_key = (
        F.when(F.col("n") <= search.bucket_limit, F.col("content"))
        .otherwise(F.col("path"))
        .alias("same")
    )
    shared_buckets = (
        buckets.filter(F.col("n") > 1)
        .groupBy("n", "lead", dedup_key)
        .agg(F.min("path").alias("path"))
    )
    return store(
        members.join(
            shared_buckets.select(
                "path", "lead", (F.col("n") > search.task_limit).alias("is_large")
            ),
            "path",
        )
    )


def _estimate_density(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Flag each `path` as `is_dense` if three randomly sampled member pairs all have similar signatures.

    The probability of this is roughly the cube of the bucket's fraction of similar pairs, which bounds
    the expected wasted work of an all-pairs comparison.
    """

    def is_sample_similar(seed: int) -> Column:
        sort_key = F.xxhash64("path", "id", F.lit(seed))
        hamming_distance = F.bit_count(
            F.min_by("signature", sort_key).bitwiseXOR(F.max_by("signature", sort_key))
        )
        return 1 - hamming_distance / 32 >= DENSE_FROM * search.threshold

    return store(
        members.groupBy("path").agg(
            (is_sample_similar(1) & is_sample_similar(2) & is_sample_similar(3)).alias(
                "is_dense"
            )
        )
    )


def _search_buckets(
    search: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Finish splitting each bucket within the task, and yield edges that connect all its candidate pairs."""
    for batch in iter_releasing_memory(batches):
        members = batch["members"].flatten()
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ids = members.field("id").to_numpy()
        sizes = members.field("size").to_numpy()
        tokens = (
            members.field("sketch")
            .flatten()
            .to_numpy()
            .reshape(len(ids), search.sketch_size)
        )
        small_buckets, labels = [], np.arange(len(ids))
        for path, depth, start, end in zip(
            batch["path"].to_pylist(), batch["depth"].to_pylist(), offsets, offsets[1:]
        ):
            rows = start + np.argsort(ids[start:end])
            for leaf in _iter_leaf_buckets(tokens, rows, path % 2**64, depth, search):
                if len(leaf) <= search.bucket_limit:
                    small_buckets.append(leaf)
                else:
                    labels = find_component_roots(
                        len(ids), labels[leaf[1:]], labels[leaf[:-1]]
                    )[labels]
        for left, right in _size_filtered_pairs(small_buckets, sizes, search):
            left, right = (
                left[labels[left] != labels[right]],
                right[labels[left] != labels[right]],
            )
            is_similar = (tokens[left] == tokens[right]).sum(
                axis=1
            ) >= search.least_agreement
            if is_similar.any():
                labels = find_component_roots(
                    len(ids), labels[left[is_similar]], labels[right[is_similar]]
                )[labels]
        is_linked = ids != ids[labels]
        yield pa.record_batch([ids[is_linked], ids[labels][is_linked]], ["id", "peer"])


def _iter_leaf_buckets(
    tokens: np.ndarray,
    rows: np.ndarray,
    path: int,
    depth: int,
    search: ChosenPathConfig,
) -> Iterator[np.ndarray]:
    """Split a bucket recursively and yield the row indices of each leaf: small, dense or at the maximum depth."""
    if len(rows) <= search.bucket_limit or depth >= search.max_depth:
        yield rows
        return
    rng = np.random.default_rng(path)
    left, right = tokens[rng.choice(rows, (2, 16))]
    if np.mean(left == right) >= DENSE_FROM * search.threshold:
        yield rows
        return
    for _ in range(int(search.branching + rng.random())):
        paths = np.full(len(rows), rng.integers(2**63), np.uint64)
        for position in rng.integers(search.sketch_size, size=TOKENS_PER_LEVEL):
            paths = splitmix64_mix(paths + tokens[rows, position].view(np.uint32))
        order = np.argsort(paths, kind="stable")
        child_paths, starts, counts = np.unique(
            paths[order], return_index=True, return_counts=True
        )
        for child_path, start, count in zip(
            *(values[counts > 1].tolist() for values in (child_paths, starts, counts))
        ):
            yield from _iter_leaf_buckets(
                tokens,
                rows[order[start : start + count]],
                child_path,
                depth + 1,
                search,
            )


def _size_filtered_pairs(
    buckets: list[np.ndarray], sizes: np.ndarray, search: ChosenPathConfig
) -> Iterator[tuple]:
    """Yield chunks of row pairs within each small bucket whose set size ratio meets the threshold."""
    rows = np.concatenate([np.arange(0), *buckets])
    lengths = [len(bucket) for bucket in buckets]
    ends = np.repeat(lengths_to_offsets(lengths)[1:], lengths)
    indices = np.arange(len(rows))
    for offset in range(1, max(lengths, default=0)):
        indices = indices[indices + offset < ends[indices]]
        for chunk in np.array_split(indices, len(indices) // 2**15 + 1):
            left, right = rows[chunk], rows[chunk + offset]
            is_similar_size = (
                np.minimum(sizes[left], sizes[right])
                / np.maximum(sizes[left], sizes[right])
                >= search.threshold
            )
            yield left[is_similar_size], right[is_similar_size]


def _verify_clusters(
    clusters: DataFrame, copies: DataFrame, texts: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Compare the members of each cluster exactly, and return the links in `summarize_links` format."""

    def pack_shingle_sets(chunk: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(chunk, search.shingle_words)
        return to_binary_array(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )

    members = _cluster_members(clusters)
    sizes = members.groupBy("cluster").agg(
        (F.count("*") > search.bucket_limit).alias("is_large")
    )
    members = store(
        members.join(store(sizes), "cluster").join(copies.select("id", "weight"), "id")
    )
    shingles_col = make_chunked_udf(texts.sparkSession, pack_shingle_sets, "binary")(
        F.col("text")
    ).alias("shingles")
    sets = store(
        filter_by_ids(texts, "id", members.select("id"))
        .select("id", shingles_col)
        .join(members, "id")
    )
    if not (large_clusters := sets.filter("is_large")).isEmpty():
        subclusters = _cluster_members(
            connected_components(store(_prefix_filter_edges(large_clusters, search)))
        )
        sets = sets.filter(~F.col("is_large")).unionByName(
            store(large_clusters.drop("cluster").join(subclusters, "id"))
        )
    return _compare_in_tiles(sets, search)


def _cluster_members(components: DataFrame) -> DataFrame:
    return components.toDF("id", "cluster").union(
        components.select("root", "root").distinct()
    )


def _make_set_udf(operation: Callable, as_array: bool = False) -> Callable[..., Column]:
    """Wrap a NumPy set operation as a UDF over two packed set columns that returns a packed set or an array."""

    def apply_operation(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            [np.frombuffer(packed.as_buffer(), np.int64) for packed in pair]
            for pair in zip(left, right)
        )
        results = [operation(*pair, assume_unique=True) for pair in pairs]
        if as_array:
            return pa.array(results, pa.list_(pa.int64()))
        return pa.array((result.tobytes() for result in results), pa.binary())

    return F.arrow_udf(apply_operation, "array<long>" if as_array else "binary")


def _compute_deltas(
    sets: DataFrame, bases: DataFrame, diff_udf: Callable[..., Column]
) -> DataFrame:
    """Return each set's `cluster`, `id`, `weight` and `size`, and its `delta` from the cluster's `base`."""
    size = (F.length("shingles") / 8).cast("long").alias("size")
    delta = diff_udf("shingles", "base").alias("delta")
    return store(
        sets.join(bases, "cluster").select("cluster", "id", "weight", size, delta)
    )


def _compute_cluster_cores(sets: DataFrame) -> DataFrame:
    """Return each `cluster` with its core as `base`: the shingles found in a majority of randomly sampled members."""

    def select_majority_shingles(samples: pa.Array) -> pa.Array:
        shingle_counts = (
            np.unique(np.frombuffer(packed.as_buffer(), np.int64), return_counts=True)
            for packed in samples
        )
        return pa.array(
            (
                shingles[2 * counts > CORE_DRAWS].tobytes()
                for shingles, counts in shingle_counts
            ),
            pa.binary(),
        )

    sampled_shingles = F.concat(
        *(
            F.min_by("shingles", F.xxhash64("id", F.lit(seed)))
            for seed in range(CORE_DRAWS)
        )
    )
    cluster_samples = sets.groupBy("cluster").agg(sampled_shingles.alias("drawn"))
    majority_udf = make_chunked_udf(
        sets.sparkSession, select_majority_shingles, "binary"
    )
    return store(
        cluster_samples.select("cluster", majority_udf(F.col("drawn")).alias("base"))
    )


def _prefix_filter_edges(sets: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Use prefix filtering to build edges that connect every pair in a cluster that could reach the threshold.

    A cluster's shingles are ordered by ascending frequency. Core shingles do not need to be counted: they
    sort last and are treated as a single token. For threshold t, the first shingle shared by a linked pair
    is preceded by at most a fraction 1 - t of either set (the probe prefix), and by at most
    (1 - t) / (1 + t) of the smaller set (the index prefix). Pages that each have a larger fraction of
    unique shingles therefore get no edge.

    If the core alone connects most of a cluster, as with near-duplicates, splitting could at best reduce
    the pair count to a quarter. Such a cluster is left intact, and its shingles are not exploded.
    """

    def in_prefix(n_before: Column, fraction: float) -> Column:
        return n_before <= (fraction + 1e-9) * F.col("size")

    in_probe_prefix = partial(in_prefix, fraction=1 - search.threshold)
    in_index_prefix = partial(
        in_prefix, fraction=(1 - search.threshold) / (1 + search.threshold)
    )
    deltas = _compute_deltas(
        sets, _compute_cluster_cores(sets), _make_set_udf(np.setdiff1d, as_array=True)
    )
    is_dense = F.bool_or(in_index_prefix(F.size("delta"))) & (
        2 * F.count_if(in_probe_prefix(F.size("delta"))) > F.count("*")
    )
    dense_clusters = store(
        deltas.groupBy("cluster")
        .agg(is_dense.alias("is_tight"))
        .filter("is_tight")
        .select("cluster")
    )
    edges = filter_by_ids(deltas, "cluster", dense_clusters).select(
        "id", F.col("cluster").alias("lead")
    )
    if (
        deltas_to_split := filter_by_ids(deltas, "cluster", dense_clusters, keep=False)
    ).isEmpty():
        return edges
    prefixes = store(
        _find_shared_shingles(deltas_to_split).filter(
            in_probe_prefix(F.col("n_before"))
        )
    )
    min_id_by_token = (
        prefixes.filter(in_index_prefix(F.col("n_before")))
        .groupBy("token")
        .agg(F.min("id").alias("lead"))
    )
    return edges.union(
        prefixes.join(store(min_id_by_token), "token").select("id", "lead")
    )


def _find_shared_shingles(deltas: DataFrame) -> DataFrame:
    """Return a `token` and its position `n_before` for each set's core and each non-core shingle shared with another set."""
    occurrences = deltas.select(
        "cluster",
        "id",
        "size",
        F.size("delta").alias("n_extra"),
        F.explode("delta").alias("shingle"),
    )
    counts = store(
        occurrences.groupBy("cluster", "shingle").count().filter(F.col("count") > 1)
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), F.desc("shingle"))
    )
    shared_tokens = occurrences.join(counts, ["cluster", "shingle"]).select(
        "id",
        "size",
        F.xxhash64("cluster", "shingle"),
        F.col("n_extra") - frequency_rank,
    )
    core_tokens = deltas.select(
        "id",
        "size",
        F.xxhash64("cluster").alias("token"),
        F.size("delta").alias("n_before"),
    )
    return core_tokens.union(shared_tokens)


def _compare_in_tiles(sets: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Compare all pairs of sets within each cluster, one pair of tiles at a time.

    Each set is shuffled as its symmetric difference from the cluster's first set. This preserves pairwise
    distances and reduces a near-duplicate to a few shingles, regardless of text length.
    """
    bases = sets.filter(F.col("id") == F.col("cluster")).select(
        "cluster", F.col("shingles").alias("base")
    )
    deltas = _compute_deltas(sets, bases, _make_set_udf(np.setxor1d))
    tiles_needed = F.greatest(
        F.count("*") / search.tile_rows,
        F.least(F.count("*") / search.bucket_limit, F.lit(SMALL_TILES)),
        F.sum(F.length("delta")) / (8 * TILE_SHINGLES),
    )
    with_tile_counts = deltas.join(
        store(deltas.groupBy("cluster").agg(F.ceil(tiles_needed).alias("n_tiles"))),
        "cluster",
    )
    replicated = with_tile_counts.withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("n_tiles"))
    ).select(
        "cluster",
        "id",
        "weight",
        "size",
        "delta",
        "tile",
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("other"),
    )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        data, offsets = flatten_bytes(rows["delta"].combine_chunks())
        delta_sizes = np.diff(offsets).astype(np.int32) // 8
        sizes = rows["size"].to_numpy().astype(np.int32)
        distance = np.add.outer(
            delta_sizes, delta_sizes
        ) - 2 * pairwise_intersection_sizes(data.view(np.uint64), offsets // 8)
        size_sums = np.add.outer(sizes, sizes)
        tiles = rows["tile"].to_numpy()
        is_link = np.triu(
            (size_sums - distance) / (size_sums + distance) >= search.threshold, 1
        )
        if key[1] != key[2]:
            is_link &= np.not_equal.outer(tiles, tiles)
        return pa.table(
            summarize_links(
                rows["id"].to_numpy(), rows["weight"].to_numpy(), *np.nonzero(is_link)
            )
        )

    tile_pairs = replicated.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    return tile_pairs.groupBy("cluster", "low", "high").applyInArrow(
        compare_tile_pair, "id long, n_links long, peer long"
    )
