"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Parsing, rules and features are column expressions and the model is MLlib's, so no row leaves the JVM.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named
from offblock.llm.rows import store, unique_column_name, with_struct_fields

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"
SUFFIX_KINDS = ("top_level", "site", "extension")

# Pseudo-count for smoothing each suffix's block rate towards the global block rate.
PRIOR_WEIGHT = 20
# Fold index of the held-out hosts. Training rows are hashed into the lower-numbered folds.
HOLDOUT_FOLD = 4
TRAINING_ROWS_PER_TASK = 25_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


class Threshold(NamedTuple):
    """The probability threshold for blocking, with its precision and recall on held-out hosts."""

    block_from: float
    precision: float
    recall: float


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier and its suffix statistics.

    `trees` is None unless the training data contains both classes, and `threshold` is None unless
    the required precision was reached. In either case the model blocks nothing.
    """

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None = None
    threshold: Threshold | None = None


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end. Empty without `://`."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to `?`, `#` or the end. Empty without `://`."""
    return _extract_url_part(url, 2)


def longest_matching_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct of `rule` (host and path) and `verdict`.

    Ties go to the first rule. The result is null if no rule matches.
    """
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    candidates = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features by name. Null is treated as an empty string."""
    url = F.coalesce(url, F.lit(""))
    host = _extract_url_part(url, 1)
    path = _extract_url_part(url, 2)
    query = _extract_url_part(url, 3)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "query_length": F.length(query),
    }


def train_url_model(
    labelled_df: DataFrame,
    url_column: str = "url",
    label_column: str = "verdict",
    max_training_rows: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
    min_precision: float = 0.9,
) -> UrlModel:
    """Train a `block`/`allow` classifier and select its decision threshold.

    Suffix statistics cover all labelled rows. Training rows use out-of-fold statistics to avoid
    target leakage on rare sites. A quarter of the hosts are held out, and the trees are fitted on
    at most `max_training_rows` of the remaining rows, sampled by URL hash. All held-out rows are
    then scored and used by `choose_threshold` to select the threshold.

    Rows with a null or any other label are ignored. Duplicate rows are not removed.
    """
    label = named(label_column)
    df = labelled_df.filter(label.isin(ALLOW, BLOCK))
    df = df.select(
        named(url_column).alias("url"), (label == BLOCK).cast("double").alias("label")
    )
    is_held_out = F.pmod(F.xxhash64(url_host(F.col("url"))), F.lit(4)) == 0
    df = store(
        df.withColumn(
            "fold",
            F.when(is_held_out, HOLDOUT_FOLD).otherwise(
                F.pmod(F.hash("url"), HOLDOUT_FOLD)
            ),
        )
    )
    fold = F.col("fold")
    counts = (
        df.groupBy((fold != HOLDOUT_FOLD).alias("trains"), "label").count().collect()
    )
    block_rate = sum(label * n for _, label, n in counts) / max(
        sum(n for *_, n in counts), 1
    )
    fold_counts = (
        F.array(
            *(
                F.count_if(condition & (fold == index))
                for index in range(HOLDOUT_FOLD + 1)
            )
        ).alias(name)
        for name, condition in (("n", F.lit(True)), ("n_blocked", F.col("label") == 1))
    )
    by_suffix = df.withColumn(
        "suffix", F.explode(F.array(*_extract_suffixes(F.col("url"))))
    ).groupBy("suffix")
    model = UrlModel(block_rate, store(by_suffix.agg(*fold_counts)))
    if len(class_counts := [n for is_training, _, n in counts if is_training]) < 2:
        return model

    train_df = df.filter(fold != HOLDOUT_FOLD)
    if sum(class_counts) > max_training_rows:
        train_df = train_df.orderBy(F.xxhash64("url"), "url", "label").limit(
            max_training_rows
        )
    n_partitions = math.ceil(
        min(sum(class_counts), max_training_rows) / TRAINING_ROWS_PER_TASK
    )
    features_df = (
        store(_with_features(train_df, model, without_fold=fold))
        .repartition(n_partitions, "url")
        .sortWithinPartitions("url", "label")
        .select("label", array_to_vector("features").alias("features"))
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        checkpointInterval=-1,
        seed=42,
    )
    model = replace(model, trees=classifier.fit(features_df))

    holdout_df = _with_block_probability(
        df.filter(fold == HOLDOUT_FOLD), model, without_fold=fold
    )
    buckets_df = holdout_df.groupBy(
        F.floor(F.col("block_probability") * 100) / 100
    ).agg(F.count("*"), F.sum("label"))
    threshold = choose_threshold(buckets_df.collect(), min_precision)
    log.info(
        "On held-out hosts the URL model reached %s",
        threshold or "no threshold that can be trusted",
    )
    return replace(model, threshold=threshold)


def choose_threshold(
    buckets: Sequence[tuple[float, int, float]], min_precision: float
) -> Threshold | None:
    """Return the lowest threshold of at least 0.5 that reaches `min_precision` with 99% confidence, or None.

    Each bucket holds a probability, its number of held-out URLs, and how many of those are labelled
    `block`. The Wilson score lower bound is used so that a small sample cannot qualify by chance.
    """
    best = None
    n_blocked = 0
    true_pos = 0
    z = NormalDist().inv_cdf(0.99)
    for probability, n, n_positive in sorted(buckets, reverse=True):
        n_blocked = n_blocked + n
        true_pos = true_pos + n_positive
        margin = z * math.sqrt(true_pos * (1 - true_pos / n_blocked) + z * z / 4)
        if (
            probability >= 0.5
            and (true_pos + z * z / 2 - margin) / (n_blocked + z * z) >= min_precision
        ):
            best = Threshold(
                probability,
                true_pos / n_blocked,
                true_pos / sum(bucket[2] for bucket in buckets),
            )
    return best


def filter_urls(
    df: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), url_column: str = "url"
) -> DataFrame:
    """Add the columns `host`, `path`, `rule`, `block_probability` and `verdict`.

    The longest matching rule determines the verdict. If none matches, the model blocks a URL only
    if its probability reaches the threshold and its top-level domain occurs in the labelled data.
    Null URLs are treated as empty, and long URLs are not truncated. All rows are kept, including
    duplicates, existing columns with these five names are overwritten, and empty input gives empty output.
    """
    url = F.col("url")
    row_column = unique_column_name(df, "_row")
    packed_df = df.select(
        F.struct(*map(named, df.columns)).alias(row_column),
        named(url_column).alias("url"),
    )
    scored_df = _with_block_probability(packed_df, model, without_fold=F.lit(-1))
    probability = F.col("block_probability")
    should_block = (
        F.col("is_familiar") & (probability >= model.threshold.block_from)
        if model.threshold
        else F.lit(False)
    )
    matched_rule = longest_matching_rule(url, rules)
    fields = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": matched_rule["rule"],
        "block_probability": probability,
        "verdict": F.coalesce(
            matched_rule["verdict"], F.when(should_block, BLOCK).otherwise(ALLOW)
        ),
    }
    result_column = unique_column_name(df, "_judgement")
    result_df = scored_df.select(
        f"{row_column}.*",
        F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            result_column
        ),
    )
    return with_struct_fields(result_df, F.col(result_column), list(fields)).drop(
        result_column
    )


def _with_block_probability(
    df: DataFrame, model: UrlModel, without_fold: Column
) -> DataFrame:
    if model.trees is None:
        return df.withColumn("block_probability", F.lit(float(model.block_rate)))
    features_df = _with_features(df, model, without_fold).withColumn(
        "features", array_to_vector("features")
    )
    return model.trees.transform(features_df).withColumn(
        "block_probability", vector_to_array("probability")[1]
    )


def _with_features(df: DataFrame, model: UrlModel, without_fold: Column) -> DataFrame:
    """Add `features` (lexical features plus each suffix's frequency and smoothed block rate) and `is_familiar`.

    The suffix statistics are joined because they grow with the number of sites. Adaptive query execution
    broadcasts them when they are small and otherwise splits partitions skewed by a frequent site.
    """

    def sum_out_of_fold(counts_column: str) -> Column:
        return sum(
            F.coalesce(
                F.when(without_fold != fold, F.col(counts_column)[fold]), F.lit(0)
            )
            for fold in range(HOLDOUT_FOLD + 1)
        )

    columns, features = df.columns, list(lexical_features(F.col("url")).values())
    for kind, suffix in zip(SUFFIX_KINDS, _extract_suffixes(F.col("url"))):
        stats_df = model.suffixes.toDF(kind, f"{kind}_n", f"{kind}_blocked")
        df = df.join(stats_df, suffix == F.col(kind), "left")
        n = sum_out_of_fold(f"{kind}_n")
        n_blocked = sum_out_of_fold(f"{kind}_blocked")
        features += [
            F.log1p(n),
            (n_blocked + PRIOR_WEIGHT * model.block_rate) / (n + PRIOR_WEIGHT),
        ]
    vector = F.array(*(feature.cast("double") for feature in features))
    return df.select(
        *columns,
        vector.alias("features"),
        (sum_out_of_fold("top_level_n") > 0).alias("is_familiar"),
    )


def _extract_suffixes(url: Column) -> list[Column]:
    """Extract the top-level domain, the last two host labels and the file extension, each prefixed with its kind."""
    host = url_host(url)
    extension = F.regexp_extract(url_path(url), r"\.([A-Za-z0-9]{1,5})$", 1)
    values = (
        F.substring_index(host, ".", -1),
        F.substring_index(host, ".", -2),
        F.lower(extension),
    )
    return [
        F.concat(F.lit(f"{kind}:"), value) for kind, value in zip(SUFFIX_KINDS, values)
    ]


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the sorted characters."""

    def entropy_of_sorted(characters: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(characters))
        run_ends = F.filter(
            positions,
            lambda pos: ~F.get(characters, pos).eqNullSafe(F.get(characters, pos - 1)),
        )
        probabilities = F.zip_with(
            run_ends,
            F.array_prepend(run_ends, 0),
            lambda end, start: (end - start) / F.size(characters),
        )
        return F.aggregate(
            F.array_compact(probabilities),
            F.lit(0.0),
            lambda acc, p: acc - p * F.log2(p),
        )

    return F.transform(F.array(F.sort_array(F.split(text, ""))), entropy_of_sorted)[0]
