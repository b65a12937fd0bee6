"""Reports on sample membership and on the balance between samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import has_usable_label, split
from offblock.functions.draws import SAMPLE_PCTS, smallest_sample_pct
from offblock.schema import FLIGHT_ID, LABEL
from offblock.sources.tables import read_table, create_small_table

# The splits that make up each dataset of a sample.
_DATASET_SPLITS = {"data": ("train", "test"), "train": ("train",), "test": ("test",)}


def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each raw flight's membership in the nested 25%, 50% and 75% samples."""
    return (
        read_table(spark, data_dir, "flights")
        .select(
            FLIGHT_ID,
            "Origin",
            "Year",
            smallest_sample_pct(F.col(FLIGHT_ID)).alias("smallest_pct"),
        )
        .withColumns(
            {
                f"in_{pct}": F.col("smallest_pct") <= pct
                for pct in SAMPLE_PCTS
                if pct < 100
            }
        )
        .drop("smallest_pct")
    )


def sample_ladder_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, airport coverage and label mean and stddev of the twelve sample, train and test sets.

    The sets overlap, but each is a union of some of eight disjoint strata (smallest sample by split).
    The flights are scanned once to pre-aggregate the strata, which are then rolled up into the sets.
    """
    strata_stats = (
        read_table(spark, data_dir, "flights")
        .filter(has_usable_label())
        .groupBy(
            smallest_sample_pct(F.col(FLIGHT_ID)).alias("smallest_pct"),
            split(),
            "Origin",
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(LABEL).alias("mean"),
            F.var_pop(LABEL).alias("variance"),
        )
    )
    membership = create_small_table(
        spark,
        (
            (pct, dataset, smallest_pct, split_name)
            for pct in SAMPLE_PCTS
            for smallest_pct in SAMPLE_PCTS
            if smallest_pct <= pct
            for dataset, split_names in _DATASET_SPLITS.items()
            for split_name in split_names
        ),
        {"pct": "int", "dataset": "string", "smallest_pct": "int", "split": "string"},
    )
    n, group_mean = F.col("n"), F.col("mean")
    mean = F.sum(n * group_mean) / F.sum(n)
    variance = (
        F.sum(n * (F.col("variance") + group_mean * group_mean)) / F.sum(n)
        - mean * mean
    )
    return (
        membership.join(strata_stats, ["smallest_pct", "split"], "left")
        .groupBy("pct", "dataset")
        .agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"),
            F.count_distinct("Origin").alias("n_origins"),
            mean.alias("mean_delay"),
            F.sqrt(F.abs(variance)).alias("stddev_delay"),
        )
    )
