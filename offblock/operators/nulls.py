"""Measuring missing values, and dropping the columns and rows that have too many."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from offblock.functions.values import is_missing, named, quote_identifier

SPARSE_THRESHOLD = 0.8


@dataclass(frozen=True)
class NullProfile:
    """A table's row count and the nulls in each column. NaN and empty text are not null."""

    n_rows: int
    nulls: dict[str, int]

    @staticmethod
    def aggregates(names: Sequence[str]) -> list[Column]:
        """The aggregates behind a profile, for `agg` or `observe`."""
        values = ", ".join(f"count({quote_identifier(name)})" for name in names)
        return [
            F.count("*").alias("n_rows"),
            F.expr(f"array({values})").alias("n_values"),
        ]

    @classmethod
    def from_aggregates(cls, names: Sequence[str], totals: Row | dict) -> "NullProfile":
        """The profile that the result of `aggregates` describes."""
        n_rows = totals["n_rows"]
        return cls(
            n_rows, {name: n_rows - n for name, n in zip(names, totals["n_values"])}
        )

    @classmethod
    def of(cls, df: DataFrame) -> "NullProfile":
        """Measure all columns in one pass."""
        return cls.from_aggregates(
            df.columns, df.agg(*cls.aggregates(df.columns)).first()
        )

    def replacing(self, old: "NullProfile", new: "NullProfile") -> "NullProfile":
        """The profile that the table has once some of its rows, `old`, are replaced by others."""
        nulls = {
            name: n - old.nulls[name] + new.nulls[name]
            for name, n in self.nulls.items()
        }
        return NullProfile(self.n_rows - old.n_rows + new.n_rows, nulls)

    def sparse_columns(self, threshold: float = SPARSE_THRESHOLD) -> list[str]:
        """The columns whose share of nulls is strictly above the threshold."""
        return [
            name for name, n in self.nulls.items() if n and n / self.n_rows > threshold
        ]

    def percentages(self, names: Sequence[str]) -> dict[str, float]:
        """The null percentage of those named columns that have any nulls."""
        return {
            name: 100 * self.nulls[name] / self.n_rows
            for name in names
            if self.nulls[name]
        }


def table_shape(df: DataFrame) -> DataFrame:
    """One row with `n_rows` and `n_columns`."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`n_rows` and `null_count` per `column_name`, for the table or for each group of `by`.

    The rows are aggregated first and only the totals are turned into one row per column.
    """
    names = [name for name in df.columns if name not in by]
    totals = df.groupBy(*by).agg(*NullProfile.aggregates(names))
    per_column = F.explode(F.map_from_arrays(F.lit(names), "n_values"))
    return totals.select(*by, "n_rows", per_column.alias("column_name", "n")).select(
        *by, "column_name", "n_rows", (F.col("n_rows") - F.col("n")).alias("null_count")
    )


def null_share() -> Column:
    """The share of nulls in a row of `null_counts`; null for a table without rows."""
    return F.try_divide("null_count", "n_rows")


def is_sparse(threshold: float = SPARSE_THRESHOLD) -> Column:
    """Whether a row of `null_counts` has a share of nulls strictly above the threshold."""
    return F.coalesce(null_share() > threshold, F.lit(False))


def null_report(df: DataFrame) -> DataFrame:
    """The rows of `null_counts` that have any nulls, with their `null_pct` from 0 to 100."""
    percentage = F.try_divide(100 * F.col("null_count"), "n_rows")
    return (
        null_counts(df)
        .filter(F.col("null_count") > 0)
        .withColumn("null_pct", percentage)
    )


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Drop the columns that are null in strictly more than `threshold` of the rows.

    The schema depends on the data, so this runs a job.
    """
    return df.drop(*NullProfile.of(df).sparse_columns(threshold))


def drop_incomplete_rows(
    df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Drop the rows that have a null or NaN in any column, or in any of the named ones."""
    return df.dropna(subset=[quote_identifier(name) for name in names or df.columns])


def drop_incomplete_rows_by_source(df: DataFrame, absent: str) -> DataFrame:
    """`drop_incomplete_rows` for rows from sources with different columns.

    The column `absent`, which is consumed, lists in lower case the columns that the row's own source
    lacks. A null there is no gap, while in a row from a source that has the column it is one.
    """
    whole = (
        ~is_missing(named(name), kind) | F.array_contains(named(absent), name.lower())
        for name, kind in df.drop(absent).dtypes
    )
    return df.filter(reduce(and_, whole, F.lit(True))).drop(absent)


def filter_outliers(df: DataFrame, name: str, upper: float) -> DataFrame:
    """Keep the rows whose value is at most `upper`. Null and NaN go; there is no lower bound."""
    return df.filter(named(name) <= upper)
