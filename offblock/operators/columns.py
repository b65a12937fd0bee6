"""Column selection, renaming and schema alignment. Name matching is case-insensitive, as in Spark."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import named


def normalize_name(name: str, known: Iterable[str] = ()) -> str:
    """Strip surrounding whitespace and replace inner spaces with underscores.

    If the result matches a `known` name case-insensitively, return that name instead.
    """
    name = name.strip().replace(" ", "_")
    return next(
        (canonical for canonical in known if canonical.lower() == name.lower()), name
    )


def normalize_names(df: DataFrame, known: Iterable[str] = ()) -> DataFrame:
    """Apply `normalize_name` to every column."""
    known = list(known)
    return df.toDF(*(normalize_name(name, known) for name in df.columns))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist in the DataFrame, in the given order."""
    available = {name.lower() for name in df.columns}
    return [name for name in names if name.lower() in available]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, ignoring missing ones."""
    return df.select(*map(named, existing_columns(df, names)))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring missing ones."""
    return df.drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order and ignoring missing ones."""
    return df.withColumnsRenamed(dict(new_names))


def cast_to_categorical(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast columns to string so that models treat them as categorical. Missing columns are ignored."""
    return df.withColumns(
        {name: named(name).cast("string") for name in existing_columns(df, names)}
    )


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns, cast to the given types. Missing columns are filled with null."""
    available = set(existing_columns(df, types))
    values = {name: named(name) if name in available else F.lit(None) for name in types}
    return df.select(
        *(values[name].cast(dtype).alias(name) for name, dtype in types.items())
    )


def union_by_name(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    A column missing from some inputs raises an error, or is filled with null if `allow_missing` is set.
    """
    if not dfs:
        raise ValueError("There are no tables to combine")
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def stack(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that expands each input row into one row per name-to-value mapping."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def unpivot_categories(
    df: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot the named columns into `column_name` and `category`, with `keep` as the identifier columns."""
    return cast_to_categorical(df, names).unpivot(
        list(keep), list(names), "column_name", "category"
    )
