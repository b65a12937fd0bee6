"""Assign columns to model roles: label, categorical feature or continuous feature."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.values import is_finite, named

CONTINUOUS_TYPES = ("int", "bigint", "double")


@dataclass(frozen=True)
class FeatureRoles:
    """The label column and the categorical and continuous feature columns, in feature vector order."""

    label: str
    categorical: tuple[str, ...]
    continuous: tuple[str, ...]
    ignored: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, label: str, exclude: Iterable[str] = ()
    ) -> "FeatureRoles":
        """Infer roles from the schema: strings are categorical; int, bigint and double are continuous.

        Columns of other types, such as dates, are listed as ignored.
        """
        excluded_names = {name.lower() for name in (label, *exclude)}
        dtypes = {
            name: dtype
            for name, dtype in df.dtypes
            if name.lower() not in excluded_names
        }
        categorical = tuple(name for name, dtype in dtypes.items() if dtype == "string")
        continuous = tuple(
            name for name, dtype in dtypes.items() if dtype in CONTINUOUS_TYPES
        )
        ignored = tuple(name for name in dtypes if name not in categorical + continuous)
        return cls(label, categorical, continuous, ignored)

    @property
    def features(self) -> tuple[str, ...]:
        """All feature columns: categorical first, then continuous."""
        return self.categorical + self.continuous

    def has_numbers(self) -> Column:
        """Return a predicate that is true when all continuous features are finite. Null features can make it null."""
        return reduce(
            and_, (is_finite(named(name)) for name in self.continuous), F.lit(True)
        )
