"""Tests for feature roles and encoders, using hand-computed expected values."""

from datetime import date

import pytest
from pyspark.ml.functions import vector_to_array

from offblock.models import encoding
from offblock.models.roles import FeatureRoles
from offblock.sources.tables import create_small_table

ROLES = FeatureRoles("y", categorical=("kind",), continuous=("x", "constant"))
TYPES = {"id": "int", "kind": "string", "x": "double", "constant": "int"}


@pytest.fixture
def train(spark):
    return create_small_table(
        spark, [(0, "b", 1, 7), (1, "b", 5, 7), (2, "c", 2, 7), (3, "", 3, 7)], TYPES
    )


@pytest.fixture
def new(spark):
    return create_small_table(
        spark,
        [
            (0, "b", 9, 7),
            (1, "", 0, 8),
            (2, "c", 1, 7),
            (3, "z", 5, 7),
            (4, None, 3, 7),
        ],
        TYPES,
    )


def collect_vectors(encoded_df) -> list[list[float]]:
    return [
        row[0]
        for row in encoded_df.orderBy("id")
        .select(vector_to_array(encoded_df["features"]))
        .collect()
    ]


def test_roles_are_inferred_from_column_types(spark):
    types = {
        "id": "bigint",
        "n": "int",
        "t": "string",
        "day": "date",
        "y": "double",
        "flag": "boolean",
        "x": "double",
    }
    df = create_small_table(
        spark, [(1, 1, "a", date(2020, 1, 1), 1.0, True, 1.0)], types
    )
    assert FeatureRoles.of(df, "y", exclude=["ID"]) == FeatureRoles(
        "y", ("t",), ("n", "x"), ("day", "flag")
    )


def test_linear_features_encode_unseen_categories_as_zeros_and_do_not_clip(train, new):
    model = encoding.linear_features(ROLES).fit(train)
    assert collect_vectors(model.transform(new)) == [
        [1, 0, 0, 2.0, 0.5],
        [0, 1, 0, -0.25, 0.5],
        [0, 0, 1, 0.0, 0.5],
        [0, 0, 0, 1.0, 0.5],
        [0, 0, 0, 0.5, 0.5],
    ]
    assert encoding.get_fitted_categories(model) == [["b", "", "c"]]
    assert encoding.get_fitted_bounds(model) == [(1, 5), (7, 7)]


def test_tree_features_map_unseen_categories_to_one_index(train, new):
    encoded_df = encoding.tree_features(ROLES).fit(train).transform(new)
    assert collect_vectors(encoded_df) == [
        [0, 9, 7],
        [1, 0, 8],
        [2, 1, 7],
        [3, 5, 7],
        [3, 3, 7],
    ]
    assert [
        attr["idx"]
        for attr in encoded_df.schema["features"].metadata["ml_attr"]["attrs"][
            "nominal"
        ]
    ] == [0]
    assert encoding.max_cardinality(encoded_df) == 4


@pytest.mark.parametrize("features", [encoding.linear_features, encoding.tree_features])
def test_supports_column_names_with_dots_and_hyphens(train, features):
    renamed_df = train.toDF("id", "gate.no", "wind.kt", "gate-no")
    roles = FeatureRoles("y", ("gate.no",), ("wind.kt", "gate-no"))
    expected = collect_vectors(features(ROLES).fit(train).transform(train))
    assert (
        collect_vectors(features(roles).fit(renamed_df).transform(renamed_df))
        == expected
    )


@pytest.mark.parametrize("features", [encoding.linear_features, encoding.tree_features])
@pytest.mark.parametrize(
    "roles", [FeatureRoles("y", (), ("x",)), FeatureRoles("y", ("kind",), ())]
)
def test_supports_only_categorical_or_only_continuous_features(train, features, roles):
    assert len(collect_vectors(features(roles).fit(train).transform(train))) == 4
