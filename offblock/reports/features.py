"""Reports on the encoded model features. Encoders are fitted on the training split only."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.flights import (
    SCHEDULE_ROLES,
    select_training_examples,
    has_usable_label,
    deduplicate_schedule,
    split,
    trains,
    with_schedule_features,
)
from offblock.functions.vectors import nonzero_entries
from offblock.models import encoding
from offblock.models.encoding import FEATURES_COLUMN
from offblock.models.roles import FeatureRoles
from offblock.operators.columns import stack, unpivot_categories
from offblock.plans.preparation import derive_features
from offblock.schema import CALENDAR_COLUMNS, FLIGHT_ID, LABEL
from offblock.sources.tables import read_table, create_small_table

_SCALED_COLUMNS = (
    "elapsed_scaled",
    "distance_scaled",
    "dep_time_scaled",
    "arr_time_scaled",
)


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw column's role, inferred from its type, and each feature's `slot` in the tree feature vector."""
    flights = read_table(spark, data_dir, "flights")
    roles = FeatureRoles.of(flights, LABEL, exclude=[FLIGHT_ID])
    role_by_column = {
        LABEL: "label",
        **dict.fromkeys(roles.categorical, "categorical"),
        **dict.fromkeys(roles.continuous, "continuous"),
        **dict.fromkeys(roles.ignored, "ignored"),
    }
    feature_indices = {name: index for index, name in enumerate(roles.features)}
    rows = (
        (
            name,
            position,
            role_by_column.get(name, "excluded"),
            feature_indices.get(name),
        )
        for position, name in enumerate(flights.columns, start=1)
    )
    return create_small_table(
        spark,
        rows,
        {"column_name": "string", "position": "int", "role": "string", "slot": "int"},
    )


def derive_schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived columns of the preparation stage for every scheduled flight."""
    city_columns = ("OriginCityName", "DestCityName")
    measure_columns = ("CRSElapsedTime", "Distance")
    input_columns = (
        *CALENDAR_COLUMNS,
        "Origin",
        "Dest",
        *city_columns,
        "CRSDepTime",
        "CRSArrTime",
        *measure_columns,
    )
    return derive_features(
        deduplicate_schedule(
            read_table(spark, data_dir, "flight_schedule"), input_columns
        )
    ).select(
        "schedule_id",
        *CALENDAR_COLUMNS,
        "OriginAirport",
        "DestAirport",
        *city_columns,
        "CRSDepTimeMinutes",
        "CRSArrTimeMinutes",
        *measure_columns,
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's index and its flight counts in the training and test splits.

    Each column's last index has a null category and covers nulls and unseen values.
    """
    categorical_columns = SCHEDULE_ROLES.categorical
    flights = with_schedule_features(read_table(spark, data_dir, "flights")).withColumn(
        "trains", trains()
    )
    indexer = encoding.index_categories(categorical_columns).fit(
        flights.filter("trains")
    )
    stacked_indices = stack(
        {
            "column_name": F.lit(name),
            "idx": F.col(encoding.index_column(name)).cast("int"),
        }
        for name in categorical_columns
    )
    counts = (
        indexer.transform(flights)
        .select("trains", stacked_indices)
        .groupBy("column_name", "idx")
        .agg(
            F.count_if("trains").alias("n_train"),
            F.count_if(~F.col("trains")).alias("n_test"),
        )
    )
    mapping = create_small_table(
        spark,
        (
            (name, index, category)
            for name, categories in zip(categorical_columns, indexer.labelsArray)
            for index, category in enumerate([*categories, None])
        ),
        {"column_name": "string", "idx": "int", "category": "string"},
    )
    return mapping.join(counts, ["column_name", "idx"], "left").fillna(0)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flight's categorical features, returning the vector width and non-zero indices.

    Each non-zero index is the category index plus its column's offset, so no vectors need to be built.
    """
    categorical_columns = SCHEDULE_ROLES.categorical
    flights = with_schedule_features(read_table(spark, data_dir, "flights"))
    indexer = encoding.index_categories(categorical_columns).fit(
        flights.filter(trains())
    )
    nonzero_indices, width = [], 0
    for name, categories in zip(categorical_columns, indexer.labelsArray):
        index = F.col(encoding.index_column(name)).cast("int")
        nonzero_indices.append(F.when(index < len(categories), index + width))
        width += len(categories)
    return indexer.transform(flights).select(
        FLIGHT_ID,
        split(),
        F.lit(width).alias("width"),
        F.array_compact(F.array(*nonzero_indices)).alias("ones"),
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the four continuous features using the training range, skipping flights missing any."""
    flights = with_schedule_features(read_table(spark, data_dir, "flights")).filter(
        SCHEDULE_ROLES.has_numbers()
    )
    if flights.isEmpty():
        return create_small_table(
            spark,
            [],
            {
                FLIGHT_ID: "bigint",
                "split": "string",
                **dict.fromkeys(_SCALED_COLUMNS, "double"),
            },
        )
    scaler = encoding.scale_to_range(SCHEDULE_ROLES.continuous).fit(
        flights.filter(trains())
    )
    return (
        scaler.transform(flights)
        .select(
            FLIGHT_ID,
            split(),
            vector_to_array(F.col(encoding.SCALED_COLUMN)).alias("values"),
        )
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(_SCALED_COLUMNS)}
        )
        .drop("values")
    )


def linear_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's linear model feature vector, as one row per non-zero entry."""
    examples = select_training_examples(read_table(spark, data_dir, "flights"))
    if examples.isEmpty():
        return create_small_table(
            spark,
            [],
            {FLIGHT_ID: "bigint", "position": "int", "entry": "double", "width": "int"},
        )
    encoded = (
        encoding.linear_features(SCHEDULE_ROLES)
        .fit(examples.filter(trains()))
        .transform(examples)
    )
    width = F.lit(encoding.vector_width(encoded)).alias("width")
    return encoded.select(
        FLIGHT_ID, F.inline(nonzero_entries(F.col(FEATURES_COLUMN))), width
    )


def tree_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's tree model feature vector: category indices, then unscaled continuous features."""
    examples = select_training_examples(read_table(spark, data_dir, "flights"))
    encoded = (
        encoding.tree_features(SCHEDULE_ROLES)
        .fit(examples.filter(trains()))
        .transform(examples)
    )
    feature_array = vector_to_array(F.col(FEATURES_COLUMN)).alias(
        FEATURES_COLUMN, metadata=encoded.schema[FEATURES_COLUMN].metadata
    )
    return encoded.select(FLIGHT_ID, split(), LABEL, feature_array)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values in the upcoming schedule that occur in no historical flight with a usable label."""
    categorical_columns = SCHEDULE_ROLES.categorical
    join_keys = ["column_name", "category"]
    historical_flights = read_table(spark, data_dir, "flights").filter(
        has_usable_label()
    )
    scheduled_flights = deduplicate_schedule(
        read_table(spark, data_dir, "flight_schedule"),
        [*categorical_columns, "FlightDate"],
    )
    return (
        unpivot_categories(scheduled_flights, categorical_columns, keep=["FlightDate"])
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_planned"), F.min("FlightDate").alias("first_date"))
        .join(
            unpivot_categories(
                historical_flights, categorical_columns, keep=[]
            ).distinct(),
            join_keys,
            "left_anti",
        )
        .withColumn(
            "share", F.col("n_planned") / scheduled_flights.agg(F.count("*")).scalar()
        )
        .select(*join_keys, "n_planned", "share", "first_date")
    )
