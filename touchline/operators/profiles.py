"""Build the wide tables of mean ratings used for analysis, training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.columns import all_not_null
from touchline.operators.labels import (
    join_distinct_verdicts,
    join_verdicts,
    filter_training_rows,
    exclude_goalkeepers,
)
from touchline.operators.reshape import (
    collect_pivot_values,
    drop_empty_columns,
    pivot_mean,
    unpivot,
    filter_valid_values,
)
from touchline.schema import (
    CANDIDATE_KEYS,
    CLASS_LABELS,
    EXAMPLE_KEYS,
    HIGHLIGHTED,
    PROFILE_KEYS,
    VERDICT_KEYS,
)
from touchline.workspace import materialize

_LONG_FORMAT_COLUMNS = ("attribute_id", "attribute_value")


def build_profile_features(ratings_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return one row per outfield player, position and verdict, with the mean of each attribute.

    Includes the attributes present in at least one profile, in ascending ID order. Pivot values
    come from the ratings alone and empty columns are dropped later, so the join runs only once.
    """
    attribute_ids = collect_pivot_values(
        exclude_goalkeepers(ratings_df), "attribute_id"
    )
    labelled_df = filter_training_rows(join_distinct_verdicts(ratings_df, verdicts_df))
    wide_df = pivot_mean(
        labelled_df, PROFILE_KEYS, *_LONG_FORMAT_COLUMNS, attribute_ids, weight="copies"
    )
    return drop_empty_columns(materialize(wide_df), PROFILE_KEYS)


def unpivot_features(
    features_df: DataFrame, value_col: str = "mean_value"
) -> DataFrame:
    """Unpivot a feature table to long format, keeping nulls."""
    return unpivot(features_df, PROFILE_KEYS, "attribute_id", value_col)


def compute_profile_means(
    labelled_df: DataFrame, num_partitions: int, value_col: str = "mean_value"
) -> DataFrame:
    """Compute the non-null feature means in long format from ``join_distinct_verdicts`` output.

    Most groups have one or two ratings, so map-side aggregation would hold nearly all rows in
    memory for little gain. Rows are repartitioned by profile and attribute first, which spreads a
    player with many ratings across several partitions.
    """
    group_cols = [*PROFILE_KEYS, "attribute_id"]
    valid_df = filter_valid_values(
        filter_training_rows(labelled_df), PROFILE_KEYS, *_LONG_FORMAT_COLUMNS
    )
    weighted_mean = F.sum(col("attribute_value") * col("copies")) / F.sum("copies")
    return (
        valid_df.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .agg(weighted_mean.alias(value_col))
    )


def get_profile_keys(ratings_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the feature table's row keys without averaging or shuffling any rating values."""
    valid_df = filter_valid_values(ratings_df, CANDIDATE_KEYS, *_LONG_FORMAT_COLUMNS)
    rating_keys_df = valid_df.select(*VERDICT_KEYS, "position_id").distinct()
    labelled_df = filter_training_rows(
        join_verdicts(rating_keys_df, verdicts_df.distinct())
    )
    return (
        labelled_df.filter(all_not_null("potential_label"))
        .select(*PROFILE_KEYS)
        .distinct()
    )


def encode_binary_labels(df: DataFrame) -> DataFrame:
    """Keep the average and highlighted rows, replacing the verdict with ``label`` 0 or 1."""
    label = col("potential_label")
    encoded_df = df.withColumn("label", (label == HIGHLIGHTED).cast("int"))
    return encoded_df.filter(label.isin(*CLASS_LABELS)).drop("potential_label")


def get_example_keys(ratings_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the row keys of the table produced by ``build_example_table``."""
    return encode_binary_labels(get_profile_keys(ratings_df, verdicts_df))


def build_example_table(ratings_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Build the training examples: the feature table with ``encode_binary_labels`` applied.

    An attribute that appears only in unused ratings becomes an all-null column.
    """
    outfield_df = exclude_goalkeepers(ratings_df)
    labelled_df = join_distinct_verdicts(outfield_df, encode_binary_labels(verdicts_df))
    attribute_ids = collect_pivot_values(outfield_df, "attribute_id")
    return pivot_mean(
        labelled_df, EXAMPLE_KEYS, *_LONG_FORMAT_COLUMNS, attribute_ids, weight="copies"
    )


def build_candidate_table(
    ratings_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return one row per outfield player and position, with only the model's features.

    ``value_count`` counts all the player's valid ratings. The input may be a streaming DataFrame.
    """
    outfield_df = exclude_goalkeepers(ratings_df)
    attribute_ids = get_attribute_features(feature_cols)
    return pivot_mean(
        outfield_df,
        CANDIDATE_KEYS,
        *_LONG_FORMAT_COLUMNS,
        attribute_ids,
        count="value_count"
    )


def get_attribute_features(feature_cols: Sequence[str]) -> list[str]:
    """Return a model's attribute features, excluding key columns such as the position."""
    return [name for name in feature_cols if name not in CANDIDATE_KEYS]
