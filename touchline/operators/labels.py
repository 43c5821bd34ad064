"""Join ratings to verdicts and filter the rows used in the study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from touchline.functions.columns import is_finite
from touchline.operators.joins import null_safe_join
from touchline.schema import BELOW_AVERAGE, GOALKEEPER_POSITION_ID, VERDICT_KEYS


def join_verdicts(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Left join ratings to all verdicts matching on ``VERDICT_KEYS``; no match gives a null label."""
    return null_safe_join(ratings, verdicts, VERDICT_KEYS, "left")


def join_distinct_verdicts(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join ratings to deduplicated verdicts, with their count as the aggregation weight ``copies``.

    A key that is skewed on both sides then costs the sum of its row counts, not their product.
    """
    verdict_counts = verdicts.groupBy(*verdicts.columns).agg(count("*").alias("copies"))
    return join_verdicts(ratings, verdict_counts).withColumn(
        "copies", coalesce("copies", lit(1))
    )


def aggregate_labelled_ratings(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate the joined ratings and verdicts by ``VERDICT_KEYS``, position and label.

    ``row_count`` counts all joined rows; ``value_count`` and ``value_sum`` cover only finite values.
    Ratings are pre-aggregated, so the join shuffles one row per group of about thirty scores.
    """
    finite_value = when(is_finite("attribute_value"), col("attribute_value"))
    aggregates = {
        "row_count": count("*"),
        "value_count": count(finite_value),
        "value_sum": F.sum(finite_value),
    }
    totals_df = ratings.groupBy(*VERDICT_KEYS, "position_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    weighted_cols = {name: col(name) * col("copies") for name in aggregates}
    return (
        join_distinct_verdicts(totals_df, verdicts)
        .withColumns(weighted_cols)
        .drop("copies")
    )


def exclude_value(df: DataFrame, column: str, value: int | str) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Unlike ``!=``, this keeps nulls."""
    return df.filter(~col(column).eqNullSafe(value))


def exclude_goalkeepers(df: DataFrame) -> DataFrame:
    """Drop goalkeepers, keeping rows with a null position."""
    return exclude_value(df, "position_id", GOALKEEPER_POSITION_ID)


def filter_training_rows(labelled_df: DataFrame) -> DataFrame:
    """Drop goalkeepers and the below-average verdict, which is too rare to learn from."""
    return exclude_value(
        exclude_goalkeepers(labelled_df), "potential_label", BELOW_AVERAGE
    )
