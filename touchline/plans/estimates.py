"""Cheaper approximations of the exact reports, with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from touchline.functions.columns import all_not_null, total
from touchline.functions.frames import union_by_name
from touchline.operators.labels import join_distinct_verdicts
from touchline.operators.metrics import filter_valid_scores
from touchline.operators.profiling import REPORT_PERCENTS
from touchline.operators.sketches import (
    approximate_quantiles,
    approximate_roc_auc,
    estimate_distinct_count,
    distinct_sketch,
    find_frequent_values,
)
from touchline.schema import RATINGS_SCHEMA
from touchline.sources.tables import read_history, read_table
from touchline.workspace import materialize


def approx_quantile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the data report's quantiles to within 0.1% rank error, without sorting."""
    labelled = join_distinct_verdicts(*read_history(spark, data_dir))
    return approximate_quantiles(
        labelled, RATINGS_SCHEMA.names, REPORT_PERCENTS, weight="copies"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player, scout, match and report counts, per position and overall."""
    id_cols = {
        "players": "player_id",
        "scouts": "evaluator_id",
        "matches": "match_id",
        "reports": "task_response_id",
    }
    per_position = read_table(spark, data_dir, "ratings").groupBy("position_id")
    sketches = materialize(
        per_position.agg(
            count("*").alias("row_count"),
            *(distinct_sketch(column).alias(name) for name, column in id_cols.items()),
        )
    )
    estimates = [total("row_count").alias("row_count")]
    estimates += [estimate_distinct_count(name).alias(name) for name in id_cols]
    scope = col("position_id").cast("string").alias("scope")
    position_counts = (
        sketches.filter(all_not_null("position_id")).groupBy(scope).agg(*estimates)
    )
    return union_by_name(
        [position_counts, sketches.agg(lit("all").alias("scope"), *estimates)]
    )


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the players, scouts and matches with at least 1% of the ratings, in constant memory."""
    ratings = read_table(spark, data_dir, "ratings")
    frequent = find_frequent_values(
        ratings, ["player_id", "evaluator_id", "match_id"], share=0.01
    )
    return frequent.select(
        "column_name", "id", "total", col("row_count").alias("estimate")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's ROC AUC to within 0.002, shuffling only sketches."""
    scores = filter_valid_scores(read_table(spark, data_dir, "score_log"))
    return approximate_roc_auc(scores, ["model_name"])
