"""Classifier evaluation based on logged held-out scores.

Only rows with a valid label and a finite score are used. Duplicate rows are counted separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from touchline.operators.metrics import (
    find_best_threshold,
    compute_classification_metrics,
    f1_score,
    compute_fold_errors,
    aggregate_fold_metrics,
    compute_delong_test,
    prediction,
    ranking_metrics,
    compute_roc_curve,
    filter_valid_scores,
)
from touchline.operators.votes import majority_vote, aggregate_votes
from touchline.schema import EXAMPLE_KEYS
from touchline.sources.tables import read_table
from touchline.workspace import materialize

# Critical z-value for a two-sided test at the 5% significance level.
SIGNIFICANT_ERRORS = 1.96


def fold_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC (highlighted vs. average) for each model and fold."""
    group_cols = ["model_name", "fold"]
    metrics = ranking_metrics(_read_valid_scores(spark, data_dir), group_cols)
    return metrics.select(*group_cols, "positives", "negatives", "roc_auc")


def model_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC of each pair of models on their shared examples using DeLong's test.

    Scores are deduplicated to the maximum across folds for each model and example.
    """
    grouped = _read_valid_scores(spark, data_dir).groupBy(*EXAMPLE_KEYS, "model_name")
    scores = materialize(grouped.agg(F.max("score")))
    scores_a, scores_b = (
        scores.toDF(*EXAMPLE_KEYS, f"model_{s}", f"score_{s}") for s in "ab"
    )
    paired_scores = scores_a.join(scores_b, list(EXAMPLE_KEYS)).filter(
        "model_a < model_b"
    )
    test_results = compute_delong_test(paired_scores, ["model_a", "model_b"])
    auc_diff = F.abs(F.col("roc_auc_a") - F.col("roc_auc_b"))
    return test_results.withColumn(
        "differs", auc_diff > SIGNIFICANT_ERRORS * F.col("std_error")
    )


def fold_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and accuracy for each model and fold.

    A score above 0.5 predicts highlighted. Precision, recall and F1 refer to that class only.
    """
    return compute_classification_metrics(
        _read_valid_scores(spark, data_dir), ["model_name", "fold"]
    )


def cross_validation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on five metrics, each averaged across folds.

    ``folds`` is the number of folds in which the metric is defined; ROC AUC requires both classes.
    """
    return aggregate_fold_metrics(_read_valid_scores(spark, data_dir), ["model_name"])


def cross_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE on hard predictions, averaged across folds."""
    per_fold = compute_fold_errors(_read_valid_scores(spark, data_dir), ["model_name"])
    return per_fold.groupBy("model_name").agg(
        count("*").cast("int").alias("folds"),
        F.sum("row_count").alias("row_count"),
        F.sum("errors").alias("errors"),
        avg("rmse").alias("mean_rmse"),
    )


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' scores for each example into a hard and a soft vote.

    Examples are keyed by player, position and label. The hard vote is positive if more than half of
    the models that scored the example predict positive; the soft vote is positive if the mean score
    exceeds 0.5.
    """
    return aggregate_votes(_read_member_scores(spark, data_dir), EXAMPLE_KEYS)


def ensemble_versus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the majority vote with each individual model on the examples that model scored.

    ``vote_fixes`` counts the examples that the model misclassifies and the vote classifies
    correctly; ``vote_breaks`` counts the reverse.
    """
    # Scores are deduplicated to one row per example and model, so the window partitions stay small.
    window = Window.partitionBy(*EXAMPLE_KEYS)
    vote = majority_vote(F.sum(prediction()).over(window), count("*").over(window))
    predictions = _read_member_scores(spark, data_dir).withColumns(
        {"model": prediction(), "vote": vote}
    )

    def is_correct(prediction_col: str) -> Column:
        return F.col(prediction_col) == F.col("label")

    def compute_f1(prediction_col: str) -> Column:
        pred = F.col(prediction_col)
        label = F.col("label")
        return f1_score(
            F.sum(pred * label), count_if(pred > label), count_if(pred < label)
        )

    prediction_cols = ("model", "vote")
    return predictions.groupBy("model_name").agg(
        count("*").alias("cases"),
        count_if(is_correct("vote") & ~is_correct("model")).alias("vote_fixes"),
        count_if(is_correct("model") & ~is_correct("vote")).alias("vote_breaks"),
        *(
            avg(is_correct(col).cast("int")).alias(f"{col}_accuracy")
            for col in prediction_cols
        ),
        *(compute_f1(col).alias(f"{col}_f1") for col in prediction_cols),
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, including the precision at every threshold."""
    return compute_roc_curve(_read_valid_scores(spark, data_dir), ["model_name"]).drop(
        "fn"
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's F1-optimal threshold, since 0.5 misses many highlighted players.

    Scores at or above ``threshold`` predict highlighted. ``default_f1`` is the F1 at the default
    threshold, for comparison.
    """
    return find_best_threshold(_read_valid_scores(spark, data_dir), ["model_name"])


def metrics_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and ROC AUC by position to show where each model underperforms.

    ``recall_gap`` and ``roc_auc_gap`` are the position's value minus the model's overall value.
    """
    # Emit each row twice: once for its position and once with a null scope for the overall metrics.
    scope = explode(array(struct("position_id"), lit(None)))
    scoped_scores = _read_valid_scores(spark, data_dir).withColumn("scope", scope)

    def compute_gap(metric: str) -> Column:
        overall = F.max(when(F.col("scope").isNull(), F.col(metric)))
        return F.col(metric) - overall.over(Window.partitionBy("model_name"))

    gaps = {f"{metric}_gap": compute_gap(metric) for metric in ("recall", "roc_auc")}
    row_count = (F.col("positives") + F.col("negatives")).alias("row_count")
    return (
        ranking_metrics(scoped_scores, ["model_name", "scope"])
        .withColumns(gaps)
        .filter(F.col("scope").isNotNull())
        .select(
            "model_name", "scope.*", row_count, "positives", "recall", "roc_auc", *gaps
        )
    )


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compute each model's calibration curve using equal-width score bins."""
    band = floor(least(greatest(F.col("score") * bands, lit(0)), lit(bands - 1)))
    per_band = _read_valid_scores(spark, data_dir).groupBy(
        "model_name", band.cast("int").alias("band")
    )
    return per_band.agg(
        count("*").alias("row_count"),
        avg("score").alias("mean_score"),
        avg("label").alias("highlighted_share"),
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "score_log"))


def _read_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the maximum score per model and example, so duplicate log rows have no effect."""
    grouped = _read_valid_scores(spark, data_dir).groupBy(*EXAMPLE_KEYS, "model_name")
    return grouped.agg(F.max("score").alias("score"))
