"""Exact binary classification metrics for any number of models and folds in one pass.

Every operator takes rows with a ``label`` (1 is the positive class) and a ``score``, plus the
grouping columns. By contrast, MLlib's evaluators handle one group at a time and bin the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    ln,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from touchline.functions.columns import as_column, is_finite, ratio_or_zero, total
from touchline.operators.ordering import with_running_totals
from touchline.workspace import materialize

# Metrics used to compare models.
METRICS = ("roc_auc", "f1", "precision", "recall", "accuracy")

# Class 1 is predicted for scores strictly above this.
THRESHOLD = 0.5

# Log loss clips probabilities to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-15


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score."""
    return scores.filter(col("label").isin(0, 1) & is_finite("score"))


def prediction(score: Column | str = "score") -> Column:
    """Return the predicted class for a score."""
    return (as_column(score) > THRESHOLD).cast("int")


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score of class 1, or 0 if there are no actual or predicted positives."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def log_loss() -> Column:
    """Return the negative natural log of the predicted probability of each row's true class."""
    probability = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    return -ln(
        least(
            greatest(probability, lit(_PROBABILITY_EPSILON)),
            lit(1 - _PROBABILITY_EPSILON),
        )
    )


def compute_classification_metrics(
    scores: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, F1 and accuracy per group."""
    counts_df = (
        _with_class_indicators(scores).groupBy(*groups).agg(*_confusion_counts())
    )
    return counts_df.withColumns(_classification_metric_columns())


def count_labels_by_score(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    by_score = _with_class_indicators(scores).groupBy(*groups, "score")
    return by_score.agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )


def ranking_metrics(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute classification metrics, class counts and ``roc_auc`` (null with only one class)."""
    cumulative_df = with_running_totals(
        count_labels_by_score(scores, groups), groups, ["score"], ["negatives"]
    )
    metrics_df = cumulative_df.groupBy(*groups).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        area_under_roc().alias("roc_auc"),
        *_confusion_counts(),
    )
    return metrics_df.withColumns(_classification_metric_columns())


def area_under_roc() -> Column:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half.

    Aggregates ``count_labels_by_score`` output that has the running total ``negatives_through``.
    """
    negatives_below = col("negatives_through") - col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_below), num_pairs)


def compute_delong_test(paired_scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compare the ROC AUC of ``score_a`` and ``score_b`` per group using DeLong's test.

    A row's placement value is the fraction of the other class it is correctly ranked against,
    counting ties as half. ``std_error`` is derived from the within-class variance of the difference
    between each row's two placement values. The input is scanned twice.
    """
    unpivoted_df = paired_scores.unpivot(
        [*groups, "label"], ["score_a", "score_b"], "side", "score"
    )
    counts_df = count_labels_by_score(unpivoted_df, [*groups, "side"])
    cumulative_df = with_running_totals(
        counts_df, [*groups, "side"], ["score"], ["positives", "negatives"]
    )

    def fraction_below(name: str) -> Column:
        return try_divide(col(f"{name}_through") - col(name) / 2, f"{name}_total")

    placement_by_label = array(
        1 - fraction_below("positives"), fraction_below("negatives")
    )
    placements_df = materialize(
        cumulative_df.select(
            *groups, "side", "score", placement_by_label.alias("by_label")
        )
    )
    for side in "ab":
        side_df = placements_df.filter(col("side") == f"score_{side}").drop("side")
        paired_scores = paired_scores.join(
            side_df.toDF(*groups, f"score_{side}", side), [*groups, f"score_{side}"]
        )

    placement_a = col("a")[col("label")]
    placement_b = col("b")[col("label")]
    is_positive = col("label") == 1
    variances = (
        try_divide(
            var_samp(when(in_class, placement_a - placement_b)), count_if(in_class)
        )
        for in_class in (is_positive, ~is_positive)
    )
    return paired_scores.groupBy(*groups).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        avg(when(is_positive, placement_a)).alias("roc_auc_a"),
        avg(when(is_positive, placement_b)).alias("roc_auc_b"),
        sqrt(sum(variances)).alias("std_error"),
    )


def aggregate_fold_metrics(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the mean, minimum and maximum across folds per group and ``metric``, ignoring nulls.

    Folds are weighted equally, regardless of size.
    """
    fold_metrics_df = ranking_metrics(scores, [*groups, "fold"])
    unpivoted_df = fold_metrics_df.unpivot(
        list(groups), list(METRICS), "metric", "value"
    )
    return unpivoted_df.groupBy(*groups, "metric").agg(
        count("value").cast("int").alias("folds"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_fold_errors(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``errors`` (misclassified rows) and ``rmse`` per group and fold."""
    error_count = count_if(prediction() != col("label"))
    return scores.groupBy(*groups, "fold").agg(
        count("*").alias("row_count"),
        error_count.alias("errors"),
        sqrt(error_count / count("*")).alias("rmse"),
    )


def compute_roc_curve(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ROC counts and rates, using each distinct score as an inclusive ``threshold``."""
    counts_df = count_labels_by_score(scores, groups)
    cumulative_df = with_running_totals(
        counts_df, groups, [desc("score")], ["positives", "negatives"]
    )
    tp = col("positives_through")
    fp = col("negatives_through")
    return cumulative_df.select(
        *groups,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (col("positives_total") - tp).alias("fn"),
        try_divide(tp, "positives_total").alias("true_positive_rate"),
        try_divide(fp, "negatives_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def find_best_threshold(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Find the highest threshold that maximizes F1 for each group.

    ``default_f1`` is the F1 score at the default ``THRESHOLD``.
    """
    roc_df = compute_roc_curve(scores, groups).withColumns(
        {
            "recall": coalesce("true_positive_rate", lit(0.0)),
            "f1": f1_score(col("tp"), col("fp"), col("fn")),
        }
    )
    default_f1 = min_by("f1", when(col("threshold") > THRESHOLD, col("threshold")))
    best_df = roc_df.groupBy(*groups).agg(
        F.max(struct("f1", "threshold", "precision", "recall")).alias("best"),
        coalesce(default_f1, lit(0.0)).alias("default_f1"),
    )
    best_cols = (f"best.{name}" for name in ("threshold", "precision", "recall", "f1"))
    return best_df.select(*groups, *best_cols, "default_f1")


def _with_class_indicators(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {"positives": col("label"), "negatives": 1 - col("label")}
    )


def _confusion_counts() -> list[Column]:
    def count_predictions(actual_col: str, predicted_class: int) -> Column:
        return total(when(prediction() == predicted_class, col(actual_col)))

    return [
        count_predictions("positives", 1).alias("tp"),
        count_predictions("negatives", 1).alias("fp"),
        count_predictions("negatives", 0).alias("tn"),
        count_predictions("positives", 0).alias("fn"),
    ]


def _classification_metric_columns() -> dict[str, Column]:
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
        "accuracy": (tp + tn) / (tp + fp + tn + fn),
    }
