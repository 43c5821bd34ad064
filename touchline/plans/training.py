"""Cross-validation and comparison of classifiers that predict which players scouts highlight.

An example is a player-position pair with an average or highlighted verdict. Its features are the
position and the unscaled mean ratings. Missing values are imputed from the training folds only.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, pmod, xxhash64

from touchline.functions.frames import create_local_dataframe, union_by_name
from touchline.models.base import Classifier
from touchline.models.examples import (
    Examples,
    build_single_fold_examples,
    stratify_examples,
    build_folded_examples,
    build_player_examples,
)
from touchline.models.knn import NearestNeighbours
from touchline.models.logistic import Logistic
from touchline.models.mllib import MllibClassifier
from touchline.models.presets import CLASSIFIERS, COMPARISON_FOLDS, VOTING_CLASSIFIERS
from touchline.models.rules import learn_rules
from touchline.models.selection import cross_validate, held_out_by_model
from touchline.operators.metrics import prediction
from touchline.operators.neighbours import APPROXIMATE
from touchline.operators.profiles import get_attribute_features, build_example_table
from touchline.operators.reshape import get_value_columns
from touchline.operators.votes import aggregate_votes
from touchline.schema import CANDIDATE_KEYS, EXAMPLE_KEYS
from touchline.sources.tables import read_history
from touchline.workspace import materialize, run_concurrently


def read_examples(spark: SparkSession, data_dir: str, folds: int) -> Examples:
    """Build examples from the stored ratings and verdicts, split into stratified folds."""
    return build_folded_examples(
        stratify_examples(*read_history(spark, data_dir)), folds
    )


def compute_cv_scores(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    folds: int = COMPARISON_FOLDS,
) -> DataFrame:
    """Return the out-of-fold ``score`` and ``prediction`` for each example."""
    scores = classifier.held_out_scores(read_examples(spark, data_dir, folds))
    return scores.withColumn("prediction", prediction())


def logistic_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from regularized logistic regression."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["logistic"])


def knn_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from k-nearest neighbours (k=5)."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["knn"])


def approx_knn_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores from approximate k-NN (k=5), probing only the likeliest cells."""
    return compute_cv_scores(spark, data_dir, NearestNeighbours(APPROXIMATE))


def decision_tree_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from a fully grown decision tree."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["decision_tree"])


def random_forest_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from a random forest of 100 unpruned trees."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["random_forest"])


def gradient_boosting_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from 100 shallow boosted trees."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["gradient_boosting"])


def deep_boosting_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from 100 deep boosted trees with a high learning rate."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["deep_boosting"])


def leaf_boosting_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from leaf-limited boosted trees, the selected model."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["leaf_boosting"])


def slow_boosting_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities from 1,000 boosted trees with a low learning rate."""
    return compute_cv_scores(spark, data_dir, CLASSIFIERS["slow_boosting"])


def classifier_leaderboard(
    spark: SparkSession,
    data_dir: str,
    folds: int = COMPARISON_FOLDS,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Compare the classifiers on five metrics using the same cross-validation folds."""
    return build_leaderboard(read_examples(spark, data_dir, folds), classifiers)


def build_leaderboard(
    examples: Examples, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Cross-validate the classifiers on ``examples`` and round mean metrics to four decimals."""
    return cross_validate(examples, classifiers).withColumn(
        "mean_value", F.round("mean_value", 4)
    )


def scaled_versus_raw(
    spark: SparkSession, data_dir: str, folds: int = COMPARISON_FOLDS
) -> DataFrame:
    """Compare raw and standardized attributes for the two scale-sensitive classifiers."""
    raw = read_examples(spark, data_dir, folds)
    variants = {
        "raw": raw,
        "standardized": raw.standardized(get_attribute_features(raw.features)),
    }
    return _compare_variants("scaling", variants, ("logistic", "knn"))


def voting_cv_scores(
    spark: SparkSession,
    data_dir: str,
    members: Mapping[str, Classifier] = VOTING_CLASSIFIERS,
) -> DataFrame:
    """Return out-of-fold hard and soft votes for the ensemble that is saved for inference."""
    examples = read_examples(spark, data_dir, COMPARISON_FOLDS)
    return aggregate_votes(held_out_by_model(examples, members), examples.identity)


def mllib_leaderboard(
    spark: SparkSession, data_dir: str, folds: int = COMPARISON_FOLDS
) -> DataFrame:
    """Evaluate baseline MLlib classifiers on the same folds as the other models."""
    classifiers = {
        "naive_bayes": MllibClassifier(NaiveBayes, {"modelType": "gaussian"}),
        "shallow_tree": MllibClassifier(
            DecisionTreeClassifier, {"maxDepth": 5, "seed": 47}
        ),
    }
    return classifier_leaderboard(spark, data_dir, folds, classifiers)


def player_grouped_cv(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("logistic", "leaf_boosting"),
    folds: int = COMPARISON_FOLDS,
) -> DataFrame:
    """Compare metrics from stratified and player-grouped cross-validation.

    Stratified folds can leak a player across a train/test split, which never happens for new players.
    """
    stratified = read_examples(spark, data_dir, folds)
    player_fold = pmod(xxhash64("player_id"), folds).cast("int")
    grouped = build_player_examples(stratified.rows.withColumn("fold", player_fold))
    return _compare_variants(
        "folding", {"stratified": stratified, "by_player": grouped}, models
    )


def highlight_rules(
    spark: SparkSession, data_dir: str, conditions: int = 3, min_examples: int = 20
) -> DataFrame:
    """Learn simple decision rules from the ratings and report their support and highlight rate."""
    examples = build_single_fold_examples(*read_history(spark, data_dir))
    rule = learn_rules(examples, conditions, min_examples)
    return examples.rows.groupBy(rule.alias("rule")).agg(
        count("*").alias("examples"),
        F.sum("label").alias("positives"),
        avg("label").alias("highlighted_share"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on all examples and return its coefficients and odds ratios.

    The intercept is reported as the log odds of being highlighted with every feature at its mean.
    """
    examples = build_single_fold_examples(*read_history(spark, data_dir))
    logistic = Logistic()
    terms = []
    if logistic.can_learn(examples.whole()):
        model = logistic.fit_split(examples, examples.whole())
        terms = [("intercept", model.log_odds_at_mean)]
        terms += zip(model.preparation.names, model.weights)
    coefficients = create_local_dataframe(
        spark, terms, "term string, coefficient double"
    )
    return coefficients.withColumn("odds_ratio", exp("coefficient"))


def position_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model per position to show which attributes predict a highlighted verdict.

    Positions are used as fold IDs, so all models train in the same passes over all partitions and
    no position has to be collected into a single task.
    """
    examples_df = materialize(build_example_table(*read_history(spark, data_dir)))
    by_position = examples_df.withColumn("fold", col("position_id"))
    examples = Examples.of(
        by_position, CANDIDATE_KEYS, get_value_columns(examples_df, EXAMPLE_KEYS)
    )
    logistic = Logistic()
    splits = list(
        filter(logistic.can_learn, (examples.split(p, [p]) for p in examples.moments))
    )
    terms = [
        (split.fold, term, split.examples, split.positives, model.objective, weight)
        for split, model in zip(splits, logistic.fit_splits(examples, splits))
        for term, weight in [
            ("intercept", model.intercept),
            *zip(model.preparation.names, model.weights),
        ]
    ]
    return create_local_dataframe(
        spark,
        terms,
        "position_id int, term string, examples bigint, positives bigint,"
        " objective double, coefficient double",
    )


def _compare_variants(
    variant_col: str, variants: Mapping[str, Examples], models: Sequence[str]
) -> DataFrame:
    spark = next(iter(variants.values())).rows.sparkSession
    classifiers = {name: CLASSIFIERS[name] for name in models}
    cv_jobs = (
        partial(cross_validate, examples, classifiers) for examples in variants.values()
    )
    return union_by_name(
        metrics.select("model", lit(variant).alias(variant_col), "metric", "mean_value")
        for variant, metrics in zip(variants, run_concurrently(spark, cv_jobs))
    )
