"""Tests for model comparison, tuning and persistence, and the end-to-end study."""

from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from touchline.models.presets import CLASSIFIERS
from touchline.operators.metrics import METRICS
from touchline.plans import releases, training
from touchline.sources.tables import read_table

SMALL_PARAM_GRID = {
    "column_share": (0.5, 1.0),
    "learning_rate": (0.01, 0.3),
    "trees": (5, 40),
}


def test_leaderboard_averages_fold_metrics_per_model(spark, small_dir):
    leaderboard = training.classifier_leaderboard(spark, small_dir).toPandas()
    leaderboard = leaderboard.pivot(
        index="model", columns="metric", values="mean_value"
    )
    assert set(leaderboard.index) == set(CLASSIFIERS) and set(
        leaderboard.columns
    ) == set(METRICS)
    assert leaderboard.notna().all(axis=None)
    examples = brute_force.examples(small_dir)
    scorers = {"logistic": brute_force.logistic_scores, "knn": brute_force.knn_scores}
    for model, scorer in scorers.items():
        expected = brute_force.mean_fold_metrics(brute_force.held_out(examples, scorer))
        assert leaderboard.loc[model].to_dict() == pytest.approx(expected, abs=5.1e-5)


def test_mllib_and_player_grouped_cv_auc_is_in_expected_range(spark, medium_dir):
    mllib_df = training.mllib_leaderboard(spark, medium_dir, folds=3).toPandas()
    grouped_df = training.player_grouped_cv(spark, medium_dir, folds=3).toPandas()
    assert (len(mllib_df), len(grouped_df)) == (10, 20)
    for metrics_df in (mllib_df, grouped_df):
        assert (
            metrics_df.query("metric == 'roc_auc'").mean_value.between(0.65, 0.95).all()
        )


def test_voting_cv_scores_match_reference(spark, odd_dir):
    members = {name: CLASSIFIERS[name] for name in ("logistic", "knn")}
    votes = (
        training.voting_cv_scores(spark, odd_dir, members)
        .sort(*brute_force.KEYS)
        .toPandas()
    )
    scorers = (brute_force.logistic_scores, brute_force.knn_scores)
    scores = np.array(
        [brute_force.held_out(brute_force.examples(odd_dir), fn) for fn in scorers]
    )
    np.testing.assert_allclose(votes.soft_score, scores.mean(axis=0), atol=1e-8)
    np.testing.assert_array_equal(votes.hard_prediction, (scores > 0.5).all(axis=0))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (training.classifier_leaderboard, 40),
        (training.scaled_versus_raw, 20),
        (training.position_models, 0),
        (training.highlight_rules, 0),
        (releases.retrain_and_promote, 2),
        (releases.weekly_backtest, 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows
