"""Tests that models with a unique solution match single-machine reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from tests import brute_force
from tests.brute_force import KEYS
from tests.comparing import run_sql
from touchline.models.examples import build_single_fold_examples
from touchline.models.knn import NearestNeighbours
from touchline.models.logistic import Logistic
from touchline.models.mllib import MllibClassifier
from touchline.operators import neighbours
from touchline.operators.joins import apply_in_tiles
from touchline.operators.neighbours import APPROXIMATE, EXACT, NeighbourSearch
from touchline.plans import training
from touchline.sources.tables import read_history

# Use small limits so that even the test tables span multiple cells, each with multiple blocks.
MULTI_BLOCK_SEARCH = NeighbourSearch(cell_rows=16, block_rows=8)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["small_dir", "odd_dir"], indirect=True
)


def index_by_example(scores):
    return scores.toPandas().set_index([*KEYS, "fold"]).sort_index()


def assert_same_scores(actual: pd.Series, expected: pd.Series):
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual, expected, atol=1e-8)


@parametrize_datasets
def test_logistic_held_out_scores(spark, data_dir):
    scores = index_by_example(training.logistic_cv_scores(spark, data_dir))
    expected = brute_force.held_out(
        brute_force.examples(data_dir), brute_force.logistic_scores
    )
    assert_same_scores(scores.score, expected)
    assert (scores.prediction == (scores.score > 0.5)).all()


def test_logistic_weights_match_mllib(spark, medium_dir):
    examples = build_single_fold_examples(*read_history(spark, medium_dir))
    reg_param = 1 / examples.whole().examples
    params = {
        "regParam": reg_param,
        "standardization": False,
        "tol": 1e-12,
        "maxIter": 500,
    }
    expected = MllibClassifier(LogisticRegression, params).fit(examples).fitted
    np.testing.assert_allclose(
        Logistic().fit(examples).weights, expected.coefficients, atol=1e-5
    )


@parametrize_datasets
def test_logistic_coefficients(spark, data_dir):
    examples = brute_force.examples(data_dir)
    imputed, _ = brute_force.preprocess_features(examples, examples)
    *weights, intercept = brute_force.fit_logistic_coefficients(imputed)
    expected = dict(
        zip(imputed.columns, weights), intercept=intercept + imputed.mean() @ weights
    )
    actual = (
        training.logistic_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    assert actual.coefficient.to_dict() == pytest.approx(expected, abs=1e-7)
    assert actual.odds_ratio["1300"] == 1


@parametrize_datasets
def test_position_models_minimize_objective(spark, data_dir):
    examples = brute_force.examples(data_dir)
    by_position = {p: group for p, group in examples.groupby(level="position_id")}
    two_class_positions = {
        p
        for p, group in by_position.items()
        if len(set(brute_force.get_index_level(group, "label"))) == 2
    }
    actual = training.position_models(spark, data_dir).toPandas()
    assert set(actual.position_id) == two_class_positions
    for position, model in actual.set_index("term").groupby("position_id"):
        group = by_position[position].drop(columns="position_id")
        imputed, _ = brute_force.preprocess_features(group, group)
        assert set(model.index) == {*imputed.columns, "intercept"}
        assert set(model.examples) == {len(group)}
        min_objective = brute_force.logistic_objective(
            imputed, brute_force.fit_logistic_coefficients(imputed)
        )
        coefficients = model.coefficient[[*imputed.columns, "intercept"]].to_numpy()
        objective = brute_force.logistic_objective(imputed, coefficients)
        assert [objective, model.objective.iloc[0]] == pytest.approx(
            [min_objective] * 2, rel=1e-8
        )


def test_logistic_fit_raises_if_not_converged(spark, odd_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        Logistic(max_passes=2).fit(
            build_single_fold_examples(*read_history(spark, odd_dir))
        )


@parametrize_datasets
@pytest.mark.parametrize(
    "search", [EXACT, MULTI_BLOCK_SEARCH], ids=["one block", "many blocks"]
)
def test_knn_held_out_scores(spark, data_dir, search):
    scores = index_by_example(
        training.compute_cv_scores(spark, data_dir, NearestNeighbours(search))
    )
    expected = brute_force.held_out(
        brute_force.examples(data_dir), brute_force.knn_scores
    )
    assert_same_scores(scores.score, expected)


def test_approximate_knn_scores_are_close_to_exact(spark, large_dir):
    approx = index_by_example(training.approx_knn_cv_scores(spark, large_dir))
    exact = index_by_example(training.knn_cv_scores(spark, large_dir))
    assert (approx.score - exact.score).abs().mean(skipna=False) < 0.02
    assert (approx.prediction == exact.prediction).mean() > 0.94


def test_approximate_search_comparisons_grow_sublinearly(spark, monkeypatch):
    comparison_counts = []

    def count_comparisons(queries, blocks, *args):
        block_sizes = queries.join(blocks.groupBy("block").count(), "block")
        comparison_counts.append(block_sizes.groupBy().sum("count").first()[0])
        return apply_in_tiles(queries, blocks, *args)

    monkeypatch.setattr(neighbours, "apply_in_tiles", count_comparisons)
    vector_expr = "transform(sequence(1, 8), n -> xxhash64(id, n) / 1e18) AS vector"
    for size in (8_000, 128_000):
        reference_df = spark.range(size).selectExpr("0 AS space", "id", vector_expr)
        centroids = APPROXIMATE.centres(reference_df, size, 8)
        APPROXIMATE.nearest(
            reference_df.where("id < 100"), ["id"], reference_df, ["id"], centroids
        )
    assert comparison_counts[1] < 2 * comparison_counts[0]


def test_approximate_recall_stays_high_when_neighbours_span_many_cells(spark):
    vector_expr = "transform(sequence(1, 32), n -> xxhash64(id, n) / 1e18) AS vector"
    reference_df = spark.range(80_000).selectExpr(
        "int(id % 2) AS space", "id", vector_expr
    )
    centroids = APPROXIMATE.centres(reference_df.where("space = 0"), 40_000, 32)
    actual = APPROXIMATE.nearest(
        reference_df.where("id < 1000"), ["id"], reference_df, ["id"], centroids, "id"
    )
    actual_pairs = set(map(tuple, actual.select("id", "neighbour_id").collect()))

    points = np.stack(reference_df.toArrow()["vector"].to_numpy())
    expected_pairs = set()
    squared_norms = (points**2).sum(axis=1)
    for query in range(1000):
        distances = squared_norms - 2 * (points @ points[query])
        distances[query] = distances[1 - query % 2 :: 2] = np.inf
        expected_pairs.update(
            (query, row) for row in np.argpartition(distances, 5)[:5].tolist()
        )
    recall = len(actual_pairs & expected_pairs) / len(expected_pairs)
    assert len(actual_pairs) == len(expected_pairs)
    assert recall > 0.9


def test_scaled_versus_raw(spark, odd_dir):
    examples = brute_force.examples(odd_dir)
    scorers = {"logistic": brute_force.logistic_scores, "knn": brute_force.knn_scores}
    expected = {
        (model, scaling, metric): value
        for model, scorer in scorers.items()
        for scaling in ("raw", "standardized")
        for metric, value in brute_force.mean_fold_metrics(
            brute_force.held_out(examples, scorer, standardized=scaling != "raw")
        ).items()
    }
    actual = training.scaled_versus_raw(spark, odd_dir).collect()
    assert {row[:3]: row.mean_value for row in actual} == pytest.approx(expected)
