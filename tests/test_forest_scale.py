"""Tests that large random forests are cross-validated in bounded memory using all trees and rows."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from touchline.models import mllib
from touchline.models.examples import Examples
from touchline.models.mllib import MllibModel
from touchline.models.presets import CLASSIFIERS
from touchline.workspace import materialize, partition_count

UNPRUNED_FOREST = CLASSIFIERS["random_forest"]


def make_forest(**params):
    return replace(UNPRUNED_FOREST, params=UNPRUNED_FOREST.params | params)


def make_noisy_examples(spark, num_rows: int) -> Examples:
    label_expr = f"int(pmod(hash(id), {num_rows}) < id) AS label"
    df = spark.range(num_rows).selectExpr(
        "id", label_expr, "int(id % 2) AS fold", "double(id) AS x"
    )
    return Examples.of(materialize(df), ["id"], ["x"])


@pytest.fixture
def fits(monkeypatch):
    """Record each fitted forest, its task count and the number of concurrent fits at its start."""
    finished = []
    running = []
    original_fit = RandomForestClassifier.fit

    def record_fit(estimator, df):
        running.append(estimator)
        concurrency = len(running)
        model = original_fit(estimator, df)
        running.remove(estimator)
        finished.append(
            SimpleNamespace(model=model, tasks=partition_count(df), at_once=concurrency)
        )
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", record_fit)
    return finished


def test_fits_all_trees_in_sequential_batches_on_small_heap(spark, fits, monkeypatch):
    monkeypatch.setattr(mllib, "_LEAVES_PER_FIT", 24)
    monkeypatch.setattr(mllib, "heap_bytes", lambda _: 1)
    examples = make_noisy_examples(spark, 200)
    split = examples.splits()[0]
    scores = (
        make_forest(numTrees=7, maxDepth=3)
        .held_out_scores(examples, [split])
        .sort("id")
        .toPandas()
    )
    assert [(fit.model.getNumTrees, fit.at_once) for fit in fits] == [
        (3, 1),
        (2, 1),
        (2, 1),
    ]
    assert len({fit.model.getSeed() for fit in fits}) == 3

    held_out = examples.rows.where("fold = 0")
    trees = [
        MllibModel(split.preparation, tree) for fit in fits for tree in fit.model.trees
    ]
    tree_scores = [
        tree.score(held_out, ["id"]).sort("id").toPandas().score for tree in trees
    ]
    np.testing.assert_allclose(scores.score, np.mean(tree_scores, axis=0), atol=1e-12)


def test_forest_tasks_are_divided_among_tree_batches(spark, fits, monkeypatch):
    monkeypatch.setattr(mllib, "_LEAVES_PER_FIT", 4)
    monkeypatch.setattr(mllib, "_EXAMPLES_PER_TASK", 50)
    assert (
        make_forest(numTrees=4, maxDepth=1)
        .held_out_scores(make_noisy_examples(spark, 200))
        .count()
        == 200
    )
    assert [fit.tasks for fit in fits] == [1] * 4


def test_model_is_loaded_once_for_many_held_out_rows(spark):
    examples = make_noisy_examples(spark, 100_000)
    scores = replace(
        make_forest(numTrees=2, maxDepth=1), max_examples=100
    ).held_out_scores(examples)
    assert scores.select("id").distinct().count() == 100_000
    assert partition_count(scores) <= len(examples.splits())
