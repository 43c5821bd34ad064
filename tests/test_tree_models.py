"""Check that tree, forest and boosting models respect size limits and score every row."""

from dataclasses import fields, replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import RandomForestClassifier

from tests import brute_force
from tests.brute_force import KEYS
from tests.comparing import assert_same_rows
from touchline.models.boosting import Boosting, BoostingRun, boost
from touchline.models.examples import Examples
from touchline.models.mllib import MllibClassifier
from touchline.models.presets import CLASSIFIERS, LEAF_BOOSTING
from touchline.models.trees.bins import assign_bins, compute_bin_edges
from touchline.models.trees.growth import grow_tree
from touchline.models.trees.nodes import LEAF, Trees
from touchline.plans import training
from touchline.workspace import materialize

SMALL_FOREST = MllibClassifier(RandomForestClassifier, {"numTrees": 3, "seed": 1})


@pytest.fixture(scope="module")
def odd_examples(spark, odd_dir):
    return training.read_examples(spark, odd_dir, folds=3)


@pytest.fixture(scope="module")
def medium_examples(spark, medium_dir):
    return training.read_examples(spark, medium_dir, folds=10)


def assert_same_trees(actual: Trees, expected: Trees):
    for field in fields(Trees):
        np.testing.assert_array_equal(
            getattr(actual, field.name), getattr(expected, field.name)
        )


def best_gain(matrix, targets, min_leaf):
    def compute_sse(subset):
        return subset.var() * len(subset)

    left_masks = (
        values <= threshold for values in matrix.T for threshold in np.unique(values)
    )
    valid_masks = (
        left for left in left_masks if min_leaf <= left.sum() <= len(left) - min_leaf
    )
    split_sse = (
        compute_sse(targets[left]) + compute_sse(targets[~left]) for left in valid_masks
    )
    return compute_sse(targets) - min(split_sse, default=compute_sse(targets))


@given(
    st.lists(st.tuples(*[st.integers(0, 5)] * 4), min_size=1, max_size=40),
    st.integers(1, 4),
)
def test_every_split_maximizes_gain(rows, min_leaf):
    matrix = np.array(rows, float)[:, :3]
    targets = np.array(rows)[:, 3] / 4 - 0.5
    bin_edges = compute_bin_edges(matrix, 64)
    tree, leaf = grow_tree(
        assign_bins(matrix, bin_edges), bin_edges.shape[1], targets, 3, min_leaf
    )
    np.testing.assert_array_equal(
        tree.with_thresholds(bin_edges).leaves(matrix)[:, 0], leaf
    )
    paths = [f"{node:b}" for node in tree.node[leaf]]
    for node, value, gain in zip(tree.node, tree.value, tree.gain):
        node_mask = np.array([path.startswith(f"{node:b}") for path in paths])
        assert value == pytest.approx(targets[node_mask].mean())
        expected = (
            best_gain(matrix[node_mask], targets[node_mask], min_leaf)
            if node < 8
            else 0
        )
        assert gain == pytest.approx(expected, abs=1e-9)


def test_binning_isolates_frequent_value_and_ignores_rounding_error():
    values = np.array([[0.1] * 50 + [(0.1 + 0.1 + 0.1) / 3] * 50 + [0.01, 0.05, 0.2]]).T
    (bin_ids,) = assign_bins(values, compute_bin_edges(values, 8))
    assert len(set(bin_ids[:100])) == 1
    assert bin_ids[-2] < bin_ids[0] < bin_ids[-1]


def make_numbered_examples(spark, num_rows: int, label_expr: str) -> Examples:
    columns = (
        "id",
        f"int({label_expr}) AS label",
        "int(id % 2) AS fold",
        "double(id) AS x",
    )
    return Examples.of(
        materialize(spark.range(num_rows).selectExpr(*columns)), ["id"], ["x"]
    )


@pytest.mark.parametrize(
    "classifier", [LEAF_BOOSTING, CLASSIFIERS["decision_tree"]], ids=type
)
def test_finds_split_at_98th_percentile(spark, classifier):
    examples = make_numbered_examples(spark, 5000, "id >= 4900")
    scores = classifier.fit(examples).score(examples.rows, ["id"]).toPandas()
    assert scores[scores.score > 0.5].id.min() == pytest.approx(4900, abs=20)


def test_sample_is_stratified_and_independent_of_partitioning(spark):
    examples = make_numbered_examples(spark, 5000, "id % 10 < 2")
    sample_df = examples.sample(200).rows
    counts = sample_df.groupBy("fold", "label").count().collect()
    assert sorted(counts) == [(0, 0, 80), (0, 1, 20), (1, 0, 80), (1, 1, 20)]
    repartitioned = replace(examples, rows=examples.rows.repartition(7))
    assert_same_rows(repartitioned.sample(200).rows, sample_df)
    assert examples.sample(5000).rows.count() == 5000


def test_boosting_is_independent_of_partitioning(odd_examples):
    config = Boosting(trees=8, min_leaf=4, column_share=0.5)
    runs = [BoostingRun(config, split) for split in odd_examples.splits()]
    repartitioned = replace(odd_examples, rows=odd_examples.rows.repartition(7))
    for actual, expected in zip(boost(repartitioned, runs), boost(odd_examples, runs)):
        assert_same_trees(actual.grown, expected.grown)


def test_boosting_respects_tree_count_depth_and_leaf_size(medium_examples):
    model = LEAF_BOOSTING.fit(medium_examples)
    leaves = model.trees.leaves(
        model.preparation.matrix(medium_examples.rows.toArrow())
    )
    leaf_sizes = np.bincount(leaves.ravel(), minlength=len(model.trees.node))
    assert len(model.trees) == 100
    assert model.trees.node.max() < 2**6
    assert leaf_sizes[model.trees.feature == LEAF].min() >= 20


def test_boosting_rejects_config_exceeding_node_limit(odd_examples):
    with pytest.raises(ValueError, match="nodes"):
        Boosting(trees=1000, max_depth=20).fit(odd_examples)


@pytest.mark.parametrize(
    ("name", "lowest", "highest"),
    [
        ("decision_tree", 0.61, 0.85),
        ("random_forest", 0.82, 0.95),
        ("gradient_boosting", 0.82, 0.95),
        ("deep_boosting", 0.78, 0.95),
        ("leaf_boosting", 0.81, 0.95),
        ("slow_boosting", 0.8, 0.95),
    ],
)
def test_held_out_auc_is_in_expected_range(medium_examples, name, lowest, highest):
    scores = CLASSIFIERS[name].held_out_scores(medium_examples).toPandas()
    assert (
        len(scores)
        == len(scores.drop_duplicates(KEYS))
        == medium_examples.whole().examples
    )
    assert scores.score.between(0, 1).all()
    assert lowest < brute_force.roc_auc(scores.label, scores.score) < highest


def test_fully_grown_tree_separates_distinct_rows(spark):
    rng = np.random.default_rng(0)
    distinct = [(n, int(rng.integers(2)), 0, float(n), 1.0) for n in range(200)]
    duplicates = [(1000 + n, int(n % 4 == 0), 0, -5.0, 1.0) for n in range(100)]
    schema = "id long, label int, fold int, x double, y double"
    df = spark.createDataFrame(distinct + duplicates, schema)
    examples = Examples.of(materialize(df), ["id"], ["x", "y"])
    tree = CLASSIFIERS["decision_tree"]
    scores = dict(tree.fit(examples).score(examples.rows, ["id"]).collect())
    assert scores == {row[0]: row[1] for row in distinct} | {
        row[0]: 0.25 for row in duplicates
    }


@pytest.mark.parametrize("classifier", [Boosting(trees=5), SMALL_FOREST], ids=type)
def test_held_out_fold_does_not_leak_into_training(odd_examples, classifier):
    perturbed_filter = "fold = 0 AND player_id % 2 = 0"
    perturbed_df = odd_examples.rows.selectExpr(
        "* EXCEPT (`7`)",
        f"if({perturbed_filter}, 5 * coalesce(`7`, 99) + 3, `7`) AS `7`",
    )
    perturbed = Examples.of(perturbed_df, odd_examples.keys, odd_examples.features)
    before, after = (
        classifier.held_out_scores(examples) for examples in (odd_examples, perturbed)
    )
    unchanged_filter = f"fold = 0 AND NOT ({perturbed_filter})"
    assert_same_rows(after.where(unchanged_filter), before.where(unchanged_filter))


def test_rule_counts_match_filtered_examples(spark, medium_dir):
    examples = brute_force.examples(medium_dir)
    imputed_df, _ = brute_force.preprocess_features(examples, examples)
    rules = training.highlight_rules(spark, medium_dir).collect()
    assert sum(rule.examples for rule in rules) == len(examples)
    assert max(rule.highlighted_share for rule in rules) > 0.6
    for rule in rules:
        matched_df = imputed_df.query(rule.rule.replace("[", "`").replace("]", "`"))
        assert rule.examples == len(matched_df) >= 20
        assert rule.positives == brute_force.get_index_level(matched_df, "label").sum()
