"""Tests that neighbour search keeps row replication bounded for any number of cells and folds."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import KEYS
from tests.comparing import assert_same_rows
from touchline.models.knn import NearestNeighbours
from touchline.operators import neighbours
from touchline.operators.joins import apply_in_tiles
from touchline.operators.neighbours import NeighbourSearch
from touchline.operators.profiles import get_attribute_features
from touchline.operators.sweeps import sweep
from touchline.plans import training

MULTI_CELL_SEARCH = NeighbourSearch(cell_rows=8, block_rows=128)


@pytest.fixture
def shuffled(monkeypatch):
    """Count the query rows and reference rows that searches shuffle to blocks."""
    row_counts = {"queries": 0, "known": 0}

    def count_rows(queries, blocks, *args):
        row_counts["queries"] += queries.count()
        row_counts["known"] += blocks.count()
        return apply_in_tiles(queries, blocks, *args)

    monkeypatch.setattr(neighbours, "apply_in_tiles", count_rows)
    return row_counts


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return training.read_examples(spark, small_dir, folds=5)


def assert_votes_match_brute_force(examples, data_dir, standardized):
    scores = (
        NearestNeighbours(MULTI_CELL_SEARCH)
        .held_out_scores(examples)
        .sort(*KEYS)
        .toPandas()
    )
    local_examples = brute_force.examples(data_dir, folds=5)
    expected = brute_force.held_out(
        local_examples, brute_force.knn_scores, standardized
    )
    np.testing.assert_allclose(scores.score, expected)


def test_standardized_queries_are_not_replicated_across_cells(
    examples, small_dir, shuffled
):
    scaled = examples.standardized(get_attribute_features(examples.features))
    assert_votes_match_brute_force(scaled, small_dir, standardized=True)
    assert shuffled["queries"] == examples.whole().examples


@pytest.mark.parametrize(
    ("offset", "scale"), [(0, 1e-30), (50, 10), (1e9, 1), (0, 1e9), (0, 1e30)]
)
def test_single_precision_filter_keeps_rows_at_distance_bound(offset, scale):
    vectors, targets = offset + scale * np.random.default_rng(0).normal(
        size=(2, 600, 20)
    )
    bounds = ((vectors[:, None] - targets) ** 2).sum(axis=2).min(axis=1).round(6)
    assert neighbours._may_have_neighbour_within_bound(vectors, bounds, targets).all()


def test_training_rows_are_not_replicated_per_fold(examples, small_dir, shuffled):
    assert_votes_match_brute_force(examples, small_dir, standardized=False)
    assert shuffled["known"] < 1.2 * examples.whole().examples


def test_multi_probe_search_returns_same_rows_without_replicating_queries(
    spark, shuffled, monkeypatch
):
    search = replace(
        MULTI_CELL_SEARCH, probes=6, exact=False, min_recall=0.5, block_rows=512
    )
    vector_expr = "transform(sequence(1, 16), n -> xxhash64(id, n) / 1e18) AS vector"
    reference_df = spark.range(2000).selectExpr(
        "int(id % 2) AS space", "id", vector_expr
    )
    args = (
        reference_df,
        ["id"],
        reference_df,
        ["id"],
        search.centres(reference_df, 1000, 16),
        "id",
    )
    result = search.nearest(*args).toArrow()
    assert shuffled["queries"] == 2000
    monkeypatch.setattr(neighbours, "_MAX_COPIES", 1000)
    assert_same_rows(search.nearest(*args), result)
    assert shuffled["queries"] >= 7 * 2000


def random_points(spark, num_rows, num_dimensions):
    vector_expr = f"transform(sequence(1, {num_dimensions}), n -> xxhash64(id, n) / 1e18) AS vector"
    return spark.range(num_rows).selectExpr("0 AS space", "id", vector_expr)


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("size", [500, 2000])
def test_matches_per_query_do_not_grow_with_reference_size(spark, monkeypatch, size):
    matches = []

    def record_matches(*args):
        matches.append(sweep(*args))
        return matches[-1]

    monkeypatch.setattr(neighbours, "sweep", record_matches)
    reference_df = random_points(spark, size, 16)
    centroids = MULTI_CELL_SEARCH.centres(reference_df, size, 16)
    actual = MULTI_CELL_SEARCH.nearest(
        reference_df.where("id < 200"), ["id"], reference_df, ["id"], centroids, "id"
    )

    points = np.stack(reference_df.toArrow()["vector"].to_numpy())
    expected = ((points[:200, None] - points) ** 2).sum(axis=2).argsort()[:, 1:6]
    assert (
        actual.sort("id", "rank").toPandas().neighbour_id.tolist()
        == expected.ravel().tolist()
    )
    assert matches[0].count() == expected.size


def test_rows_below_duplicate_limit_are_kept_without_shuffling_vectors(spark):
    reference_df = random_points(spark, 4000, 64)
    bytes_before = get_shuffle_write_bytes(spark)
    actual = MULTI_CELL_SEARCH.drop_surplus_copies(
        reference_df, ["vector"], "id"
    ).toArrow()
    assert get_shuffle_write_bytes(spark) - bytes_before < actual.nbytes / 10
    assert sorted(actual["id"].to_pylist()) == list(range(4000))


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_excess_duplicates_are_identified_by_value_not_hash(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_ROWS", broadcast_rows)
    # Spark's hash functions skip nulls, so the first two pairs collide.
    duplicate_counts = {
        (1.0, None): 9,
        (None, 1.0): 4,
        (None, None): 7,
        (2.0, 3.0): 6,
        (4.0, 5.0): 1,
    }
    rows = [
        (10 * pair_index + copy_index, label, *pair)
        for pair_index, (pair, count) in enumerate(duplicate_counts.items())
        for copy_index in range(count)
        for label in (0, 1)
    ]
    reference_df = spark.createDataFrame(rows, "id long, label int, a double, b double")
    actual = MULTI_CELL_SEARCH.drop_surplus_copies(reference_df, ["a", "b"], "id")
    assert_same_rows(actual, reference_df.where("id % 10 < 6"))
