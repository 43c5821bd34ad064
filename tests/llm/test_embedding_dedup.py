"""Test NN-Descent near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tests.llm.helpers import reference_components, table
from touchline.llm.embedding_dedup import find_near_duplicates
from touchline.llm.nn_descent import NNDescentConfig

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum(), min_id, n == min_id) for n, min_id in components.items()
    ]


def test_dense_clusters_and_chains_match_reference(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(500, 32)))
    chain = [base[3:4]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.94))
    cluster_specs = [(0, 0.99, 250), (0, 0.93, 30), (1, 0.96, 70), (2, 0.98, 20)]
    clusters = [
        rotate_to_cosine(rng, base[[idx] * count], cosine)
        for idx, cosine, count in cluster_specs
    ]
    vectors = rng.permutation(
        np.vstack([base, *chain, *clusters, base[[0] * 200], 3 * base[5:9]])
    )
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = find_near_duplicates(embeddings_df, block_rows=64)
    assert sorted(result.groups.collect()) == reference_groups(vectors)
    assert result.recall >= NNDescentConfig.min_recall


def test_recall_audit_extends_descent_for_near_threshold_pairs(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1500, 64)))
    above = rotate_to_cosine(rng, base[:200], 0.901)
    below = rotate_to_cosine(rng, base[-99:], 0.899)
    vectors = np.vstack([base, above, below])
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = find_near_duplicates(
        embeddings_df, NNDescentConfig(trees=1, min_recall=0.95, max_steps=6)
    )
    degrees = np.array([row.n_links for row in result.groups.sort("vec_id").collect()])
    expected_degrees = np.array([row[1] for row in reference_groups(vectors)])
    assert (degrees <= expected_degrees).all()
    assert result.recall == pytest.approx(degrees.sum() / expected_degrees.sum())
    assert result.recall >= 0.95


def measure_recall_with_dense_cluster(spark, config):
    """Return the true recall on 60 near-threshold pairs and the recall reported by the audit."""
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    neighbours = rotate_to_cosine(rng, base[:60], 0.901)
    cluster = rotate_to_cosine(rng, base[[-1] * 3000], 0.999)
    vectors = np.vstack([neighbours, base, cluster])
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = find_near_duplicates(embeddings_df, config)
    degrees = np.array([row.n_links for row in result.groups.sort("vec_id").collect()])
    assert degrees[120:].tolist() == [0] * 2939 + [3000] * 3001
    return degrees[:120].mean(), result.recall


def test_deep_trees_find_all_pairs_despite_dense_cluster(spark):
    # Use a small leaf size to simulate the tree depth of a large table.
    assert measure_recall_with_dense_cluster(spark, NNDescentConfig(leaf_size=4)) == (
        1,
        1,
    )


def test_dense_cluster_does_not_inflate_reported_recall(spark):
    true_recall, reported_recall = measure_recall_with_dense_cluster(
        spark, NNDescentConfig(trees=1)
    )
    assert true_recall >= NNDescentConfig.min_recall
    assert reported_recall == pytest.approx(true_recall)


def test_recall_is_unknown_when_partial_audit_samples_only_dense_cluster(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(200, 64)))
    vectors = np.vstack([base, rotate_to_cosine(rng, base[[0] * 100], 0.999)])
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    with pytest.warns(UserWarning, match="unconfirmed"):
        result = find_near_duplicates(
            embeddings_df, NNDescentConfig(audit_vectors=16, audit_draws=2)
        )
    assert result.recall is None
    assert sorted(result.groups.collect()) == reference_groups(vectors)


def test_invalid_vectors_have_no_matches(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(vectors),
        (7, [1e300]),
        (7, [1e300]),
        (8, [1e-300, 0.0]),
        (None, [1.0]),
    ]
    result = find_near_duplicates(
        table(spark, rows, EMBEDDINGS_SCHEMA), NNDescentConfig(min_steps=1)
    )
    expected = [*((n, 0, n, True) for n in range(7)), (7, 1, 7, True), (8, 1, 7, False)]
    assert sorted(result.groups.collect()) == expected


def test_empty_input(spark):
    result = find_near_duplicates(
        table(spark, [], EMBEDDINGS_SCHEMA), NNDescentConfig(min_steps=1)
    )
    assert (result.groups.collect(), result.recall) == ([], 1)
