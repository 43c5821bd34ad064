"""Test KD-tree top-k search against brute-force scoring."""

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.helpers import run_sql, table
from touchline.llm import queries, queries_sql
from touchline.llm.kd_tree import (
    EUCLIDEAN,
    INNER_PRODUCT,
    Metric,
    build_tree,
    search_tree,
)
from touchline.llm.top_k import build_index, search
from touchline.llm.vectors import quantize


def test_sample_top_k_matches_sql(spark, medium_dir):
    expected = run_sql(medium_dir, "embeddings", queries_sql.BEST_MATCHES)
    assert_same_rows(queries.best_matches(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("kind", "metric", "score"),
    [
        ("long", INNER_PRODUCT, lambda a, b: a @ b),
        ("double", EUCLIDEAN, lambda a, b: -(a - b) @ (a - b)),
    ],
    ids=["inner product", "euclidean"],
)
def test_search_handles_ties_across_shards_and_blocks(spark, kind, metric, score):
    points = np.random.default_rng(0).integers(-3, 4, (400, 3)).astype(kind)
    points[::3] = points[0]
    points[7:9] = 2**29 - 1 if kind == "long" else 0.5
    embeddings_df = table(
        spark, list(enumerate(points.tolist())), f"vec_id long, embedding array<{kind}>"
    )
    index = build_index(embeddings_df, shard_values=60, leaf_size=4)
    actual = search(
        index, embeddings_df.filter("vec_id % 7 = 0"), 5, metric, block_values=90
    ).collect()
    expected = []
    for query in range(0, 400, 7):
        scored = sorted(
            (-score(points[query], points[n]), n) for n in range(400) if n != query
        )
        expected += [
            (query, rank, n, -cost)
            for rank, (cost, n) in enumerate(scored[:5], start=1)
        ]
    assert index.shards == 20
    assert sorted(actual) == expected


def test_search_excludes_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1e30]]
    rows = [
        *enumerate([[-0.001, 0.5], [1.0], *invalid_vectors, []]),
        (1, [1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    quantized_df = embeddings_df.withColumn("embedding", quantize("embedding"))
    actual = search(
        build_index(quantized_df), quantized_df.filter("vec_id % 2 = 0"), 5
    ).collect()
    assert sorted(actual) == [(0, 1, 7, 0), (0, 2, 1, -256)]
    assert search(build_index(quantized_df.limit(0)), quantized_df, 5).collect() == []
    assert search(build_index(quantized_df), quantized_df.limit(0), 5).collect() == []


@pytest.mark.parametrize("bits", [8, 21, 22, 23, 26])
def test_integer_scores_are_exact_across_bit_widths(bits):
    block, leaf = np.random.default_rng(bits).integers(
        2 ** (bits - 1), 2**bits, (2, 3, 64)
    )
    expected = block.astype(object) @ leaf.astype(object).T
    assert INNER_PRODUCT.scores(block, leaf).tolist() == expected.tolist()


def test_bounding_boxes_and_score_lower_bound_prune_most_points():
    points = np.random.default_rng(0).normal(size=(20_000, 3))
    pair_counts = []

    def count_and_score(block, leaf):
        pair_counts.append(len(block) * len(leaf))
        return EUCLIDEAN.scores(block, leaf)

    def measure_scored_fraction(lower_bound):
        pair_counts.clear()
        lower_bounds = np.full(20, lower_bound)
        metric = Metric(count_and_score, EUCLIDEAN.bound)
        search_tree(tree, np.arange(20), points[:20], lower_bounds, 5, metric)
        return sum(pair_counts) / (20 * len(points))

    tree = build_tree(np.arange(len(points)), points, 16)
    assert measure_scored_fraction(-0.01) < measure_scored_fraction(-np.inf) < 0.05
