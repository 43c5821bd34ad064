"""Build a KD-tree for a single shard and search it with a batch of queries."""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NO_ID = np.iinfo(np.int64).max


class Metric(NamedTuple):
    """A query-to-point scoring function (higher is better) and its upper bound over a box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _negative_squared_norm(vectors: np.ndarray) -> np.ndarray:
    return -np.einsum("...i,...i", vectors, vectors)


INNER_PRODUCT = Metric(
    lambda queries, points: queries @ points.T,
    lambda queries, low, high: np.maximum(queries, 0) @ high
    + np.minimum(queries, 0) @ low,
)

# The score is the negative squared distance.
EUCLIDEAN = Metric(
    lambda queries, points: np.stack(
        [_negative_squared_norm(queries - point) for point in points], axis=1
    ),
    lambda queries, low, high: _negative_squared_norm(
        queries - np.clip(queries, low, high)
    ),
)


class Node(NamedTuple):
    """A node with a tight bounding box. Only leaves store points; node n has children 2n, 2n + 1."""

    low: np.ndarray
    high: np.ndarray
    ids: np.ndarray
    points: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> dict[int, Node]:
    """Return nodes keyed by id (root is 1), splitting each at its widest dimension's median."""
    nodes, stack = {}, [(1, ids, points)]
    while stack:
        node_id, ids, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        if len(ids) > leaf_size:
            order = np.argpartition(points[:, np.argmax(high - low)], len(ids) // 2)
            for side, indices in enumerate(np.split(order, [len(ids) // 2])):
                stack.append((2 * node_id + side, ids[indices], points[indices]))
            ids, points = ids[:0], points[:0]
        nodes[node_id] = Node(low, high, ids, points)
    return nodes


def search_tree(
    nodes: dict[int, Node],
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, point ids and scores of each query's top k points meeting its minimum score.

    Uses best-first branch and bound: a query visits a node only if the node's upper bound reaches
    the query's current kth score. That threshold starts at the minimum score and rises as leaves
    are scanned. Ties are broken by the smaller id, and self-matches are excluded.
    """
    scores = np.repeat(min_scores[:, None], k, axis=1)
    ids = np.full(scores.shape, NO_ID)
    is_empty = np.ones(scores.shape, bool)

    # Pad the bounds to allow for worst-case floating-point rounding error.
    queries_f64 = queries.astype(np.float64)
    max_magnitude = np.abs(queries_f64) + np.maximum(
        np.abs(nodes[1].low), np.abs(nodes[1].high)
    )
    tolerance = -1e-12 * _negative_squared_norm(max_magnitude)

    frontier = [(0.0, 1, np.arange(len(queries)), np.full(len(queries), np.inf))]
    while frontier:
        _, node_id, active, bounds = heapq.heappop(frontier)
        active, node = active[bounds >= scores[active, -1]], nodes[node_id]
        if not len(active):
            continue
        if not len(node.ids):
            for child_id in (2 * node_id, 2 * node_id + 1):
                box = nodes[child_id].low, nodes[child_id].high
                bounds = metric.bound(queries_f64[active], *box) + tolerance[active]
                heapq.heappush(frontier, (-bounds.max(), child_id, active, bounds))
            continue
        leaf_scores = metric.scores(queries[active], node.points)
        can_improve = leaf_scores.max(axis=1) >= scores[active, -1]
        active, leaf_scores = active[can_improve], leaf_scores[can_improve]
        min_score = min_scores[active, None]
        excluded = (node.ids == query_ids[active, None]) | (leaf_scores < min_score)
        candidates = np.broadcast_to(node.ids, leaf_scores.shape), np.where(
            excluded, min_score, leaf_scores
        )
        merged = [
            np.hstack(pair) for pair in zip((ids[active], scores[active]), candidates)
        ]
        merged_empty = np.hstack([is_empty[active], excluded])
        top_k = np.lexsort((merged[0], -merged[1], merged_empty))[:, :k]
        ids[active], scores[active], is_empty[active] = (
            np.take_along_axis(values, top_k, axis=1)
            for values in (*merged, merged_empty)
        )
    return (
        np.repeat(query_ids, (~is_empty).sum(axis=1)),
        ids[~is_empty],
        scores[~is_empty],
    )
