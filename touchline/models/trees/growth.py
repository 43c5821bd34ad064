"""Histogram-based training of a single tree on the size-limited data of a boosting run."""

import numpy as np

from touchline.functions.batches import CHUNK_SIZE, take_unchecked
from touchline.models.trees.nodes import LEAF, Trees

# Each target is packed as _PACKING_UNIT + target, so one addition accumulates both count and sum.
# With targets in steps of 1 / _GRID_SCALE, packed sums are exact in float64 up to MAX_ROWS rows.
MAX_ROWS = 500_000
_PACKING_UNIT = 2.0**20
_GRID_SCALE = 2.0**14


def round_to_grid(values: np.ndarray | float) -> np.ndarray:
    """Round to a binary fixed-point grid, so that sums are exact in any order."""
    return np.rint(values * _GRID_SCALE) / _GRID_SCALE


def grow_tree(
    bin_ids: np.ndarray,
    num_bins: int,
    targets: np.ndarray,
    max_depth: int,
    min_leaf_size: int,
) -> tuple[Trees, np.ndarray]:
    """Grow a tree level by level and return it with each row's leaf index.

    Thresholds are bin indices. ``targets`` must be between -1 and 1 and rounded with
    ``round_to_grid``. An unsplit node is its own left child, with a threshold that no bin exceeds.
    """
    packed_targets = _PACKING_UNIT + targets
    max_nodes = min(2 * len(packed_targets), 2 ** (max_depth + 1))
    node_ids = np.ones(max_nodes, int)
    feature = np.full(max_nodes, LEAF)
    left_child = np.arange(max_nodes)
    threshold = np.full(max_nodes, 255, np.uint8)
    gain = np.zeros(max_nodes)
    node_sums = np.full(max_nodes, packed_targets.sum())
    row_idx = np.arange(len(packed_targets))
    leaf_idx = np.zeros(len(packed_targets), np.intp)
    start, end, parent_hists = 0, 1, None
    for _ in range(max_depth):
        candidates = start + np.flatnonzero(
            _unpack_sums_and_counts(node_sums[start:end])[1] >= 2 * min_leaf_size
        )
        if not len(candidates):
            break
        if parent_hists is None:
            hists = np.empty((1, len(bin_ids), num_bins))
            _fill_histograms(hists, bin_ids, leaf_idx, packed_targets)
        else:
            hists = _compute_child_histograms(
                parent_hists,
                bin_ids,
                packed_targets,
                leaf_idx,
                node_sums[:end],
                candidates,
            )

        best_feature, best_bin, left_sums, best_gain = _find_best_splits(
            hists, min_leaf_size
        )
        has_gain = best_gain > 0
        split_idx = candidates[has_gain]
        parent_hists = hists if has_gain.all() else hists[has_gain]
        feature[split_idx], threshold[split_idx], gain[split_idx] = (
            best_feature[has_gain],
            best_bin[has_gain],
            best_gain[has_gain],
        )

        start, end = end, end + 2 * len(split_idx)
        left_nodes = slice(start, end, 2)
        right_nodes = slice(start + 1, end, 2)
        left_child[split_idx] = left_child[left_nodes]
        node_ids[left_nodes], node_ids[right_nodes] = (
            2 * node_ids[split_idx],
            2 * node_ids[split_idx] + 1,
        )
        node_sums[left_nodes], node_sums[right_nodes] = (
            left_sums[has_gain],
            (node_sums[candidates] - left_sums)[has_gain],
        )
        go_right = take_unchecked(
            bin_ids, take_unchecked(feature[:start] * len(row_idx), leaf_idx) + row_idx
        ) > take_unchecked(threshold, leaf_idx)
        leaf_idx = take_unchecked(left_child, leaf_idx) + go_right
    node_means = np.divide(*_unpack_sums_and_counts(node_sums[:end]))
    return (
        Trees.single(
            node_ids[:end], feature[:end], threshold[:end], node_means, gain[:end]
        ),
        leaf_idx,
    )


def _unpack_sums_and_counts(packed_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed sums into target sums and row counts."""
    counts = np.rint(packed_sums * (1 / _PACKING_UNIT))
    return packed_sums - counts * _PACKING_UNIT, counts


def _fill_histograms(
    hists: np.ndarray,
    bin_ids: np.ndarray,
    hist_idx: np.ndarray,
    packed_targets: np.ndarray,
) -> None:
    """Fill ``hists[node, feature, bin]`` in place with the sum of packed targets in each bin."""
    num_nodes, num_features, num_bins = hists.shape
    step = min(max(CHUNK_SIZE // len(hist_idx), 1), num_features)
    flat_size = num_nodes * step * num_bins
    index_dtype = np.min_scalar_type(num_nodes * step * num_bins)
    offsets = (hist_idx * step * num_bins).astype(index_dtype) + np.arange(
        0, step * num_bins, num_bins, index_dtype
    )[:, None]
    weights = packed_targets[None].repeat(step, axis=0).ravel()
    for start in range(0, num_features, step):
        chunk = bin_ids[start : start + step]
        bin_sums = np.bincount(
            (offsets[: len(chunk)] + chunk).ravel(), weights[: chunk.size], flat_size
        )
        hists[:, start : start + step] = bin_sums.reshape(num_nodes, step, num_bins)[
            :, : len(chunk)
        ]


def _find_rows_in_nodes(
    node_idx: np.ndarray, leaf_idx: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in the given nodes and their leaves' positions in ``node_idx``."""
    position_by_node = np.full(num_nodes, -1)
    position_by_node[node_idx] = np.arange(len(node_idx))
    positions = take_unchecked(position_by_node, leaf_idx)
    row_idx = (positions >= 0).nonzero()[0]
    return row_idx, take_unchecked(positions, row_idx)


def _compute_child_histograms(
    parent_hists: np.ndarray,
    bin_ids: np.ndarray,
    packed_targets: np.ndarray,
    leaf_idx: np.ndarray,
    node_sums: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Build the smaller sibling's histogram and subtract it from the parent's to get the other."""
    left_nodes = np.arange(len(node_sums) - 2 * len(parent_hists), len(node_sums), 2)
    smaller_nodes = left_nodes + (node_sums[left_nodes + 1] < node_sums[left_nodes])
    row_idx, hist_idx = _find_rows_in_nodes(smaller_nodes, leaf_idx, len(node_sums))
    hists = np.empty((2, *parent_hists.shape))
    _fill_histograms(
        hists[0],
        take_unchecked(bin_ids, row_idx, axis=1),
        hist_idx,
        take_unchecked(packed_targets, row_idx),
    )
    np.subtract(parent_hists, hists[0], out=hists[1])
    parent_idx = (candidates - left_nodes[0]) // 2
    return hists[abs(candidates - smaller_nodes[parent_idx]), parent_idx]


def _find_best_splits(hists: np.ndarray, min_leaf_size: int) -> tuple[np.ndarray, ...]:
    """Return the feature, bin, left packed sum and gain of each node's first max-gain split."""
    step = max(CHUNK_SIZE // hists[0].size, 1)
    if len(hists) > step:
        chunk_splits = (
            _find_best_splits(hists[i : i + step], min_leaf_size)
            for i in range(0, len(hists), step)
        )
        return tuple(map(np.concatenate, zip(*chunk_splits)))
    left_sums = hists.cumsum(axis=2).reshape(len(hists), -1)
    split_scores, left_counts = _unpack_sums_and_counts(left_sums)
    total_counts = left_counts[:, -1:]
    count_products = left_counts * (total_counts - left_counts)
    split_scores -= left_counts * (split_scores[:, -1:] / total_counts)
    split_scores *= split_scores
    with np.errstate(divide="ignore", invalid="ignore"):
        split_scores /= count_products
    np.putmask(
        split_scores,
        count_products < min_leaf_size * (total_counts - min_leaf_size),
        -1,
    )

    node_idx = np.arange(len(hists))
    best_idx = split_scores.argmax(axis=1)
    feature, first_bin = np.divmod(best_idx, hists.shape[2])
    # Empty bins after the best bin give the same split, so put the threshold at their midpoint.
    last_bin = (
        left_counts.reshape(hists.shape)[node_idx, feature]
        <= left_counts[node_idx, best_idx, None]
    ).sum(axis=1) - 1
    return (
        feature,
        (first_bin + last_bin) // 2,
        left_sums[node_idx, best_idx],
        split_scores[node_idx, best_idx] * total_counts[:, 0],
    )
