"""Quantile binning that encodes each feature value as a one-byte bin index."""

import numpy as np

# Relative offset of an edge from its quantile, so values differing only by rounding share a bin.
_BIN_EDGE_MARGIN = 1e-12


def compute_bin_edges(matrix: np.ndarray, num_bins: int) -> np.ndarray:
    """Return ascending equal-frequency bin edges for each feature, padded with infinity.

    A value that spans several quantiles also gets an edge just below it, giving it its own bin.
    """
    num_bins = min(num_bins, len(matrix))
    ranks = np.arange(1, num_bins) * len(matrix) // num_bins - 1
    edges = np.full((matrix.shape[1], num_bins), np.inf)
    for row, values in zip(edges, matrix.T):
        quantiles, counts = np.unique(np.sort(values)[ranks], return_counts=True)
        margins = _BIN_EDGE_MARGIN * np.abs(quantiles)
        lower_edges = np.nextafter(quantiles - margins, -np.inf)
        feature_edges = np.union1d(quantiles + margins, lower_edges[counts > 1])
        row[: len(feature_edges)] = feature_edges
    return edges


def assign_bins(matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index (the number of edges below it), with one row per feature."""
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, matrix.T)], dtype=np.uint8
    )
