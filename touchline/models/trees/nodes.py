"""Array-backed decision trees that map directly to a table with one row per tree."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.batches import CHUNK_SIZE, flatten_list_column, take_unchecked

LEAF = -1
TREE_SCHEMA = (
    "node array<bigint>, feature array<bigint>, threshold array<double>,"
    " value array<double>, gain array<double>"
)


@dataclass(frozen=True, eq=False)
class Trees:
    """Flat node arrays for one or more trees, ordered by tree and then by ascending ``node`` ID.

    Node n has children 2n and 2n + 1; a row goes to the right child if its feature value exceeds
    the threshold. ``sizes`` holds the node count of each tree.
    """

    sizes: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    @classmethod
    def single(cls, *columns: Sequence) -> "Trees":
        """Build one tree from its node IDs, features, thresholds, values and gains."""
        order = np.argsort(columns[0])
        dtypes = (np.int64, np.int64, float, float, float)
        arrays = (
            np.asarray(column, dtype)[order] for column, dtype in zip(columns, dtypes)
        )
        return cls(np.array([len(order)]), *arrays)

    @classmethod
    def joined(cls, ensembles: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees in ``ensembles``, preserving their order."""
        ensembles = ensembles or [cls(*np.zeros((3, 0), np.int64), *np.zeros((3, 0)))]
        return cls(
            *(
                np.concatenate([getattr(e, f.name) for e in ensembles])
                for f in fields(cls)
            )
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Trees":
        """Load trees from an Arrow table with the ``TREE_SCHEMA`` columns."""
        sizes = (
            table["node"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        )
        return cls(
            sizes, *(flatten_list_column(table, f.name) for f in fields(cls)[1:])
        )

    def to_arrow(self, **ids: np.ndarray | int) -> pa.Table:
        """Return one row per tree: the given bigint ID columns, followed by ``TREE_SCHEMA``."""
        offsets = np.append(0, self.sizes.cumsum()).astype(np.int32)
        names = [f.name for f in fields(self)[1:]]
        return pa.table(
            {name: np.full(len(self), values, np.int64) for name, values in ids.items()}
            | {
                name: pa.ListArray.from_arrays(offsets, getattr(self, name))
                for name in names
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per tree and a zero-based ``tree`` index."""
        return spark.createDataFrame(self.to_arrow(tree=np.arange(len(self))))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Trees":
        """Collect trees from a DataFrame produced by ``to_frame``."""
        return cls.from_arrow(df.toArrow().sort_by("tree"))

    def with_thresholds(self, bin_edges: np.ndarray) -> "Trees":
        """Return a copy with thresholds converted from bin indices to feature values."""
        is_split = self.feature != LEAF
        threshold = np.zeros(len(self.node))
        threshold[is_split] = bin_edges[
            self.feature[is_split], self.threshold[is_split].astype(int)
        ]
        return replace(self, threshold=threshold)

    def with_features(self, index_map: np.ndarray) -> "Trees":
        """Return a copy with each feature index f remapped to ``index_map[f]``."""
        return replace(
            self, feature=np.where(self.feature == LEAF, LEAF, index_map[self.feature])
        )

    def leaves(
        self, features: np.ndarray, tree_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return the node array index of the leaf that each row reaches in each selected tree."""
        roots, max_depth, left_child, feature_idx, threshold = self._routes
        leaf_idx = np.tile(roots[tree_slice], (len(features), 1))
        step = max(CHUNK_SIZE // max(leaf_idx.shape[1], 1), 1)
        for start in range(0, len(features), step):
            values = features[start : start + step].ravel()
            node_idx = leaf_idx[start : start + step]
            row_offsets = np.arange(len(node_idx))[:, None] * features.shape[1]
            for _ in range(max_depth):
                go_right = take_unchecked(
                    values, row_offsets + take_unchecked(feature_idx, node_idx)
                ) > take_unchecked(threshold, node_idx)
                np.add(take_unchecked(left_child, node_idx), go_right, out=node_idx)
        return leaf_idx

    def total(
        self, features: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Sum each row's leaf values over the trees from ``start`` to ``stop`` (exclusive)."""
        stop = len(self) if stop is None else min(stop, len(self))
        tree_batches = (slice(i, min(i + 64, stop)) for i in range(start, stop, 64))
        batch_sums = (
            take_unchecked(self.value, self.leaves(features, batch)).sum(axis=1)
            for batch in tree_batches
        )
        return sum(batch_sums, np.zeros(len(features)))

    @cached_property
    def _routes(self) -> tuple:
        """Root indices, maximum depth, and each node's left child, feature and threshold.

        Leaves point to themselves, so traversal can run the same number of steps for every row.
        """
        roots = self.sizes.cumsum() - self.sizes
        is_split = self.feature != LEAF
        prior_splits = is_split.cumsum() - is_split
        child_offsets = (
            np.repeat(roots - 2 * prior_splits[roots], self.sizes)
            + 2 * prior_splits
            + 1
        )
        left_child = np.where(is_split, child_offsets, np.arange(len(is_split)))
        max_depth = int(self.node.max()).bit_length() - 1
        return (
            roots,
            max_depth,
            left_child,
            self.feature.clip(0),
            np.where(is_split, self.threshold, np.inf),
        )
