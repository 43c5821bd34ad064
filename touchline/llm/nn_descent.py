"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialised by random hyperplane partitioning. Each iteration then compares
neighbours of neighbours and keeps the most similar. A link is a pair whose cosine similarity meets
the threshold, and a list that fills up with links doubles in capacity. Iteration stops when the
link count converges and an exact audit of a sample confirms the recall.
"""

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    desc_nulls_first,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from touchline.functions.batches import (
    column_to_numpy,
    matrix_to_list_array,
    sum_over_batches,
)
from touchline.functions.columns import total
from touchline.functions.frames import create_local_dataframe
from touchline.llm.batches import slice_batches, slice_on_group_boundaries
from touchline.llm.components import merge_labels
from touchline.llm.skew import find_hot_keys
from touchline.llm.vectors import to_normalized_matrix
from touchline.operators.ordering import top_n_per_group
from touchline.workspace import materialize

_CANDIDATES_SCHEMA = "id long, neighbour long, copies long, cosine double"
_AUDIT_BATCH_ROWS = 1024

# Maximum tree depth at which the configured number of ``trees`` is sufficient.
_SHALLOW_BITS = 4


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors are linked at a cosine similarity of ``threshold`` or more.

    Neighbour lists start with a capacity of ``neighbours`` and double up to ``max_neighbours``.
    They are initialised from random partitions into leaves of about ``leaf_size`` vectors:
    ``trees`` partitions on a small table, more on a large one. The same number of new trees is
    added in every iteration that starts without a confirmed ``min_recall``.

    The recall audit samples ``audit_vectors`` at a time, up to ``audit_draws`` times, until
    ``audit_sparse`` of them have links but too few to fill a list.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 12
    leaf_size: int = 64
    min_steps: int = 2
    max_steps: int = 12
    audit_vectors: int = 2048
    min_recall: float = 0.98
    seed: int = 0
    audit_sparse: int = 256
    audit_draws: int = 64

    def trees_at(self, bits: int) -> int:
        """Return how many trees of ``bits`` hyperplanes make a pair at the threshold collide as
        often as in ``trees`` shallow trees. A hyperplane separates two vectors with probability
        angle / pi."""
        collision_prob = 1 - math.acos(min(max(self.threshold, 0), 1)) / math.pi
        return math.ceil(self.trees / collision_prob ** max(bits - _SHALLOW_BITS, 0))


@dataclass(frozen=True)
class NeighbourGraph:
    """The NN-descent result and its audited ``recall``, which is None if unknown.

    ``lists`` has ``id``, ``neighbour``, the neighbour's ``copies`` and the pair's ``cosine``.
    ``bridges`` has ``id`` and ``neighbour``. Its edges preserve the connected components of all
    discovered links, including those dropped because a neighbour list was full.
    """

    lists: DataFrame
    bridges: DataFrame
    recall: float | None


def build_neighbour_graph(
    vectors: DataFrame, dim: int, config: NNDescentConfig
) -> NeighbourGraph:
    """Build the graph from materialized, non-zero vectors (``id``, ``embedding``, ``copies``)."""
    audit = _RecallAudit(vectors, dim, config)
    bits = max(math.ceil(math.log2(max(vectors.count(), 1) / config.leaf_size)), 0)

    def build_leaf_buckets(step: int) -> DataFrame:
        assignments = _assign_random_leaves(vectors, audit.centre, bits, step, config)
        return assignments.withColumn("floor", lit(-math.inf))

    graph = _keep_top_neighbours(
        _generate_candidates(build_leaf_buckets(0), dim, config), config
    )
    links, _, recall = audit.measure(graph)
    for step in range(1, config.max_steps + 1):
        vectors_with_thresholds = vectors.join(
            _compute_entry_thresholds(graph, config), "id"
        )
        buckets = _sample_neighbourhoods(graph, step, config).join(
            vectors_with_thresholds, "id"
        )
        if recall < config.min_recall or not audit.conclusive:
            buckets = buckets.unionByName(build_leaf_buckets(step))
        graph = _keep_top_neighbours(
            graph.unionByName(_generate_candidates(buckets, dim, config)), config
        )
        previous_links, (links, unsaturated_links, recall) = links, audit.measure(graph)
        # Only lists below capacity can gain links, so measure convergence against those alone.
        converged = (
            step >= config.min_steps
            and links - previous_links <= unsaturated_links // 1000
        )
        if converged and recall >= config.min_recall:
            break
    if recall < config.min_recall:
        warnings.warn(f"the descent ended with a recall of {recall:.3f}", stacklevel=2)
    if not audit.conclusive:
        message = f"recall is unconfirmed: the audit met {audit.sparse} vectors with few links"
        warnings.warn(message, stacklevel=2)
    bridges = graph.filter("cosine IS NULL").select("id", "neighbour")
    is_recall_known = audit.conclusive or audit.sparse > 0
    return NeighbourGraph(
        graph.filter("cosine IS NOT NULL"), bridges, recall if is_recall_known else None
    )


class _RecallAudit:
    """Estimates recall from a bounded sample whose links are counted exactly against all vectors.

    ``sparse`` counts the sampled vectors that have links, but too few to fill a list. The audit is
    ``conclusive`` if it has sampled enough of those, or has covered every vector.
    """

    def __init__(self, vectors: DataFrame, dim: int, config: NNDescentConfig):
        self.sparse = 0
        self.conclusive = False
        self.centre = np.zeros(dim)
        self._settings, self._due = config, {}
        for sample_index, sample in zip(
            range(config.audit_draws), _iter_audit_samples(vectors, config)
        ):
            if len(sample):
                ids = column_to_numpy(sample, "id")
                unit_vectors = to_normalized_matrix(sample["embedding"], dim)
                counts = _count_exact_links(
                    vectors, ids, unit_vectors, config.threshold
                )
                expected = np.minimum(counts, config.max_neighbours)
                self._due.update(
                    zip(ids[expected > 0].tolist(), expected[expected > 0].tolist())
                )
                self.sparse += int(
                    np.count_nonzero(
                        (expected > 0) & (expected < config.max_neighbours)
                    )
                )
                if sample_index == 0:
                    self.centre = unit_vectors.mean(axis=0)
            if self.sparse >= config.audit_sparse or len(sample) < config.audit_vectors:
                self.conclusive = True
                break

    def measure(self, graph: DataFrame) -> tuple[int, int, float]:
        """Return the total link count, the link count of lists that are not full, and the recall.

        Recall is the mean fraction of a sampled vector's expected links found in its list. It is
        averaged separately for sparsely linked vectors and the rest, and the lower mean is
        returned, so large clusters of duplicates cannot mask missed pairs.
        """
        max_neighbours = self._settings.max_neighbours
        expected_counts = create_local_dataframe(
            graph.sparkSession, self._due.items(), "id long, due double"
        )
        link_counts = (
            graph.filter(col("cosine") >= self._settings.threshold)
            .groupBy("id")
            .count()
        )
        count = col("count")
        vector_recall = col("count") / col("due")
        aggregations = (
            total(count),
            total(when(count < max_neighbours, count)),
            total(when(col("due") < max_neighbours, vector_recall)),
            total(when(col("due") == max_neighbours, vector_recall)),
        )
        links, unsaturated_links, *recall_sums = (
            link_counts.join(broadcast(expected_counts), "id", "left")
            .agg(*aggregations)
            .first()
        )
        group_sizes = self.sparse, len(self._due) - self.sparse
        mean_recalls = (
            recall_sum / size
            for recall_sum, size in zip(recall_sums, group_sizes)
            if size
        )
        return links, unsaturated_links, min(mean_recalls, default=1.0)


def _iter_audit_samples(
    vectors: DataFrame, config: NNDescentConfig
) -> Iterator[pa.Table]:
    """Yield all vectors in random order, ``audit_vectors`` at a time; the last batch is smaller."""
    hashed = vectors.select(
        xxhash64("id", lit(config.seed)).alias("lot"), "id", "embedding"
    )
    remaining = hashed
    while True:
        sample = remaining.orderBy("lot", "id").limit(config.audit_vectors).toArrow()
        yield sample
        if len(sample) < config.audit_vectors:
            return
        last_hash = sample["lot"][-1].as_py()
        last_id = sample["id"][-1].as_py()
        remaining = hashed.filter(
            (col("lot") > last_hash)
            | ((col("lot") == last_hash) & (col("id") > last_id))
        )


def _count_exact_links(
    vectors: DataFrame, ids: np.ndarray, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Count by brute force the other vectors linked to each of the sampled ``unit_vectors``."""

    def count_links(batch: pa.RecordBatch) -> list[np.ndarray]:
        counts = np.zeros(len(ids))
        for start in range(0, len(batch), _AUDIT_BATCH_ROWS):
            rows = batch.slice(start, _AUDIT_BATCH_ROWS)
            is_similar = (
                unit_vectors
                @ to_normalized_matrix(rows["embedding"], unit_vectors.shape[1]).T
                >= threshold
            )
            counts += (is_similar & (ids[:, None] != column_to_numpy(rows, "id"))).sum(
                axis=1
            )
        return [counts]

    return sum_over_batches(vectors, count_links, [len(ids)])[0]


def _assign_random_leaves(
    vectors: DataFrame,
    centroid: np.ndarray,
    bits: int,
    step: int,
    config: NNDescentConfig,
) -> DataFrame:
    """Assign each vector to one bucket (``meeting``) per tree using ``bits`` random hyperplanes."""
    num_trees = config.trees_at(bits)
    hyperplanes = np.random.default_rng([config.seed, step]).normal(
        size=(len(centroid), num_trees * bits)
    )

    def add_leaf_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sign_bits = (
                to_normalized_matrix(batch["embedding"], len(centroid)) - centroid
            ) @ hyperplanes > 0
            codes = sign_bits.reshape(len(batch), num_trees, bits) @ (
                1 << np.arange(bits)
            )
            yield batch.append_column(
                "leaf", matrix_to_list_array(codes * num_trees + np.arange(num_trees))
            )

    hashed = vectors.mapInArrow(
        add_leaf_ids, f"{vectors.schema.toDDL()}, leaf array<long>"
    )
    assignments = materialize(hashed).withColumn("leaf", explode("leaf"))
    # Salt oversized leaves to split them into several buckets, differently in each tree.
    max_leaf_size = 2 * config.leaf_size
    salt = pmod(xxhash64("id", "leaf", lit(step)), ceil(col("count") / max_leaf_size))
    with_hot_key_counts = assignments.join(
        find_hot_keys(assignments, "leaf", max_leaf_size), "leaf", "left"
    )
    return with_hot_key_counts.select(
        *vectors.columns, xxhash64("leaf", salt).alias("meeting")
    )


def _sample_neighbourhoods(
    graph: DataFrame, step: int, config: NNDescentConfig
) -> DataFrame:
    """Sample the ids of each vector's forward and reverse neighbours into a bucket (``meeting``).

    Neighbours are resampled in every iteration, and the bucket size is bounded even for hubs.
    """
    forward, reverse = (
        struct(col(src_col).alias("meeting"), col(dst_col).alias("id"))
        for src_col, dst_col in (("id", "neighbour"), ("neighbour", "id"))
    )
    edges = graph.filter("cosine IS NOT NULL").select(inline(array(forward, reverse)))
    sort_key = xxhash64("meeting", "id", lit(step), lit(config.seed))
    sampled = top_n_per_group(
        edges, ["meeting"], [sort_key, "id"], 2 * config.neighbours
    )
    return sampled.select("meeting", "id").distinct()


def _compute_entry_thresholds(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Compute the cosine a non-link candidate must exceed to enter each ``id``'s neighbour list."""
    min_cosine = when(F.count("cosine") >= config.neighbours, F.min("cosine"))
    return graph.groupBy("id").agg(min_cosine.otherwise(-math.inf).alias("floor"))


def _generate_candidates(
    buckets: DataFrame, dim: int, config: NNDescentConfig
) -> DataFrame:
    """Generate neighbour candidates by comparing all pairs within each bucket.

    Per bucket, a vector gets up to ``max_neighbours`` links and a few top candidates above its
    entry threshold (``floor``). Rows with a null cosine are bridges, at most one per vector per
    batch of buckets.
    """
    threshold = config.threshold
    top_k = config.neighbours // 2
    max_neighbours = config.max_neighbours

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, bucket_starts, _, bucket_sizes = np.unique_all(
            column_to_numpy(batch, "meeting")
        )
        ids, first_indices, row_to_vector, _ = np.unique_all(
            column_to_numpy(batch, "id")
        )
        unique_rows = batch.take(first_indices)
        unit_vectors = to_normalized_matrix(unique_rows["embedding"], dim)
        labels = np.arange(len(ids))
        copies = column_to_numpy(unique_rows, "copies")
        entry_thresholds = column_to_numpy(unique_rows, "floor")

        def build_edge_batch(
            src: np.ndarray, dst: np.ndarray, cosines: Sequence
        ) -> pa.RecordBatch:
            columns = [ids[src], ids[dst], copies[dst], cosines]
            return pa.record_batch(columns, ["id", "neighbour", "copies", "cosine"])

        for size in np.unique(bucket_sizes[bucket_sizes > 1]):
            members = row_to_vector[
                bucket_starts[bucket_sizes == size, None] + np.arange(size)
            ]
            member_vectors = unit_vectors[members]
            cosines = member_vectors @ member_vectors.mT
            cosines[members[:, :, None] == members[:, None, :]] = -np.inf
            bucket, src, dst = np.nonzero(cosines >= threshold)
            merge_labels(labels, members[bucket, src], members[bucket, dst])
            top_indices = np.argsort(-cosines, kind="stable")[
                ..., : min(size - 1, max_neighbours)
            ]
            top_cosines = np.take_along_axis(cosines, top_indices, axis=2)
            improves_list = (top_cosines > entry_thresholds[members, None]) & (
                np.arange(top_cosines.shape[2]) < max(top_k, 1)
            )
            is_candidate = (top_cosines >= threshold) | improves_list
            bucket, src, _ = np.nonzero(is_candidate)
            yield build_edge_batch(
                members[bucket, src],
                members[bucket, top_indices[is_candidate]],
                top_cosines[is_candidate],
            )
        non_roots = np.flatnonzero(labels != np.arange(len(ids)))
        yield build_edge_batch(
            non_roots, labels[non_roots], pa.nulls(len(non_roots), pa.float64())
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_on_group_boundaries(batches, "meeting"):
            yield pa.concat_batches(list(process_batch(batch)))

    partitioned = buckets.repartition("meeting").sortWithinPartitions("meeting", "id")
    return partitioned.mapInArrow(process_partition, _CANDIDATES_SCHEMA)


def _keep_top_neighbours(candidates: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Keep each vector's top neighbours and all bridges.

    A list's capacity doubles until it exceeds the vector's link count, up to ``max_neighbours``.
    """
    is_bridge = isnull("cosine")
    id_window = Window.partitionBy("id")
    max_neighbours = config.max_neighbours
    pairs = candidates.groupBy(
        "id", "neighbour", "copies", is_bridge.alias("is_bridge")
    )
    deduplicated = pairs.agg(F.max("cosine").alias("cosine"))
    # A vector's bridges all share rank 1, so Spark can prune a hub's candidates before the shuffle.
    rank_window = id_window.orderBy(
        desc_nulls_first("cosine"), when(~is_bridge, col("neighbour"))
    )
    ranked = deduplicated.withColumn("rank", dense_rank().over(rank_window)).filter(
        f"rank <= {max_neighbours + 1}"
    )

    link_count = count_if(col("cosine") >= config.threshold).over(id_window)
    doublings = greatest(ceil(log2((link_count + 1) / config.neighbours)), lit(0))
    capacity = least(config.neighbours * F.pow(2, doublings), lit(max_neighbours))
    last_rank = capacity + F.max(is_bridge.cast("int")).over(id_window)
    top_neighbours = ranked.withColumn("last_rank", last_rank).filter(
        "rank <= last_rank"
    )
    return materialize(top_neighbours.select(*candidates.columns))
