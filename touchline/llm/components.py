"""Distributed connected components for graphs too large for a single machine."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from touchline.functions.batches import column_to_numpy
from touchline.llm.skew import skew_aware_join
from touchline.workspace import materialize

EDGES_SCHEMA = "node long, parent long"

# The number of edges a task buffers in memory at a time.
EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``links`` holds undirected ``(node, parent)`` edges and may contain duplicates. The smallest
    node of each component is omitted from the result.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star. Before each step, every task contracts its edges locally. A node's neighbours are only
    aggregated, never collected, so high-degree nodes do not overload a task.
    """
    for step in itertools.cycle((_large_star, _small_star)):
        links = _contract_edges(materialize(links), links_per_task)
        nodes = materialize(_compute_node_stats(links))
        if nodes.filter("lowest < member AND uses > 1").isEmpty():
            return links.withColumnRenamed("parent", "component")
        links = step(links, nodes)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left``/``right`` index pairs in place, labelling each set by its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed


def _contract_edges(links: DataFrame, links_per_task: int) -> DataFrame:
    """Contract edges within each task so they point to smaller nodes, preserving components."""

    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column_to_numpy(batch, name)
            for name in ("node", "parent")
            for batch in buffer
        ]
        nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        labels = np.arange(len(nodes))
        merge_labels(labels, *np.split(indices, 2))
        roots = nodes[labels]
        return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    n_partitions = max(math.ceil(links.count() / links_per_task), 1)
    return materialize(
        links.coalesce(n_partitions).mapInArrow(contract_partition, EDGES_SCHEMA)
    )


def _compute_node_stats(links: DataFrame) -> DataFrame:
    """Return each node (``member``), its degree, and the minimum of itself and its parents."""
    endpoints = links.select(explode(array("node", "parent")).alias("member"), "parent")
    return endpoints.groupBy("member").agg(
        count("*").alias("uses"), F.min("parent").alias("lowest")
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest parent."""
    joined = skew_aware_join(
        links.withColumnRenamed("parent", "member"), nodes, "member"
    )
    return joined.select("node", col("lowest").alias("parent")).distinct()


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's smallest parent."""
    joined = skew_aware_join(links.withColumnRenamed("node", "member"), nodes, "member")
    child = when(col("parent") == col("lowest"), col("member")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()
