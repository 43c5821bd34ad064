"""Exact top-k search over embeddings, with a KD-tree per shard.

Rows are hash-partitioned by id, so shards stay balanced even when many vectors are similar. Query
blocks search the shards in rounds of increasing size. Each query's current kth-best score is used
as a lower bound in the next round to prune bounding boxes, starting at the root.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from touchline.functions.batches import column_to_numpy
from touchline.functions.frames import create_local_dataframe
from touchline.llm.kd_tree import INNER_PRODUCT, Metric, Node, build_tree, search_tree
from touchline.llm.vectors import deduplicate_embeddings, to_padded_matrix
from touchline.operators.ordering import top_n_per_group
from touchline.workspace import materialize

# Vector components per shard and per query block, sized to keep task memory in the tens of MB.
SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 19
LEAF_SIZE = 128
ROUND_GROWTH_FACTOR = 16

# Below this squared norm, integer inner products and squared distances cannot overflow a long.
_MAX_INTEGER_SQUARE = 2.0**60


@dataclass(frozen=True)
class KdIndex:
    """Sharded KD-tree index over vectors of up to ``width`` dimensions, with one row per node."""

    nodes: DataFrame
    shards: int
    width: int
    number_type: str


def build_index(
    embeddings: DataFrame, shard_values: int = SHARD_VALUES, leaf_size: int = LEAF_SIZE
) -> KdIndex:
    """Index all valid embeddings. Integer vectors are scored exactly as longs, others as doubles.

    Rows are skipped if the id or vector is null, a component is null or non-finite, or an integer
    vector's norm is large enough (2^30) for scores to overflow. Duplicate ids keep their smallest
    vector, and short vectors are zero-padded. Other columns are ignored.
    """
    number_type = _infer_numeric_type(embeddings)
    valid_df = _prepare_embeddings(embeddings, number_type)
    num_rows, width = _get_shape(valid_df)
    num_shards = max(math.ceil(num_rows * width / shard_values), 1)

    def index_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        points = to_padded_matrix(shard["embedding"], width, number_type)
        tree = build_tree(column_to_numpy(shard, "vec_id"), points, leaf_size)
        fields = zip(Node._fields, zip(*tree.values()))
        columns = {
            name: [values.ravel() for values in arrays] for name, arrays in fields
        }
        return pa.table(
            {"shard": pa.repeat(key[0], len(tree)), "number": list(tree), **columns}
        )

    array_type = f"array<{number_type}>"
    schema = f"shard int, number long, low {array_type}, high {array_type}, ids array<long>, points {array_type}"
    nodes_df = valid_df.groupBy(
        _hash_bucket("vec_id", num_shards).alias("shard")
    ).applyInArrow(index_shard, schema)
    return KdIndex(materialize(nodes_df), num_shards, width, number_type)


def search(
    index: KdIndex,
    queries: DataFrame,
    k: int,
    metric: Metric = INNER_PRODUCT,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k.

    ``queries`` is a DataFrame of embeddings, validated and deduplicated as in ``build_index``. A
    query never matches its own id, and ties go to the smaller id. If there are fewer than k
    candidates, all are returned. The result is empty if the queries or the index are empty.
    """
    if index.number_type == "long" and _infer_numeric_type(queries) != "long":
        raise ValueError("an index of integer vectors needs integer queries")
    valid_df = _prepare_embeddings(queries, index.number_type).withColumnRenamed(
        "vec_id", "query_id"
    )
    num_queries, width = _get_shape(valid_df)
    index_width = index.width
    number_type = index.number_type
    width = max(width, index_width)
    num_blocks = max(math.ceil(num_queries * width / block_values), 1)
    min_score = -(2**63 - 1) if number_type == "long" else -math.inf

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        vectors = to_padded_matrix(block["embedding"], width, number_type)
        ids = column_to_numpy(block, "query_id")
        bounds = column_to_numpy(block, "floor")
        tree = dict(_read_nodes(shard, index_width, width))
        hits = (
            search_tree(tree, ids, vectors, bounds, k, metric)
            if tree
            else (ids, ids, bounds)
        )
        return pa.table(hits, ["query_id", "vec_id", "score"]).slice(
            0, None if tree else 0
        )

    schema = f"query_id long, vec_id long, score {number_type}"
    top_k_df = create_local_dataframe(queries.sparkSession, [], f"{schema}, rank int")
    for first, last in _iter_shard_rounds(index.shards):
        kth_scores = top_k_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        bounded_df = valid_df.join(kth_scores, "query_id", "left")
        bounded_df = bounded_df.withColumn("floor", coalesce("floor", lit(min_score)))
        nodes_df = index.nodes.filter(col("shard").between(first, last))
        cogrouped = _group_by_shard_and_block(
            bounded_df,
            _explode_range(first, last),
            _hash_bucket("query_id", num_blocks),
        ).cogroup(
            _group_by_shard_and_block(
                nodes_df, col("shard"), _explode_range(0, num_blocks - 1)
            )
        )
        hits_df = cogrouped.applyInArrow(search_shard, schema).unionByName(
            top_k_df.drop("rank")
        )
        top_k_df = materialize(
            top_n_per_group(hits_df, ["query_id"], [desc("score"), "vec_id"], k)
        )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _infer_numeric_type(embeddings: DataFrame) -> str:
    is_integral = isinstance(
        embeddings.schema["embedding"].dataType.elementType, IntegralType
    )
    return "long" if is_integral else "double"


def _prepare_embeddings(embeddings: DataFrame, number_type: str) -> DataFrame:
    valid_df = deduplicate_embeddings(embeddings).dropna()
    if number_type == "long":
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        valid_df = valid_df.filter(squared_norm < _MAX_INTEGER_SQUARE)
    return materialize(valid_df.withColumn("vec_id", col("vec_id").cast("long")))


def _get_shape(df: DataFrame) -> tuple[int, int]:
    return df.agg(count("*"), greatest(F.max(size("embedding")), lit(1))).first()


def _iter_shard_rounds(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive shard range for each search round."""
    first, end = 0, 1
    while first < num_shards:
        yield first, min(end, num_shards) - 1
        first, end = end, end * ROUND_GROWTH_FACTOR


def _hash_bucket(id_col: str, num_buckets: int) -> Column:
    return pmod(xxhash64(id_col), num_buckets).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _group_by_shard_and_block(
    df: DataFrame, shard: Column, block: Column
) -> GroupedData:
    return (
        df.withColumn("shard", shard)
        .withColumn("block", block)
        .groupBy("shard", "block")
    )


def _read_nodes(
    shard: pa.Table, index_width: int, width: int
) -> Iterator[tuple[int, Node]]:
    """Yield a shard's (id, node) pairs, zero-padded if the queries are wider than the index."""

    def to_matrix(values: pa.ListScalar) -> np.ndarray:
        matrix = values.values.to_numpy().reshape(-1, index_width)
        return np.pad(matrix, ((0, 0), (0, width - index_width)))

    for node_id, low, high, ids, points in zip(
        *shard.select(["number", *Node._fields]).columns
    ):
        bounding_box = to_matrix(low)[0], to_matrix(high)[0]
        yield node_id.as_py(), Node(
            *bounding_box, ids.values.to_numpy(), to_matrix(points)
        )
