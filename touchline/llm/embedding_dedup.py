"""Find near-duplicate embeddings as connected components of a thresholded NN-descent graph."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from touchline.functions.batches import column_to_numpy
from touchline.functions.columns import total
from touchline.functions.frames import union_by_name
from touchline.llm.batches import map_slices
from touchline.llm.components import connected_components
from touchline.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from touchline.llm.skew import skew_aware_join
from touchline.llm.vectors import deduplicate_embeddings, to_normalized_matrix
from touchline.workspace import materialize

# Vectors per side of each similarity matrix tile used to count links.
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class NearDuplicateResult:
    """Duplicate ``groups`` with one row per vector, and the link ``recall`` measured by the audit.

    ``recall`` is None if the audit sampled only part of the table and the sample contained no
    vector from a small group.
    """

    groups: DataFrame
    recall: float | None


def find_near_duplicates(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    block_rows: int = BLOCK_ROWS,
) -> NearDuplicateResult:
    """Link vectors whose cosine similarity, in double precision, is found to meet the threshold.

    ``groups`` contains ``vec_id``; ``n_links``, the number of other vectors directly linked to it;
    ``component_id``, the smallest id in its component; and ``kept``, whether the two ids are equal.

    Exact duplicates are collapsed to one vector for NN-descent and count as linked to each other.
    If a vector has more links than fit in a neighbour list, links are counted exactly for its whole
    component, so the list size limit does not truncate the counts.

    Null vectors, zero vectors and vectors with a null or non-finite element have no links. Short
    vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep their smallest
    vector. Empty input produces empty output. Extra columns are ignored.
    """
    is_nonzero = coalesce(exists("embedding", lambda value: value != 0), lit(False))
    deduped = materialize(
        deduplicate_embeddings(embeddings).withColumn(
            "vec_id", col("vec_id").cast("long")
        )
    )
    agg_exprs = F.min("vec_id").alias("id"), count("*").alias("copies")
    vectors = materialize(
        deduped.filter(is_nonzero).groupBy("embedding").agg(*agg_exprs)
    )
    dim = vectors.agg(F.max(size("embedding"))).first()[0] or 1

    graph = build_neighbour_graph(vectors, dim, config)
    components = connected_components(graph.bridges.toDF("node", "parent"))
    is_full = count("*") >= config.max_neighbours
    neighbour_counts = (
        graph.lists.filter(col("cosine") >= config.threshold)
        .groupBy("id")
        .agg(F.sum("copies").alias("listed"), is_full.alias("full"))
    )
    members = materialize(
        vectors.join(neighbour_counts, "id", "left")
        .filter("listed IS NOT NULL OR copies > 1")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    exact_counts = _count_links(members, dim, config.threshold, block_rows)
    assignments = members.join(exact_counts, "id", "left").select(
        "embedding",
        col("copies").alias("uses"),
        (coalesce("counted", "listed", lit(0)) + col("copies") - 1).alias("n_links"),
        col("component").alias("component_id"),
    )
    joined = skew_aware_join(
        deduped.filter(is_nonzero), materialize(assignments), "embedding", "left"
    )
    groups = union_by_name([joined, deduped.filter(~is_nonzero)]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    is_representative = col("vec_id") == col("component_id")
    return NearDuplicateResult(
        groups.withColumn("kept", is_representative), graph.recall
    )


def _count_links(
    members: DataFrame, dim: int, threshold: float, block_rows: int
) -> DataFrame:
    """Count each vector's linked rows as ``counted``, for components with a full neighbour list.

    Vectors within half the threshold angle of a chosen centre form the component's core. They are
    guaranteed to link to each other, which avoids pairwise comparisons within large clusters of
    near-duplicates. Other pairs are compared in bounded tiles that return counts rather than pairs.
    """
    centre = F.min(when(col("full"), struct("id", "embedding")))["embedding"].alias(
        "centre"
    )
    dense_components = (
        members.groupBy("component").agg(count("*").alias("uses"), centre).dropna()
    )
    core_threshold = math.sqrt((1 + threshold) / 2) + 1e-9

    def is_in_core(pairs: pa.StructArray) -> pa.Array:
        vectors, centres = (to_normalized_matrix(side, dim) for side in pairs.flatten())
        return pa.array((vectors * centres).sum(axis=1) >= core_threshold)

    def count_tile_links(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        left, right = (
            to_normalized_matrix(side["embedding"], dim)
            for side in (queries, candidates)
        )
        is_distinct = column_to_numpy(queries, "id")[:, None] != column_to_numpy(
            candidates, "id"
        )
        counts = ((left @ right.T >= threshold) & is_distinct) @ column_to_numpy(
            candidates, "copies"
        )
        return pa.table({"id": queries["id"], "counted": counts})

    core_flag = map_slices(struct("embedding", "centre"), is_in_core, pa.bool_()).alias(
        "core"
    )
    dense_members = skew_aware_join(members, materialize(dense_components), "component")
    dense_members = materialize(
        dense_members.select("component", "id", "copies", "embedding", core_flag)
    )
    block_counts = dense_members.groupBy("component").agg(
        count("*").alias("uses"),
        total(when(col("core"), col("copies"))).alias("core_rows"),
        ceil(count_if("core") / block_rows).alias("core_blocks"),
        ceil(count_if(~col("core")) / block_rows).alias("rim_blocks"),
    )
    with_block_counts = skew_aware_join(
        dense_members, materialize(block_counts), "component"
    )

    def group_by_tile(block_col: str, paired_block_col: str) -> GroupedData:
        """Group vectors by tile. Core blocks (id < 0) pair only with non-core blocks (id >= 0)."""
        id_hash, is_core = xxhash64("id"), col("core")
        core_block = -1 - pmod(id_hash, "core_blocks")
        non_core_block = pmod(id_hash, "rim_blocks")
        block = when(is_core, core_block).otherwise(non_core_block)
        first_block = when(is_core, 0).otherwise(-col("core_blocks"))
        paired_block = explode(sequence(first_block, col("rim_blocks") - 1))
        fields = (
            col(name).alias(name) for name in ("component", "id", "copies", "embedding")
        )
        to_compare = with_block_counts.filter("rim_blocks > 0")
        tiled = to_compare.select(
            *fields, block.alias(block_col), paired_block.alias(paired_block_col)
        )
        return tiled.groupBy("component", "row", "column")

    cogrouped = group_by_tile("row", "column").cogroup(group_by_tile("column", "row"))
    tile_counts = cogrouped.applyInArrow(count_tile_links, "id long, counted long")
    core_counts = with_block_counts.filter("core").select(
        "id", col("core_rows") - col("copies")
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("id")
        .agg(F.sum("counted").alias("counted"))
    )
