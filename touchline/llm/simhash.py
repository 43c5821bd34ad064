"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit
blocks, so fingerprints are bucketed by block value and compared only within a bucket. Oversized
buckets are split recursively on their unused bits. This finds every near-duplicate pair and keeps
bucket sizes bounded regardless of skew.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit, size

from touchline.functions.batches import CHUNK_SIZE
from touchline.functions.columns import array_sql
from touchline.functions.frames import union_by_name
from touchline.llm.batches import list_lengths, map_slices, slice_batches
from touchline.llm.components import EDGES_SCHEMA, connected_components, merge_labels
from touchline.llm.documents import document_key, with_document_key, text_or_empty
from touchline.llm.skew import find_hot_keys, skew_aware_join
from touchline.operators.joins import broadcast_if_small
from touchline.operators.ordering import top_n_per_group
from touchline.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Maximum number of distinct fingerprints compared pairwise in one bucket.
BUCKET_SIZE = 1024


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes, counting duplicates. Text
    with fewer words forms a single shingle. Returns 0 for null text or text with no words.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), CHUNK_SIZE):
            bits = np.unpackbits(hashes[start : start + CHUNK_SIZE].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_simhash, texts.to_pylist()), pa.int64())

    return map_slices(text_or_empty(text).cast("binary"), fingerprint_batch, pa.int64())


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and the ``first`` document in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    The first document has the smallest id, with null ids last and ties broken by text hash. Null
    and empty texts are grouped like any other, and text is never truncated. There is one output row
    per input row, including duplicates, so empty input gives empty output. Columns other than
    ``doc_id`` and ``text`` are ignored and cannot cause name collisions.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(documents.select(document_key(), fingerprint_col))
    fingerprint_aggs = count("*").alias("uses"), F.min("document").alias("first")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(*fingerprint_aggs)
    )

    buckets_df = _build_buckets(
        distinct_df.select("fingerprint"), max_distance, bucket_size
    )
    components = connected_components(_link_near_duplicates(buckets_df, max_distance))
    labelled_df = materialize(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", coalesce("component", "fingerprint"))
        .withColumnRenamed("uses", "copies")
    )
    group_aggs = count("*").alias("uses"), F.min("first").alias("group_first")
    groups_df = materialize(
        labelled_df.groupBy("component").agg(*group_aggs).filter("uses > 1")
    )
    first_docs_df = skew_aware_join(labelled_df, groups_df, "component", "left").select(
        "fingerprint",
        col("copies").alias("uses"),
        coalesce("group_first", "first").alias("first"),
    )
    result_df = skew_aware_join(
        fingerprints_df, materialize(first_docs_df), "fingerprint"
    )
    return result_df.select("document", "fingerprint", "first")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The group's first document is kept. If it appears in multiple rows, only one is retained.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups_df.groupBy("document", (col("document") == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_keys.count())
    keyed_df = with_document_key(documents)
    unique_df = keyed_df.join(duplicate_keys, "document", "anti")
    duplicates_df = keyed_df.join(duplicate_keys.filter("stays"), "document", "semi")
    deduplicated_df = top_n_per_group(
        duplicates_df, ["document"], [col("row").cast("string")], 1
    )
    return unique_df.select("row").union(deduplicated_df.select("row")).select("row.*")


def _build_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build size-bounded ``members`` arrays so every near-duplicate pair shares at least one."""
    # A bucket larger than 2**max_distance varies in more than max_distance unmasked bits, so
    # splitting it gives every block at least one bit.
    bucket_size = max(bucket_size, 2**max_distance)
    pending, masks, completed = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        map_args = ", ".join(
            f"{mask}L, {_expand_masks_sql(mask, max_distance + 1)}" for mask in masks
        )
        bucketed = pending.withColumn(
            "mask", expr(f"explode(map({map_args})[mask])")
        ).selectExpr(
            "fingerprint", "struct(mask, fingerprint & mask AS value) AS bucket"
        )
        oversized = find_hot_keys(bucketed, "bucket", bucket_size)
        completed.append(bucketed.join(oversized, "bucket", "anti"))
        masks = [
            row.mask for row in oversized.select("bucket.mask").distinct().collect()
        ]
        if masks:
            to_split = bucketed.join(oversized, "bucket", "semi").select(
                "fingerprint", "bucket.mask"
            )
            pending = materialize(to_split.distinct())
    buckets_df = (
        union_by_name(completed)
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return buckets_df.filter(size("members") > 1).select("members")


def _expand_masks_sql(mask: int, num_blocks: int) -> str:
    """Build a SQL array of masks, each extending ``mask`` with an even share of its unset bits."""
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    unset_bits = [bit for bit in bits if not mask & bit]
    return array_sql(
        f"{mask | sum(unset_bits[block::num_blocks])}L" for block in range(num_blocks)
    )


def _link_near_duplicates(buckets_df: DataFrame, max_distance: int) -> DataFrame:
    """Connect near duplicates in each bucket, emitting at most one edge per member, not pair."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in slice_batches(batch.column("members") for batch in batches):
            members = buckets.flatten().to_numpy()
            lengths = list_lengths(buckets)
            bucket_ends = np.repeat(np.cumsum(lengths), lengths)
            labels = np.arange(len(members))
            indices = np.arange(len(members))
            for offset in range(1, lengths.max()):
                indices = indices[indices + offset < bucket_ends[indices]]
                diff_bits = (members[indices] ^ members[indices + offset]).view(
                    np.uint64
                )
                matches = indices[np.bitwise_count(diff_bits) <= max_distance]
                merge_labels(labels, matches, matches + offset)
            parents = members[labels]
            yield pa.record_batch({"node": members, "parent": parents}).filter(
                members != parents
            )

    return buckets_df.mapInArrow(build_edges, EDGES_SCHEMA)
