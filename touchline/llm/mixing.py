"""Mix sources to target weights by systematic sampling, using only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from touchline.functions.columns import ratio_or_zero, total
from touchline.llm.documents import document_key, with_document_key, word_count
from touchline.llm.skew import skew_aware_join
from touchline.operators.joins import broadcast_if_small
from touchline.operators.ordering import with_running_totals
from touchline.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_EPOCHS = 3

# Expected copies are summed as decimals, so sums are exact and do not depend on partitioning.
_DECIMAL_TYPE = "decimal(32, 15)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name; the key None matches the null source."""
    map_args = [
        lit(item) for pair in weights.items() if pair[0] is not None for item in pair
    ]
    named_weight = try_element_at(
        create_map(*map_args).cast("map<string, double>"), col("source")
    )
    null_source_weight = when(isnull("source"), weights.get(None))
    return lambda sources: sources.withColumn(
        "weight", coalesce(named_weight, null_source_weight, lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumn("sources", lit(1))
        ranked = with_running_totals(
            counted, [], [asc_nulls_last("source")], ["sources"]
        )
        weight = lit(list(map(float, weights)))[
            (col("sources_through") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``budget`` times the total word count is allocated to the sources by weight. Each ``target`` is
    capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed by weight
    until no target exceeds its cap. Within a source, a seeded offset is added to the running total
    of expected copies, and a document is sampled once for each integer boundary it crosses.
    Documents are ordered by ``size``, so the sampled word count differs from the target by less
    than the source's longest document.

    Null ids and the null source are treated as ordinary values. Null and empty texts have size 0,
    texts are never truncated, and a source with no words or zero weight contributes nothing.
    Duplicate rows form one ``document`` whose size is their combined word count. Ties on size are
    broken by a seeded hash, so the plan is deterministic. Empty input produces an empty plan, and
    columns other than ``doc_id``, ``text`` and ``source`` are ignored, whatever their names.
    """
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(
        documents.groupBy(document_key(), struct("source").alias("group")).agg(
            F.sum(word_count("text")).alias("size")
        )
    )
    aggregations = F.sum("size").alias("source_size"), count("*").alias("uses")
    source_sizes = doc_sizes.groupBy("group").agg(*aggregations)
    sources = materialize(
        weight_fn(source_sizes.withColumn("source", col("group.source")))
    )
    targets = sources.withColumn(
        "target", _compute_target_words(sources, budget, max_epochs)
    )

    sampling_rate = least(ratio_or_zero("target", "source_size"), lit(max_epochs))
    doc_rates = skew_aware_join(doc_sizes, targets, "group").withColumns(
        {
            "expected": sampling_rate.cast(_DECIMAL_TYPE),
            "lot": xxhash64("document", lit(seed)),
        }
    )
    running_totals = with_running_totals(
        doc_rates, ["source"], ["size", "lot", "document"], ["expected"]
    )
    offset = (pmod(xxhash64("source", lit(seed)), 1 << 40) / (1 << 40)).cast(
        _DECIMAL_TYPE
    )
    cumulative = col("expected_through").cast(_DECIMAL_TYPE) + offset
    copies = floor(cumulative) - floor(cumulative - col("expected").cast(_DECIMAL_TYPE))
    return running_totals.select(
        "document",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row unchanged, as many times as the ``plan_mix`` result specifies."""
    # Hash the source name so the row count bounds the size of the broadcast.
    copy_counts = plan.select("document", xxhash64("source").alias("source"), "copies")
    sampled_docs = materialize(copy_counts.filter("copies > 0"))
    keyed_rows = with_document_key(documents).withColumn(
        "source", xxhash64("row.source")
    )
    sampled_rows = keyed_rows.join(
        broadcast_if_small(sampled_docs, sampled_docs.count()), ["document", "source"]
    )
    return sampled_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _compute_target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target word count: its weight times a shared scale, up to its cap."""
    max_words = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_words = total("source_size") * float(budget) - total(
            when(is_capped, max_words)
        )
        next_scale = sources.agg(
            ratio_or_zero(remaining_words, total(when(~is_capped, weight)))
        ).first()[0]
        if next_scale <= scale:
            return least(max_words, weight * scale)
        scale = next_scale
