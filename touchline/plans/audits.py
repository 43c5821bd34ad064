"""Data quality audits for issues that could silently bias the analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    exists,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from touchline.functions.columns import all_not_null, is_finite, total
from touchline.functions.frames import union_by_name
from touchline.models.presets import COMPARISON_FOLDS
from touchline.operators.folds import stratify
from touchline.operators.labels import join_distinct_verdicts, exclude_goalkeepers
from touchline.operators.ordering import with_running_totals
from touchline.operators.profiles import get_example_keys
from touchline.operators.reshape import filter_valid_values
from touchline.schema import (
    BELOW_AVERAGE,
    CLASS_LABELS,
    EXAMPLE_KEYS,
    GOALKEEPER_POSITION_ID,
    KNOWN_LABELS,
    PROFILE_KEYS,
    VERDICT_KEYS,
)
from touchline.sources.tables import read_history, read_table


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join keys on which ratings and verdicts do not match one-to-one.

    ``problem`` is ``no_ratings``, ``no_verdict``, ``conflicting_verdicts`` or ``repeated_verdict``.
    The first two are dropped from the feature table; for the others, ``extra_rows`` is the number
    of rows that duplicate keys add to the join.
    """
    ratings, verdicts = read_history(spark, data_dir)
    combined = union_by_name(
        [ratings.select(*VERDICT_KEYS, lit(True).alias("is_rating")), verdicts]
    )
    rating_rows = col("rating_rows")
    verdict_rows = col("verdict_rows")
    problem = (
        when(rating_rows == 0, "no_ratings")
        .when(verdict_rows == 0, "no_verdict")
        .when(col("labels") > 1, "conflicting_verdicts")
        .when(verdict_rows > 1, "repeated_verdict")
    )
    return (
        combined.groupBy(*VERDICT_KEYS)
        .agg(
            F.count("is_rating").alias("rating_rows"),
            count_if(col("is_rating").isNull()).alias("verdict_rows"),
            count_distinct("potential_label").alias("labels"),
        )
        .withColumn("problem", problem)
        .withColumn("extra_rows", rating_rows * greatest(verdict_rows - 1, lit(0)))
        .filter(all_not_null("problem"))
    )


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and players at each step from raw ratings to training examples.

    The steps are: read ratings, join verdicts, drop goalkeepers, drop below-average verdicts, drop
    incomplete rows, build profiles and select examples. All steps are counted from a single join.
    """
    ratings, verdicts = read_history(spark, data_dir)
    rating_counts = ratings.groupBy(*VERDICT_KEYS, "position_id").agg(
        F.count("*").alias("scores"),
        count_if(all_not_null("attribute_id") & is_finite("attribute_value")).alias(
            "usable"
        ),
    )
    profile_counts = (
        join_distinct_verdicts(rating_counts, verdicts)
        .groupBy(*PROFILE_KEYS)
        .agg(
            *(
                F.sum(col(name) * col("copies")).alias(name)
                for name in ("scores", "usable")
            )
        )
    )
    is_outfield = ~col("position_id").eqNullSafe(GOALKEEPER_POSITION_ID)
    is_eligible = is_outfield & ~col("potential_label").eqNullSafe(BELOW_AVERAGE)
    is_complete = is_eligible & all_not_null(*PROFILE_KEYS) & (col("usable") > 0)
    rows_by_step = {
        "joined": col("scores"),
        "outfield": when(is_outfield, col("scores")),
        "common_labels": when(is_eligible, col("scores")),
        "complete": when(is_complete, col("usable")),
        "profiles": when(is_complete, 1),
        "examples": when(is_complete & col("potential_label").isin(*CLASS_LABELS), 1),
    }
    per_player = profile_counts.groupBy("player_id").agg(
        *(F.sum(v).alias(k) for k, v in rows_by_step.items())
    )

    def aggregate_step(step: str) -> Column:
        player_count = F.count(when(all_not_null(step), col("player_id")))
        return struct(
            total(step).alias("row_count"), player_count.alias("players")
        ).alias(step)

    # The left join preserves every player, so the first step only needs the ratings row count.
    first_step = col("joined").withField(
        "row_count", ratings.agg(F.count("*")).scalar()
    )
    steps = {"ratings": first_step} | {step: col(step) for step in rows_by_step}
    return (
        per_player.agg(*map(aggregate_step, rows_by_step))
        .select(
            map_from_arrays(lit(list(steps)), array(*steps.values())).alias("steps")
        )
        .select(posexplode("steps"))
        .select((col("pos") + 1).alias("step_no"), col("key").alias("step"), "value.*")
    )


def players_with_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with conflicting labels, which produce multiple rows in the feature table.

    Verdicts are filtered to the three known labels and deduplicated. ``majority_label`` is null if
    the most frequent labels tie.
    """
    label = col("potential_label")
    verdicts = read_table(spark, data_dir, "verdicts")
    per_player = (
        verdicts.filter(all_not_null("player_id") & label.isin(*KNOWN_LABELS))
        .distinct()
        .groupBy("player_id")
        .agg(
            *(count_if(label == name).alias(f"{name}_count") for name in KNOWN_LABELS),
            count_distinct("evaluator_id").alias("scouts"),
            count_distinct("match_id").alias("matches"),
        )
    )
    label_counts = {name: col(f"{name}_count") for name in KNOWN_LABELS}

    def label_if_most_frequent(name: str) -> Column:
        other_counts = (count for other, count in label_counts.items() if other != name)
        return when(label_counts[name] > greatest(*other_counts), name)

    conflicting = per_player.filter(
        greatest(*label_counts.values()) < sum(label_counts.values())
    )
    return conflicting.withColumn(
        "majority_label", coalesce(*map(label_if_most_frequent, label_counts))
    )


def fold_player_overlap(
    spark: SparkSession, data_dir: str, folds: int = COMPARISON_FOLDS
) -> DataFrame:
    """Measure data leakage from held-out players who also appear in the training folds.

    Per fold, ``shared_examples`` counts the examples whose player also appears in another fold, and
    ``opposite_examples`` counts those whose player appears there with the opposite label.
    """
    strata = stratify(get_example_keys(*read_history(spark, data_dir)), EXAMPLE_KEYS)
    # A player has at most two examples per position, so the window partitions are small.
    player_window = Window.partitionBy("player_id")
    player_fold_labels = collect_set(struct("fold", "label")).over(player_window)
    other_folds = F.filter("own", lambda other: other.fold != col("fold"))
    shared_count = count_if(size(other_folds) > 0)
    opposite_count = count_if(
        exists(other_folds, lambda other: other.label != col("label"))
    )
    return (
        strata.with_folds(fold=folds)
        .withColumn("own", player_fold_labels)
        .groupBy("fold")
        .agg(
            F.count("*").alias("examples"),
            F.sum("label").alias("positives"),
            count_distinct("player_id").alias("players"),
            shared_count.alias("shared_examples"),
            opposite_count.alias("opposite_examples"),
            (shared_count / F.count("*")).alias("shared_share"),
        )
    )


def new_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attributes that were added, were removed or have drifted from the training data.

    ``max_gap`` is the Kolmogorov-Smirnov distance between the old and new rating distributions.
    """
    sides = {"old": "ratings", "new": "new_ratings"}
    combined = union_by_name(
        read_table(spark, data_dir, table).withColumn("side", lit(side))
        for side, table in sides.items()
    )
    value_counts = (
        filter_valid_values(
            exclude_goalkeepers(combined), [], "attribute_id", "attribute_value"
        )
        .groupBy("attribute_id", "attribute_value")
        .agg(*(count_if(col("side") == side).alias(side) for side in sides))
    )
    old_cdf, new_cdf = (
        try_divide(f"{side}_through", f"{side}_total") for side in sides
    )
    status = when(F.sum("new") == 0, "old_only").when(F.sum("old") == 0, "new_only")

    def weighted_mean(side: str) -> Column:
        return try_divide(F.sum(col("attribute_value") * col(side)), F.sum(side))

    cumulative = with_running_totals(
        value_counts, ["attribute_id"], ["attribute_value"], list(sides)
    )
    return cumulative.groupBy("attribute_id").agg(
        status.otherwise("both").alias("status"),
        *(F.sum(side).alias(f"{side}_count") for side in sides),
        *(weighted_mean(side).alias(f"{side}_mean") for side in sides),
        F.max(F.abs(old_cdf - new_cdf)).alias("max_gap"),
    )
