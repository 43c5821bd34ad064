"""Scout bias and agreement metrics, and features adjusted for scout bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from touchline.functions.columns import all_not_null, total
from touchline.functions.frames import union_by_name
from touchline.operators.joins import hint_hash_join_if_small, null_safe_join
from touchline.operators.labels import join_distinct_verdicts
from touchline.operators.profiles import compute_profile_means
from touchline.operators.reshape import filter_valid_values
from touchline.operators.scaling import group_scales, standard_score
from touchline.schema import HIGHLIGHTED, KNOWN_LABELS
from touchline.sources.tables import read_history, read_table
from touchline.workspace import materialize, estimate_task_count


def scout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scout's workload, rating leniency and highlight rate.

    ``leniency`` is the mean difference between a scout's ratings and the global attribute means.
    """
    ratings, verdicts = read_history(spark, data_dir)
    workload = (
        ratings.select("evaluator_id", "task_response_id", "player_id")
        .distinct()
        .groupBy("evaluator_id")
        .agg(
            count_distinct("task_response_id").alias("reports"),
            count_distinct("player_id").alias("players"),
        )
    )
    rating_totals = materialize(
        filter_valid_values(ratings, [], "attribute_id", "attribute_value")
        .groupBy("evaluator_id", "attribute_id")
        .agg(count("*").alias("values"), F.sum("attribute_value").alias("sum"))
    )
    attribute_means = rating_totals.groupBy("attribute_id").agg(
        (F.sum("sum") / F.sum("values")).alias("norm")
    )
    residual_sum = col("sum") - col("values") * col("norm")
    rating_stats = null_safe_join(
        rating_totals, attribute_means, ["attribute_id"]
    ).withColumn("surplus", residual_sum)
    label = col("potential_label")
    is_highlighted = when(label.isin(*KNOWN_LABELS), (label == HIGHLIGHTED).cast("int"))
    highlight_flags = verdicts.select(
        "evaluator_id", is_highlighted.alias("highlighted")
    )
    return (
        union_by_name([workload, rating_stats, highlight_flags])
        .filter(all_not_null("evaluator_id"))
        .groupBy("evaluator_id")
        .agg(
            total("reports").alias("reports"),
            total("players").alias("players"),
            total("values").alias("value_count"),
            (F.sum("sum") / F.sum("values")).alias("mean_value"),
            (F.sum("surplus") / F.sum("values")).alias("leniency"),
            count("highlighted").alias("verdict_count"),
            avg("highlighted").alias("highlighted_share"),
        )
    )


def scout_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scout's pairwise agreement with other scouts on the same player and match.

    Pair counts are derived from per-label totals, without enumerating the verdict pairs.
    """
    match_player_keys = ["match_id", "player_id"]
    label = col("potential_label")
    label_flags = (
        read_table(spark, data_dir, "verdicts")
        .filter(
            all_not_null(*match_player_keys, "evaluator_id") & label.isin(*KNOWN_LABELS)
        )
        .groupBy(*match_player_keys, "evaluator_id")
        .agg(
            *(F.max((label == name).cast("long")).alias(name) for name in KNOWN_LABELS)
        )
    )
    label_totals = label_flags.groupBy(*match_player_keys).agg(
        *(F.sum(n).alias(f"all_{n}") for n in KNOWN_LABELS)
    )
    own_count = sum(col(name) for name in KNOWN_LABELS)
    other_count = sum(col(f"all_{name}") for name in KNOWN_LABELS) - own_count
    agreeing_pairs = sum(col(name) * (col(f"all_{name}") - 1) for name in KNOWN_LABELS)
    return (
        null_safe_join(label_flags, label_totals, match_player_keys)
        .filter(other_count > 0)
        .groupBy("evaluator_id")
        .agg(
            F.sum(own_count).alias("opinions"),
            F.sum(own_count * other_count).alias("pairs"),
            F.sum(agreeing_pairs).alias("agreeing_pairs"),
        )
        .withColumn("agreement", col("agreeing_pairs") / col("pairs"))
    )


def scout_adjusted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles from ratings standardized per scout to correct for scout bias."""
    ratings, verdicts = read_history(spark, data_dir)
    scaling_stats = group_scales(ratings, ["evaluator_id"], "attribute_value")
    # Join the scaling statistics to the verdicts first, so ratings need one join instead of two.
    verdicts_with_stats = null_safe_join(verdicts, scaling_stats, ["evaluator_id"])
    labelled = join_distinct_verdicts(
        ratings, hint_hash_join_if_small(verdicts_with_stats, verdicts.count())
    )
    standardized = labelled.withColumn(
        "attribute_value", standard_score("attribute_value")
    )
    return compute_profile_means(
        standardized, estimate_task_count(ratings), "adjusted_mean"
    )
