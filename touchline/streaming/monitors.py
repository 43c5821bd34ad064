"""Daily monitoring metrics for the feeds.

Late and duplicate messages must be counted exactly once, so these streams track deliveries per
message ID without a watermark. Map-side aggregation combines duplicates before the shuffle, so a
device that keeps resending does not cause skew. Use the RocksDB state store for long-running feeds.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from touchline.functions.columns import all_not_null, is_finite, to_utc_date
from touchline.operators.messages import is_late
from touchline.schema import KNOWN_LABELS, RATING_KEYS
from touchline.sources.store import BUCKETS, KeyedTable
from touchline.sources.tables import read_stream
from touchline.streaming.runner import maintain_summary
from touchline.workspace import new_temp_path


def stream_daily_class_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain ``daily_classes``, the verdict class distribution per UTC decision date.

    Unrecognized free-text labels are counted as ``other``.
    """
    label = col("potential_label")
    feed = read_stream(spark, data_dir, "verdict_feed")
    messages = feed.filter(all_not_null("decided_at", "potential_label")).select(
        "message_id",
        to_utc_date("decided_at").alias("day"),
        when(label.isin(*KNOWN_LABELS), label).otherwise("other").alias("label_class"),
    )

    def compute_class_distribution(deduplicated: DataFrame) -> DataFrame:
        counts = deduplicated.groupBy("day", "label_class").agg(
            count("*").alias("messages")
        )
        daily_total = F.sum("messages").over(Window.partitionBy("day"))
        return counts.withColumn("share", col("messages") / daily_total)

    path = f"{output_dir or new_temp_path(spark)}/daily_classes"
    return _maintain_daily_summary(messages, compute_class_distribution, path, buckets)


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain ``feed_quality``: duplicate, incomplete and late ratings per UTC arrival date.

    ``deliveries`` includes duplicates; all other metrics use deduplicated messages.
    """
    messages = read_stream(spark, data_dir, "rating_feed").select(
        "message_id",
        to_utc_date("received_at").alias("day"),
        (~all_not_null(*RATING_KEYS)).alias("missing_ids"),
        is_late("rated_at").alias("late"),
        col("rated_at").isNull().alias("undated"),
        when(is_finite("attribute_value"), col("attribute_value")).alias("value"),
    )

    def compute_quality_metrics(deduplicated: DataFrame) -> DataFrame:
        return deduplicated.groupBy("day").agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            count_if("missing_ids").alias("missing_ids"),
            count_if(isnull("value")).alias("missing_values"),
            count_if("late").alias("late"),
            count_if("undated").alias("undated"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    path = f"{output_dir or new_temp_path(spark)}/feed_quality"
    return _maintain_daily_summary(messages, compute_quality_metrics, path, buckets)


def _maintain_daily_summary(
    messages: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    path: str,
    buckets: int,
) -> DataFrame:
    """Maintain a daily summary of deduplicated messages and their ``deliveries`` at ``path``."""
    spark = messages.sparkSession
    delivery_counts = messages.groupBy(*messages.columns).agg(
        count("*").alias("deliveries")
    )
    message_table = KeyedTable(
        spark, f"{path}_messages", ["day", "message_id"], ["day"], buckets
    )
    return maintain_summary(
        delivery_counts,
        message_table,
        KeyedTable(spark, path, ["day"], ["day"], 1),
        summarize,
    )
