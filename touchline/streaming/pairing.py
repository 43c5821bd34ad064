"""Join streaming ratings to the verdicts that scouts enter within the same time window.

The feeds may arrive in any order, so no watermark can determine when a message will have no more
matches. Instead, both sides are stored in a state table bucketed by period, and each micro-batch
reads only the periods that it can match.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, unix_micros

from touchline.functions.frames import union_by_name
from touchline.operators.joins import distinct_keys, null_safe_join
from touchline.operators.messages import is_late, standing
from touchline.schema import VERDICT_KEYS
from touchline.sources.store import BUCKETS, KeyedTable, StoredTable
from touchline.sources.tables import read_stream
from touchline.streaming.runner import for_each_batch
from touchline.workspace import materialize, new_temp_path

# Maximum event-time difference between a rating and a matching verdict.
PAIRING_WINDOW = timedelta(hours=72)

_WINDOW_MICROS = PAIRING_WINDOW // timedelta(microseconds=1)
_MEETING = (*VERDICT_KEYS, "period")
_RATING = ("position_id", "attribute_id", "attribute_value")


def stream_attach_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Join ratings to verdicts entered within three days and append to ``labelled_ratings``.

    Withdrawn ratings are ignored, as are messages with no event time or received more than a week
    after it. Each pair is stored once, even if its messages are redelivered.
    """
    output_dir = output_dir or new_temp_path(spark)
    pairs_table = StoredTable(spark, f"{output_dir}/labelled_ratings")
    dedup_keys = ["is_rating", "message_id", *_MEETING]
    state_table = KeyedTable(
        spark, f"{output_dir}/timely_messages", dedup_keys, ["period"], buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.dropDuplicates(dedup_keys))
        existing_df = batch_df.limit(0)
        if state_table.exists():
            existing_df = materialize(
                state_table.read(among=distinct_keys(batch_df, _MEETING))
            )
        new_df = null_safe_join(
            batch_df, existing_df.select(*dedup_keys), dedup_keys, "anti"
        )
        # Write pairs before state: if the job stops in between, the replay sees the same new rows.
        pairs_table.append(
            union_by_name(
                [
                    _join_ratings_to_verdicts(
                        new_df, union_by_name([new_df, existing_df])
                    ),
                    _join_ratings_to_verdicts(existing_df, new_df),
                ]
            ),
            batch_id,
        )
        state_table.upsert(new_df)

    feeds = (
        read_stream(spark, data_dir, name) for name in ("rating_feed", "verdict_feed")
    )
    for_each_batch(_bucket_messages_by_period(*feeds), pairs_table.path, process_batch)
    return pairs_table.read()


def _bucket_messages_by_period(
    rating_feed: DataFrame, verdict_feed: DataFrame
) -> DataFrame:
    """Assign each rating to its ``period`` and each verdict to the two its join window overlaps."""

    def assign_periods(
        feed_df: DataFrame, event_time_col: str, *offsets_micros: int
    ) -> DataFrame:
        event_micros = unix_micros(event_time_col)
        periods = explode(
            array(*(_period_start(event_micros + offset) for offset in offsets_micros))
        )
        on_time_df = feed_df.filter(~is_late(event_time_col)).withColumn(
            "period", periods
        )
        return on_time_df.withColumn("entered", event_micros).drop(
            event_time_col, "received_at"
        )

    ratings_df = assign_periods(standing(rating_feed), "rated_at", 0).drop(
        "analysis_id", "withdrawn"
    )
    verdicts_df = assign_periods(
        verdict_feed, "decided_at", -_WINDOW_MICROS, _WINDOW_MICROS
    )
    return union_by_name(
        df.withColumn("is_rating", lit(df is ratings_df))
        for df in (ratings_df, verdicts_df)
    )


def _period_start(epoch_micros: Column) -> Column:
    return epoch_micros - pmod(epoch_micros, 2 * _WINDOW_MICROS)


def _join_ratings_to_verdicts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the ratings in ``left_df`` to the verdicts in ``right_df`` within the pairing window.

    This is a batch join, so adaptive query execution splits skewed keys as needed.
    """
    verdicts_df = right_df.filter("NOT is_rating").selectExpr(
        *_MEETING,
        "message_id AS verdict_message_id",
        "entered AS decided",
        "potential_label",
    )
    ratings_df = left_df.filter("is_rating").drop("potential_label")
    id_cols = (
        col("message_id").alias("rating_message_id"),
        "verdict_message_id",
        "player_id",
    )
    return (
        null_safe_join(ratings_df, verdicts_df, _MEETING)
        .filter(F.abs(col("entered") - col("decided")) <= _WINDOW_MICROS)
        .select(*id_cols, *_RATING, "potential_label")
    )
