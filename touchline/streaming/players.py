"""Incrementally update each player's attribute means and score from streaming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from touchline.models.logistic import Logistic
from touchline.models.persistence import SavedModel
from touchline.operators.labels import exclude_goalkeepers
from touchline.operators.messages import latest_messages, standing
from touchline.operators.metrics import prediction
from touchline.operators.profiles import build_candidate_table
from touchline.operators.reshape import filter_valid_values
from touchline.plans.scoring import train_and_save
from touchline.schema import CANDIDATE_KEYS, RATING_KEYS
from touchline.sources.store import BUCKETS, KeyedTable
from touchline.sources.tables import read_stream
from touchline.streaming.runner import for_each_batch, maintain_summary
from touchline.workspace import materialize, new_temp_path


def stream_player_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Update ``player_means`` as ratings, corrections and withdrawals arrive, however late.

    The stream tracks the latest message per rating in ``latest_ratings``, and each micro-batch
    recomputes the affected means. A correction may move a rating to another position, so the means
    are replaced per player and attribute. Only the affected players' ``buckets`` are read.
    """
    output_dir = output_dir or new_temp_path(spark)
    latest_table = KeyedTable(
        spark, f"{output_dir}/latest_ratings", RATING_KEYS, buckets=buckets
    )
    mean_keys = ["player_id", "attribute_id"]
    means_table = KeyedTable(
        spark, f"{output_dir}/player_means", mean_keys, buckets=buckets
    )

    def compute_means(ratings_df: DataFrame) -> DataFrame:
        outfield_df = exclude_goalkeepers(standing(ratings_df))
        return (
            filter_valid_values(
                outfield_df, CANDIDATE_KEYS, "attribute_id", "attribute_value"
            )
            .groupBy(*CANDIDATE_KEYS, "attribute_id")
            .agg(
                count("*").alias("value_count"),
                avg("attribute_value").alias("mean_value"),
            )
        )

    feed_df = read_stream(spark, data_dir, "rating_feed").drop(
        "received_at", "analysis_id"
    )
    return maintain_summary(
        latest_messages(feed_df, RATING_KEYS, "rated_at"),
        latest_table,
        means_table,
        compute_means,
    )


def stream_score_new_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert each candidate's probability of being highlighted into ``scores`` as ratings arrive.

    A logistic ``model`` is trained and saved if the output directory has none, and later calls
    reuse it. The streaming state is a sum and a count per candidate and attribute.
    """
    output_dir = output_dir or new_temp_path(spark)
    if not SavedModel.exists(spark, f"{output_dir}/model"):
        train_and_save(spark, data_dir, {"logistic": Logistic()}, f"{output_dir}/model")
    saved_model = SavedModel.load(spark, f"{output_dir}/model")
    scores_table = KeyedTable(
        spark, f"{output_dir}/scores", CANDIDATE_KEYS, buckets=buckets
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = saved_model.model.score(
            materialize(batch_df), [*CANDIDATE_KEYS, "value_count"]
        )
        scores_table.upsert(
            scored_df.withColumn("predicted_label", saved_model.label_of(prediction()))
        )

    candidates_df = build_candidate_table(
        read_stream(spark, data_dir, "new_ratings"), saved_model.features
    )
    for_each_batch(candidates_df, scores_table.path, process_batch)
    return scores_table.read()
