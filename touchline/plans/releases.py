"""Retraining, promotion and weekly backtesting of the scoring model."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    date_sub,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    weekday,
    when,
)

from touchline.functions.columns import to_utc_date
from touchline.functions.frames import create_local_dataframe, union_by_name
from touchline.models.examples import (
    Examples,
    build_single_fold_examples,
    build_player_examples,
)
from touchline.models.logistic import Logistic
from touchline.models.persistence import SavedModel
from touchline.operators.joins import distinct_keys
from touchline.operators.labels import join_distinct_verdicts, exclude_goalkeepers
from touchline.operators.messages import apply_feeds, rows_over_time, standing
from touchline.operators.metrics import log_loss, ranking_metrics, filter_valid_scores
from touchline.operators.ordering import with_running_totals
from touchline.operators.profiles import build_example_table, encode_binary_labels
from touchline.operators.reshape import collect_pivot_values, pivot_mean
from touchline.plans.scoring import predict
from touchline.schema import EXAMPLE_KEYS, RATING_KEYS, VERDICT_KEYS
from touchline.sources.store import StoredTable, read_stored_table, write_table
from touchline.sources.tables import read_feeds, read_history, read_table
from touchline.workspace import materialize, new_temp_path

# Number of cross-validation folds used to evaluate a retrained model on new players.
TEST_FOLDS = 5

# A retrained model is promoted unless its log loss exceeds this multiple of the live model's.
TOLERATED_LOSS = 1.01

_RESULTS = (
    "version int, train_examples bigint, test_examples bigint, log_loss double,"
    " mean_new_score double"
)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the logistic model on the merged feeds and promote it unless it regresses.

    Version 1 is trained on the stored tables and version 2 on the merged tables. They are compared
    by log loss on the new players from the feeds, with version 2 cross-validated. Each is saved
    under ``versions`` with its ``test_result``. The single-row ``live`` table identifies the live
    version, whose output is written to ``predictions``. Reruns reuse completed steps, so new input
    requires a new output directory.
    """
    base_dir = output_dir or new_temp_path(spark)
    history = read_history(spark, data_dir)
    new_ratings = read_table(spark, data_dir, "new_ratings")
    live_path = f"{base_dir}/live"
    result_tables = {
        n: StoredTable(spark, f"{base_dir}/versions/{n}/test_result") for n in (1, 2)
    }

    def load_or_train(version: int, examples: Examples) -> SavedModel:
        path = f"{base_dir}/versions/{version}"
        if not SavedModel.exists(spark, path):
            SavedModel({"logistic": Logistic().fit(examples)}).save(spark, path)
        return SavedModel.load(spark, path)

    def write_test_result(version: int, examples: Examples, scores: DataFrame) -> None:
        loss = when(isnotnull("score"), log_loss())
        test_metrics = scores.agg(count("*"), avg(loss)).first()
        mean_score = (
            predict(load_or_train(version, examples), new_ratings)
            .agg(avg("score"))
            .first()
        )
        result = (version, examples.whole().examples, *test_metrics, *mean_score)
        result_tables[version].replace(
            create_local_dataframe(spark, [result], _RESULTS)
        )

    def set_live_version(version: int) -> None:
        write_table(
            create_local_dataframe(spark, [(version,)], "version int"), live_path
        )

    if not result_tables[2].exists():
        baseline_examples = build_single_fold_examples(*history)
        baseline_model = load_or_train(1, baseline_examples).model
        set_live_version(1)
        merged = build_example_table(
            *apply_feeds(*history, *read_feeds(spark, data_dir))
        )
        examples = _assign_new_players_to_folds(
            materialize(merged), baseline_examples.rows
        )
        is_new = col("fold") < TEST_FOLDS
        write_test_result(
            1,
            baseline_examples,
            baseline_model.score(examples.rows.filter(is_new), EXAMPLE_KEYS),
        )
        splits = [split for split in examples.splits() if split.fold < TEST_FOLDS]
        write_test_result(
            2, examples, Logistic().held_out_scores(examples, splits).filter(is_new)
        )

    results = union_by_name(table.read() for table in result_tables.values())
    old_loss, new_loss = (row.log_loss for row in results.sort("version").collect())
    set_live_version(
        1
        if None not in (old_loss, new_loss) and new_loss > TOLERATED_LOSS * old_loss
        else 2
    )

    version, model = load_live_model(spark, base_dir)
    predictions = predict(model, new_ratings).withColumn("version", lit(version))
    write_table(predictions, f"{base_dir}/predictions")
    return results.withColumn("is_live", col("version") == version)


def load_live_model(spark: SparkSession, folder: str) -> tuple[int, SavedModel]:
    """Return the live version number and model, as set by ``retrain_and_promote``."""
    version = read_stored_table(spark, f"{folder}/live").first().version
    return version, SavedModel.load(spark, f"{folder}/versions/{version}")


def weekly_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each week: train on the data received before Monday and test on new players.

    Returns one row per UTC week in which a message arrived. The test set is the end-of-week
    examples of players who had none at the start of the week; their scores are written to
    ``backtest_scores``. All weeks share a single join, and their models share the same passes over
    the data.
    """
    feeds = read_feeds(spark, data_dir)
    arrival_weeks = union_by_name(
        feed.select(_week_start().alias("day")) for feed in feeds
    ).distinct()
    mondays = sorted(day for (day,) in arrival_weeks.collect())
    snapshot_dates = sorted(
        {*mondays, *(monday + timedelta(weeks=1) for monday in mondays)}
    )
    examples = _build_point_in_time_examples(
        *read_history(spark, data_dir), *feeds, snapshot_dates
    )

    def get_train_folds(snapshot_index: int) -> list[int]:
        return [
            fold
            for fold in (snapshot_index, len(snapshot_dates))
            if fold in examples.moments
        ]

    splits = [
        examples.split(i + 1, get_train_folds(i))
        for i in map(snapshot_dates.index, mondays)
    ]
    weeks = create_local_dataframe(
        spark,
        [
            (split.fold, monday, split.examples)
            for split, monday in zip(splits, mondays)
        ],
        "fold int, week_start date, train_examples bigint",
    )
    train_players = examples.rows.select("player_id", (col("fold") + 1).alias("fold"))
    weekly_scores = (
        Logistic().held_out_scores(examples, splits).join(broadcast(weeks), "fold")
    )
    new_player_scores = weekly_scores.join(train_players, train_players.columns, "anti")
    path = f"{output_dir or new_temp_path(spark)}/backtest_scores"
    scores = write_table(
        new_player_scores.select("week_start", *EXAMPLE_KEYS, "score"), path
    )

    metrics = scores.groupBy("week_start").agg(
        count("*").alias("test_examples"),
        F.sum("label").alias("positives"),
        avg(when(isnotnull("score"), log_loss())).alias("log_loss"),
    )
    roc_auc = ranking_metrics(filter_valid_scores(scores), ["week_start"]).select(
        "week_start", "roc_auc"
    )
    results = weeks.join(metrics, "week_start", "left").join(
        roc_auc, "week_start", "left"
    )
    return results.drop("fold").fillna(0, ["test_examples", "positives"])


def _assign_new_players_to_folds(merged: DataFrame, baseline: DataFrame) -> Examples:
    """Assign new players to test folds round-robin in ID order, and the rest to one extra fold."""
    new_players = (
        merged.select("player_id").distinct().join(baseline, "player_id", "anti")
    )
    ranked = with_running_totals(
        new_players.withColumn("players", lit(1)), [], ["player_id"], ["players"]
    )
    fold = ((col("players_through") - 1) % TEST_FOLDS).cast("int").alias("fold")
    with_folds = merged.join(ranked.select("player_id", fold), "player_id", "left")
    return build_player_examples(materialize(with_folds.fillna(TEST_FOLDS, "fold")))


def _week_start() -> Column:
    received_date = to_utc_date("received_at")
    return date_sub(received_date, weekday(received_date))


def _build_point_in_time_examples(
    ratings: DataFrame,
    verdicts: DataFrame,
    rating_feed: DataFrame,
    verdict_feed: DataFrame,
    snapshot_dates: Sequence[date],
) -> Examples:
    """Build the examples as of each snapshot date, using the snapshot index as the fold.

    Players absent from both feeds never change, so they are stored once in an extra shared fold.
    """
    valid_from = array_position(
        lit(list(snapshot_dates)).cast("array<date>"), _week_start()
    ).cast("int")
    rating_versions, verdict_versions = (
        feed.withColumn("since", valid_from) for feed in (rating_feed, verdict_feed)
    )
    num_snapshots = len(snapshot_dates)
    rating_versions = standing(
        rows_over_time(ratings, rating_versions, RATING_KEYS, "rated_at", num_snapshots)
    )
    verdict_versions = rows_over_time(
        verdicts, verdict_versions, VERDICT_KEYS, "decided_at", num_snapshots
    ).selectExpr(*verdicts.columns, "since AS judged_since", "until AS judged_until")
    labelled = join_distinct_verdicts(
        exclude_goalkeepers(rating_versions), encode_binary_labels(verdict_versions)
    )

    feed_players = distinct_keys(
        union_by_name([rating_feed, verdict_feed]), ["player_id"]
    )
    first_fold = greatest("since", "judged_since")
    last_fold = least("until", "judged_until") - 1
    folds = when(col("named"), sequence(first_fold, last_fold)).otherwise(
        lit([num_snapshots])
    )
    exploded = (
        labelled.filter(first_fold <= last_fold)
        .join(feed_players.withColumn("named", lit(True)), "player_id", "left")
        .withColumn("fold", explode(folds))
    )
    attribute_ids = collect_pivot_values(
        exclude_goalkeepers(union_by_name([ratings, rating_feed])), "attribute_id"
    )
    index_cols = [*EXAMPLE_KEYS, "fold"]
    pivoted = pivot_mean(
        exploded,
        index_cols,
        "attribute_id",
        "attribute_value",
        attribute_ids,
        weight="copies",
    )
    return build_player_examples(materialize(pivoted))
