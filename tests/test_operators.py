"""Operator tests using hand-computed cases and comparisons with pandas on generated data."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as trial_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from touchline.functions.columns import percent
from touchline.functions.frames import create_local_dataframe
from touchline.operators import encoding, metrics, ordering
from touchline.operators.folds import fold_sizes, stratify
from touchline.operators.profiles import build_profile_features
from touchline.operators.reshape import pivot_mean
from touchline.schema import RATINGS_SCHEMA, VERDICTS_SCHEMA

fast_hypothesis_settings = trial_settings(
    max_examples=8, deadline=None, derandomize=True
)
values = st.none() | st.integers(-4, 4).map(lambda n: n / 2)


def test_profile_features_match_hand_computed_values(spark):
    ratings = [
        (1, 10, 100, 1, 2, 11, 101, 60.0),
        (1, 10, 100, 1, 2, 11, 102, 75.0),
        (2, 20, 100, 1, 2, 12, 101, 80.0),
        (3, 30, 200, 1, 2, 13, 101, 90.0),
        (1, 10, 100, 2, 1, 14, 199, 50.0),
        (1, 10, 100, 3, 5, 15, 198, 20.0),
        (1, 10, 100, 4, 7, 16, 101, 55.0),
        (1, 10, 100, 5, 10, 17, 101, None),
        (1, 10, 100, 5, 10, 17, 102, 40.0),
    ]
    verdicts = [
        (1, 10, 100, 1, "average"),
        (2, 20, 100, 1, "average"),
        (3, 30, 200, 1, "highlighted"),
        (1, 10, 100, 2, "average"),
        (1, 10, 100, 3, "below_average"),
        (1, 10, 100, 5, "average"),
        (1, 10, 100, 6, "highlighted"),
    ]
    features_df = build_profile_features(
        spark.createDataFrame(ratings, RATINGS_SCHEMA),
        spark.createDataFrame(verdicts, VERDICTS_SCHEMA),
    )
    assert features_df.columns[3:] == ["101", "102"]
    assert sorted(features_df.collect()) == [
        (1, 2, "average", 70, 75),
        (1, 2, "highlighted", 90, None),
        (5, 10, "average", None, 40),
    ]


def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(spark):
    def repeat_row(row, schema):
        columns = (
            lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, schema)
        )
        return spark.range(1_000_000).select(*columns)

    ratings = repeat_row((None, 1, 1, 1, 2, 1, 7, 55.5), RATINGS_SCHEMA)
    verdicts = repeat_row((None, 1, 1, 1, "average"), VERDICTS_SCHEMA)
    assert build_profile_features(ratings, verdicts).collect() == [
        (1, 2, "average", 55.5)
    ]


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(8, 11), values),
        min_size=12,
        max_size=30,
    )
)
def test_pivot_matches_pandas(spark, rows):
    rows = [*rows, (0, 9, 1.0)]
    long_df = create_local_dataframe(spark, rows, "id int, code int, value double")
    expected = long_df.toPandas().pivot_table("value", "id", "code").rename(columns=str)
    actual = (
        pivot_mean(long_df, ["id"], "code", "value")
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual, expected, check_names=False)


def test_pivot_raises_on_too_many_columns(spark, settings):
    settings("spark.sql.pivotMaxValues", "3")
    long_df = spark.range(4).selectExpr("id", "1 AS key", "1D AS value")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        pivot_mean(long_df, ["key"], "id", "value")


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 1, 2]), st.integers(0, 9)), max_size=60
    )
)
def test_running_totals_match_window_function(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = create_local_dataframe(spark, indexed_rows, "place int, kind int, amount int")
    actual = ordering.with_running_totals(df, ["kind"], [desc("place")], ["amount"])
    expected = df.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY kind ORDER BY place DESC) AS amount_through",
        "sum(amount) OVER (PARTITION BY kind) AS amount_total",
    )
    assert sorted(actual.select(expected.columns).collect()) == sorted(
        expected.collect()
    )


def test_running_totals_balance_single_group_across_partitions(spark):
    ones = spark.range(9000).withColumn("one", lit(1))
    totals = ordering.with_running_totals(ones, [], ["id"], ["one"])
    actual = totals.withColumn("task", spark_partition_id()).toPandas()
    assert (actual.one_through == actual.id + 1).all()
    assert actual.task.value_counts().max() < 4500


def test_head_and_tail_assign_ascending_row_numbers(spark):
    assert ordering.head(spark.range(9), ["id"], 2).collect() == [(0, 1), (1, 2)]
    assert ordering.tail(spark.range(9), ["id"], 2).collect() == [(7, 1), (8, 2)]


def test_percent_rounds_half_to_even(spark):
    numerators = create_local_dataframe(spark, zip([1, 3, 5, 7, 1999]), "part long")
    rounded = numerators.select(percent(col("part"), lit(2000)))
    assert [value for (value,) in rounded.collect()] == [0.0, 0.2, 0.2, 0.4, 100.0]


def test_label_encoding_uses_sorted_order_and_round_trips(spark):
    df = create_local_dataframe(
        spark, zip(["highlighted"] * 3 + ["average", None]), "label string"
    )
    label_index = encoding.build_label_index(df, "label")
    encoded = encoding.encode(df, label_index, "label")
    assert set(encoded.collect()) == {("average", 0), ("highlighted", 1), (None, None)}
    decoded = encoding.decode(encoded.drop("label"), label_index)
    assert set(decoded.select(encoded.columns).collect()) == set(encoded.collect())


def test_stratified_folds_match_hand_computed_values(spark):
    df = create_local_dataframe(
        spark, enumerate([0, 0, 0, 0, 1, 1, 1, 1, 1]), "id int, label int"
    )
    folds_df = stratify(df.repartition(4), ["id"]).with_folds(fold=3)
    assert [row.fold for row in folds_df.sort("id").collect()] == [
        0,
        0,
        1,
        2,
        0,
        1,
        1,
        2,
        2,
    ]


@given(st.integers(0, 99), st.integers(0, 99), st.integers(1, 12))
def test_fold_sizes_differ_by_at_most_one(first_count, second_count, num_folds):
    sizes = np.array(
        [
            fold_sizes(first_count, 0, num_folds),
            fold_sizes(second_count, first_count, num_folds),
        ]
    )
    assert sizes.sum(axis=1).tolist() == [first_count, second_count]
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(axis=0)) <= 1


def test_metrics_match_hand_computed_values(spark):
    tied_rows = zip([0] * 6, [1, 1, 0, 0, 0, 0], [0.9, 0.4, 0.4, 0.1, 0.6, 0.2])
    predicted_negatives = [(1, 1, 0.5), (1, 0, 0.5)]
    scores = create_local_dataframe(
        spark, [*tied_rows, *predicted_negatives], "fold int, label int, score double"
    )
    actual = (
        metrics.ranking_metrics(scores, ["fold"]).sort("fold").select(*metrics.METRICS)
    )
    assert actual.collect() == [(0.8125, 0.5, 0.5, 0.5, 4 / 6), (0.5, 0, 0, 0, 0.5)]
    assert metrics.compute_fold_errors(scores, []).sort(
        "fold"
    ).first().rmse == pytest.approx(3**-0.5)
