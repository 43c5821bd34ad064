"""Tests that each estimate is within its documented error bound of the exact value."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from touchline.operators import metrics, sketches
from touchline.plans import estimates, features_sql


def assert_close_in_rank(values: np.ndarray, percentile: int, estimate: float):
    sorted_values = np.sort(values)
    quantile = percentile / 100
    tolerance = 0.001 if 0 < percentile < 100 else 0
    ranks = [
        math.floor((quantile - tolerance) * len(values)),
        math.ceil((quantile + tolerance) * len(values)),
    ]
    low, high = sorted_values[np.clip(ranks, 1, len(values)) - 1]
    assert low <= estimate <= high


def test_quantile_report(spark, data_dir):
    joined = run_sql(data_dir, features_sql.ATTACH_LABELS).to_pandas()
    report = estimates.approx_quantile_report(spark, data_dir).collect()
    assert len(report) == 48
    for column, percentile, count, estimate in report:
        finite_values = joined[column][np.isfinite(joined[column])].to_numpy()
        assert count == len(finite_values)
        if count:
            assert_close_in_rank(finite_values, percentile, estimate)
        else:
            assert estimate is None


def test_weighted_quantiles_on_large_input(spark):
    df = spark.range(0, 300_000, 1, 4).selectExpr(
        "exp(hash(id) / 1e8) AS x",
        "CASE WHEN id = 7 THEN 99999 ELSE 1 + id % 3 END AS copies",
    )
    expanded = np.repeat(*(column.to_numpy() for column in df.toArrow().columns))
    actual = sketches.approximate_quantiles(df, ["x"], range(101), "copies").collect()
    for _, percentile, count, estimate in actual:
        assert count == len(expanded)
        assert_close_in_rank(expanded, percentile, estimate)


def test_distinct_counts_of_small_tables_are_exact(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(position_id) = 1, 'all', position_id::VARCHAR) AS scope,
               count(*) AS row_count, count(DISTINCT player_id) AS players,
               count(DISTINCT evaluator_id) AS scouts, count(DISTINCT match_id) AS matches,
               count(DISTINCT task_response_id) AS reports
        FROM ratings GROUP BY ROLLUP (position_id) HAVING scope IS NOT NULL
    """
    assert_same_rows(
        estimates.approx_distinct_counts(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_cardinality(df):
        partial_sketches = df.groupBy(col("id") % 3).agg(
            sketches.distinct_sketch("id").alias("sketch")
        )
        return partial_sketches.agg(sketches.estimate_distinct_count("sketch")).first()[
            0
        ]

    ids = spark.range(500_000)
    assert estimate_cardinality(ids) == pytest.approx(500_000, rel=0.03)
    assert estimate_cardinality(ids.union(ids).repartition(7)) == estimate_cardinality(
        ids
    )


def test_frequent_ids(spark, data_dir):
    exact_sql = """
        SELECT column_name, id, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total,
               count(*) AS estimate
        FROM ratings UNPIVOT (id FOR column_name IN (player_id, evaluator_id, match_id))
        GROUP BY column_name, id QUALIFY 100 * estimate >= total
    """
    assert_same_rows(
        estimates.approx_frequent_ids(spark, data_dir), run_sql(data_dir, exact_sql)
    )


def test_finds_value_at_exact_frequency_threshold_among_rare_values(spark):
    df = spark.range(0, 100_000, 1, 7).selectExpr("if(id % 100 = 0, -1, id) AS id")
    assert sketches.find_frequent_values(df, ["id"]).collect() == [
        ("id", -1, 1000, 100_000)
    ]


def test_approx_roc_auc_on_score_log(spark, data_dir):
    score_log = run_sql(data_dir, "FROM score_log WHERE isfinite(score)").to_pandas()
    actual = (
        estimates.approx_roc_auc(spark, data_dir).toPandas().set_index("model_name")
    )
    assert set(actual.index) == set(score_log.model_name)
    for model_name, group in score_log.groupby("model_name"):
        exact = [
            sum(group.label),
            sum(1 - group.label),
            brute_force.roc_auc(group.label, group.score),
        ]
        assert actual.loc[model_name].tolist() == pytest.approx(
            exact, abs=0.002, nan_ok=True
        )


def test_approx_roc_auc_on_many_clustered_or_tied_scores(spark):
    samples = spark.range(0, 100_000, 1, 4).selectExpr(
        "int(id % 5 = 0) AS label", "randn(1) AS z"
    )
    scores = samples.selectExpr(
        "label",
        "stack(2, 'crowded', exp(z + label - 40), 'tied', rint(z + label)) AS (m, score)",
    )
    metric_fns = (sketches.approximate_roc_auc, metrics.ranking_metrics)
    estimate, exact = (
        metric_fn(scores, ["m"]).sort("m").toPandas() for metric_fn in metric_fns
    )
    pd.testing.assert_frame_equal(estimate, exact[estimate.columns], atol=0.002)
