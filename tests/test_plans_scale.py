"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from touchline import workspace
from touchline.operators.labels import join_distinct_verdicts
from touchline.plans import audits, evaluation, scouts, training
from touchline.sources.tables import read_table


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        audits.preparation_funnel,
        scouts.scout_agreement,
        scouts.scout_adjusted_features,
        evaluation.cross_validation_means,
        training.logistic_cv_scores,
    ],
)
def test_plans_have_no_python_udfs_cross_joins_or_broadcasts(
    spark, odd_dir, settings, capsys, job
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_executed_plan(job(spark, odd_dir), capsys)
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)


def test_skewed_join_key_is_split_across_tasks(spark, settings):
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    constant_keys = ["1L AS task_response_id", "1L AS match_id", "1L AS evaluator_id"]
    ratings = spark.range(0, 90_000, 1, 8).selectExpr(
        *constant_keys,
        "if(id % 3 = 0, NULL, id div 30) AS player_id",
        "rand(1) AS attribute_value",
    )
    verdicts = ratings.drop("attribute_value").withColumn(
        "potential_label", lit("average")
    )
    joined = join_distinct_verdicts(ratings, verdicts).withColumn(
        "task", spark_partition_id()
    )
    partition_ids = joined.toPandas().task
    assert len(partition_ids) == 90_000
    assert partition_ids.value_counts(normalize=True).max() < 0.1


@pytest.fixture
def a_tenth_per_task(spark, odd_dir, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    num_ratings = read_table(spark, odd_dir, "ratings").count()
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", num_ratings // 10)


def assert_bounded_tasks(df, capsys):
    assert re.search(
        "ShuffledHashJoin.*match_id.*BuildRight", get_executed_plan(df, capsys)
    )
    assert workspace.partition_count(df) >= 10


def test_adjusted_ratings_are_averaged_in_bounded_tasks(
    spark, odd_dir, a_tenth_per_task, capsys
):
    assert_bounded_tasks(scouts.scout_adjusted_features(spark, odd_dir), capsys)
