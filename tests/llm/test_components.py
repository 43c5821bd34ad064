"""Test connected components and skew-aware joins on hot keys."""

import random

from pyspark.sql.functions import count, expr, spark_partition_id

from tests.llm.helpers import reference_components
from touchline.functions.frames import create_local_dataframe
from touchline.llm import skew
from touchline.llm.components import EDGES_SCHEMA, connected_components


def test_chain_and_star_components_merge_across_tasks(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    nodes = random.Random(0).sample(range(-500, 500), 100)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *((nodes[40], other) for other in nodes[41:90]),
    ]
    edges += [(nodes[95], nodes[96]), (nodes[96], nodes[95]), (nodes[99], nodes[99])]
    random.Random(1).shuffle(edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGES_SCHEMA), links_per_task=20
    ).collect()
    expected = reference_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_skew_aware_join_keeps_hot_key_spread_across_partitions(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "HOT_KEYS", 10)
    skewed_df = spark.range(0, 600, 1, 6).withColumn(
        "key", expr("if(id % 3 = 0, -1, id)")
    )
    lookup_df = (
        skewed_df.where("key < 590").groupBy("key").agg(count("*").alias("uses"))
    )
    joined_df = skew.skew_aware_join(skewed_df, lookup_df, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    joined_df = joined_df.toPandas()
    assert sorted(joined_df.id) == list(range(600))
    assert joined_df.uses.isna().sum() == 7
    assert set(joined_df.query("key == -1").uses) == {200}
    assert joined_df.query("key == -1").task.nunique() == 6
