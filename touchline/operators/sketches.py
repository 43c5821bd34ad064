"""Sketch-based estimates with error bounds, for columns too large to count or sort exactly."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from touchline.functions.columns import all_not_null, array_sql
from touchline.functions.frames import create_local_dataframe
from touchline.operators.metrics import area_under_roc

# A KLL sketch of this size has a normalized rank error below 0.0002 at 99% confidence. Querying it
# at _NUM_SKETCH_POINTS evenly spaced ranks adds half a step, keeping the total below 0.0005.
_SKETCH_SIZE = 16_384
_NUM_SKETCH_POINTS = 2000

# Salt buckets: each group's partial sketches are merged by up to this many tasks instead of one.
_LANES = 64

# Distinct counts are exact up to 2 ** _LOG2_NOMINAL_ENTRIES values, with a standard error of 0.8%
# beyond that.
_LOG2_NOMINAL_ENTRIES = 14


def compute_sketch_points(
    df: DataFrame, groups: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Summarize each group's finite values as a bounded number of weighted points per column.

    ``ordinal`` is the column's index in ``columns``. The ``weight`` of its points sums to its value
    count, and their distribution approximates the true one at every ``value``. The exact minimum
    and maximum are included with zero weight.
    """

    def build_summary_sql(name: str) -> str:
        value = f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
        return (
            f"struct(count({value}) AS size, array(min({value}), max({value})) AS extremes,"
            f" kll_sketch_agg_double({value}, {_SKETCH_SIZE}) AS sketch)"
        )

    ranks_json = lit(
        json.dumps([(i + 0.5) / _NUM_SKETCH_POINTS for i in range(_NUM_SKETCH_POINTS)])
    )
    quantiles = kll_sketch_get_quantile_double(
        "col.sketch", from_json(ranks_json, "array<double>")
    )
    values = posexplode(concat("col.extremes", quantiles)).alias("place", "value")
    weight = when(col("place") < 2, 0.0).otherwise(col("size") / _NUM_SKETCH_POINTS)
    return (
        df.withColumn("lane", spark_partition_id() % _LANES)
        .groupBy(*groups, "lane")
        .agg(expr(array_sql(map(build_summary_sql, columns))).alias("summaries"))
        .select(*groups, posexplode("summaries").alias("ordinal", "col"))
        .filter(col("col.size") > 0)
        .select(*groups, "ordinal", "col.size", values)
        .select(*groups, "ordinal", "value", weight.alias("weight"))
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], weight: str
) -> DataFrame:
    """Return an ``estimate`` per ``column_name`` and ``percent``, with rank error at most 0.001.

    The estimates at 0 and 100, and ``value_count``, are exact. Each row counts ``weight`` times.
    Sketches do not support weights, so a row is added to one sketch per set bit of its weight.
    """
    bits_sql = array_sql(f"`{weight}` & {1 << bit}L" for bit in range(63))
    weight_bits = explode(expr(f"if(`{weight}` = 1, array(1L), {bits_sql})"))
    exploded_df = df.withColumn("times", weight_bits).filter(col("times") > 0)
    points_df = (
        compute_sketch_points(exploded_df, ["times"], columns)
        .groupBy("ordinal", "value")
        .agg(F.sum(col("weight") * col("times")).alias("weight"))
    )
    column_window = Window.partitionBy("ordinal")
    cdf = F.sum("weight").over(column_window.orderBy("value")) / F.sum("weight").over(
        column_window
    )
    quantile = F.min(when(col("share") * 100 >= col("percent"), col("value")))
    percentile_rows = [
        (i, name, percentile)
        for i, name in enumerate(columns)
        for percentile in percentiles
    ]
    return (
        create_local_dataframe(
            df.sparkSession,
            percentile_rows,
            "ordinal int, column_name string, percent int",
        )
        .join(points_df.withColumn("share", cdf), "ordinal", "left")
        .groupBy("column_name", "percent")
        .agg(
            _round_weight(F.sum("weight")).alias("value_count"),
            when(col("percent") == 100, F.max("value"))
            .otherwise(quantile)
            .alias("estimate"),
        )
    )


def approximate_roc_auc(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ``roc_auc`` within 0.002 in one pass, shuffling only sketches.

    The sketches are rank-based, so the error bound also holds for clustered or tied scores.
    """
    points_df = compute_sketch_points(scores, [*groups, "label"], ["score"])
    counts_df = points_df.groupBy(*groups, "value").agg(
        F.sum(col("weight") * col("label")).alias("positives"),
        F.sum(col("weight") * (1 - col("label"))).alias("negatives"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*groups).orderBy("value")
    )
    return (
        counts_df.withColumn("negatives_through", cumulative_negatives)
        .groupBy(*groups)
        .agg(
            _round_weight(F.sum("positives")).alias("positives"),
            _round_weight(F.sum("negatives")).alias("negatives"),
            F.round(area_under_roc(), 9).alias("roc_auc"),
        )
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a Theta sketch, which is unaffected by row order or duplicates."""
    return theta_sketch_agg(column, _LOG2_NOMINAL_ENTRIES)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Return an aggregate that merges ``distinct_sketch`` results into a distinct count estimate."""
    return theta_sketch_estimate(theta_union_agg(sketch_col, _LOG2_NOMINAL_ENTRIES))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return exact counts of the integers making up at least ``share`` of a column's non-nulls.

    The first pass finds candidates with a fixed number of counters per column and has no false
    negatives. The second counts each candidate and groups all other values into one bucket.
    """
    candidates = df.stat.freqItems(list(columns), share / 2).first()
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            all_not_null(name).alias("present"),
            when(col(name).isin([v for v in values if v is not None]), col(name)).alias(
                "id"
            ),
        )
        for name, values in zip(columns, candidates)
    ]
    counts_df = (
        df.select(inline(array(*column_structs)))
        .filter("present")
        .groupBy("column_name", "id")
        .agg(count("*").alias("row_count"))
        .withColumn("total", F.sum("row_count").over(Window.partitionBy("column_name")))
    )
    return counts_df.filter(
        all_not_null("id") & (col("row_count") / col("total") >= share)
    )


def _round_weight(weight: Column) -> Column:
    return coalesce(F.round(weight), lit(0)).cast("long")
