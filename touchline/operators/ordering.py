"""Order-dependent operators that never sort a whole table, or a whole group, in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    first,
    lit,
    row_number,
    spark_partition_id,
)

from touchline.functions.frames import union_by_name
from touchline.workspace import materialize, partition_count

_SLICE = "_slice"
_IS_DATA = "_is_data"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_through`` (inclusive running sum) and ``<name>_total`` for each of ``sum_cols``.

    Both are computed per group, and ``order_by`` must be unique within a group. A plain window
    would process each group in a single task. Instead, rows are range-partitioned evenly, and each
    partition starts with an offset row per group holding the sums of the preceding partitions.
    """
    ranged_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    partitioned_df = materialize(ranged_df)

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            _SLICE,
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        )
    )

    running_window = (
        Window.partitionBy(_SLICE, *group_cols)
        .orderBy(asc_nulls_first(_IS_DATA), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_through": F.sum(name).over(running_window) for name in sum_cols
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    return (
        union_by_name([partitioned_df.withColumn(_IS_DATA, lit(True)), offsets_df])
        .repartitionById(max(partition_count(partitioned_df), 1), _SLICE)
        .withColumns({**running_sums, **totals})
        .filter(_IS_DATA)
        .drop(_SLICE, _IS_DATA)
    )


def head(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with a 1-based ``rank``. Each task keeps only ``n`` rows."""
    head_df = df.orderBy(*order_by).limit(n)
    return head_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows with a 1-based ``rank`` in ascending sort order."""
    tail_df = df.orderBy(*(desc(name) for name in order_by)).limit(n)
    return tail_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Spark applies the per-group limit before the shuffle, so a skewed group is not a bottleneck.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
