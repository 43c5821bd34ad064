"""Pivot and unpivot between long format and wide tables with columns named by integer codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from touchline.functions.columns import all_not_null, array_sql, is_finite


def collect_pivot_values(df: DataFrame, pivot_col: str) -> list[str]:
    """Return the distinct non-null values of ``pivot_col`` as column names, in numeric order.

    Like Spark's ``pivot``, fails if there are more than ``spark.sql.pivotMaxValues`` values.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = (
        df.select(pivot_col)
        .filter(all_not_null(pivot_col))
        .distinct()
        .take(max_values + 1)
    )
    if len(distinct_rows) > max_values:
        raise ValueError(
            f"{pivot_col} has over {max_values} values; raise spark.sql.pivotMaxValues"
        )
    return [str(code) for (code,) in sorted(distinct_rows)]


def filter_valid_values(
    df: DataFrame, key_cols: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Keep the rows that can be pivoted: non-null key and pivot columns, and a finite value."""
    return df.filter(all_not_null(*key_cols, pivot_col) & is_finite(value_col))


def pivot_mean(
    df: DataFrame,
    key_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str] | None = None,
    weight: str | None = None,
    count: str | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per pivot value, holding the mean or null.

    ``weight`` names a column of row weights. ``count`` names an extra output column for the number
    of valid input rows.

    Spark's ``pivot`` shuffles one row per key and pivot value. Filtered aggregates build the wide
    rows before the shuffle, which also reduces a hot key to one row per task.
    """
    valid_df = filter_valid_values(df, key_cols, pivot_col, value_col)
    pivot_values = (
        collect_pivot_values(valid_df, pivot_col)
        if pivot_values is None
        else pivot_values
    )
    row_weight = lit(1.0) if weight is None else col(weight).cast("double")
    weighted_df = valid_df.withColumns(
        {"_weight": row_weight, "_amount": col(value_col) * row_weight}
    )

    def build_mean_expr(code: str) -> Column:
        filter_clause = f"FILTER (WHERE `{pivot_col}` = {int(code)})"
        return expr(
            f"sum(_amount) {filter_clause} / sum(_weight) {filter_clause} AS `{code}`"
        )

    wide_df = weighted_df.groupBy(*key_cols).agg(
        F.count("*").alias("_count"), *map(build_mean_expr, pivot_values)
    )
    return (
        wide_df.withColumnRenamed("_count", count) if count else wide_df.drop("_count")
    )


def get_value_columns(wide_df: DataFrame, key_cols: Sequence[str]) -> list[str]:
    """Return the non-key columns of a wide table."""
    return [name for name in wide_df.columns if name not in key_cols]


def unpivot(
    wide_df: DataFrame,
    key_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot a wide table to long format, keeping nulls and casting column names to integers."""
    pivot_values = (
        get_value_columns(wide_df, key_cols) if pivot_values is None else pivot_values
    )
    values = expr(array_sql(f"`{code}`" for code in pivot_values)).cast("array<double>")
    code = expr(array_sql(pivot_values)).cast("array<int>")[col("_place")]
    exploded_df = wide_df.select(
        *key_cols, posexplode(values).alias("_place", value_col)
    )
    return exploded_df.select(*key_cols, code.alias(pivot_col), value_col)


def drop_empty_columns(wide_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop the value columns that contain only nulls."""
    non_null_df = unpivot(wide_df, key_cols, "code", "value").filter(
        all_not_null("value")
    )
    return wide_df.select(*key_cols, *collect_pivot_values(non_null_df, "code"))
