"""Join and aggregation helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from touchline.functions.columns import total
from touchline.operators.joins import broadcast_if_small
from touchline.workspace import materialize

# A key is hot if it holds more than 1 / HOT_KEYS of all rows, so fewer than HOT_KEYS keys are hot.
HOT_KEYS = 10_000


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` must be inner or left.

    The ``uses`` column of ``lookup`` holds each key's row count in ``rows``. Hot keys use a
    broadcast join, so only the remaining rows are shuffled. Both inputs are read more than once
    and should be stored or materialized.
    """
    is_hot = col("uses") > lookup.agg(total("uses")).first()[0] / HOT_KEYS
    hot_lookup = lookup.filter(is_hot)
    cold_lookup = lookup.filter(~is_hot)
    cold_df = rows.join(broadcast(hot_lookup.select(key)), key, "anti")
    return rows.join(broadcast(hot_lookup), key).unionByName(
        cold_df.join(cold_lookup, key, how)
    )


def find_hot_keys(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return keys with more than ``size`` rows and their ``count``, broadcast if small enough."""
    hot_keys_df = materialize(rows.groupBy(key).count().filter(col("count") > size))
    return broadcast_if_small(hot_keys_df, hot_keys_df.count())
