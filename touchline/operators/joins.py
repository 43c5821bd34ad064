"""Join utilities that handle null keys and data skew."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.columns import total
from touchline.workspace import materialize

# Row limit for broadcasting a table with a few numeric columns, about 150 MB in memory.
MAX_BROADCAST_ROWS = 2_000_000

# Maximum number of 64-bit words in a bitmap of hashed keys.
_BITMAP_WORDS = 1 << 19


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` allows; otherwise it is shuffled.

    Without the hint, Spark learns the size only after it has started shuffling the other side.
    """
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def hint_hash_join_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table with few enough rows per shuffle partition.

    The other side is then streamed instead of being sorted in memory.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if row_count <= num_partitions * MAX_BROADCAST_ROWS
        else df
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct values of ``keys``, with a broadcast hint if the result is small."""
    keys_df = materialize(df.select(*keys).distinct())
    return broadcast_if_small(keys_df, keys_df.count())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``; key columns appear once.

    No broadcast hint is added. Spark broadcasts a side that it measures to be small, and
    otherwise shuffles both sides and splits skewed partitions.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def anti_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    prefilter_keys: Sequence[str],
) -> DataFrame:
    """Perform a null-safe anti join, scanning ``left`` twice to shuffle only candidate matches.

    A size-limited bitmap records the hash of ``prefilter_keys``, a subset of ``keys``, for every
    row in ``right``. Rows in ``left`` whose bit is unset cannot match and bypass the anti join.
    """
    key_hash = xxhash64(*prefilter_keys)
    word_idx = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    # Equal values of different types hash differently, so cast to the left side's types.
    right_keys_df = right.select(
        *(col(name).cast(left.schema[name].dataType) for name in prefilter_keys)
    )
    bitmap_df = right_keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = left.join(broadcast(bitmap_df), word_idx == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    unmatched_df, candidates_df = (
        joined_df.where(condition).select(*left.columns)
        for condition in (~might_match, might_match)
    )
    return unmatched_df.unionByName(null_safe_join(candidates_df, right, keys, "anti"))


def apply_in_tiles(
    df: DataFrame,
    shared_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_tile: int = 8192,
) -> DataFrame:
    """Cogroup by salted key and apply ``func`` to tiles of about ``rows_per_tile`` rows.

    ``shared_df`` is replicated to every tile, so it must be bounded per key, like a model or index
    shard. ``df`` need not be: each key is salted into as many tiles as needed by hashing ``id_cols``.
    ``df`` is evaluated twice, first only to count its rows, and is never materialized.
    """
    tile_counts = materialize(
        df.groupBy(*keys).agg((count("*") / rows_per_tile).alias("_tiles"))
    )
    num_keys, num_full_tiles = tile_counts.agg(
        count("*"), ceil(total("_tiles"))
    ).first()
    tile_counts = broadcast_if_small(
        tile_counts.withColumn("_tiles", ceil("_tiles")), num_keys
    )
    # Use several tasks per core to balance load, once there is enough work to justify the overhead.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, min(2 * num_full_tiles, 6 * num_cores), num_full_tiles // 32
    )

    def group_by_tile(input_df: DataFrame, salt: Column) -> GroupedData:
        salted_df = (
            null_safe_join(input_df, tile_counts, keys)
            .withColumn("_tile", salt)
            .drop("_tiles")
        )
        # An explicit count stops Spark from coalescing partitions that are small but slow to process.
        return salted_df.repartition(num_partitions, *keys, "_tile").groupBy(
            *keys, "_tile"
        )

    def apply_if_matched(left: pa.Table, right: pa.Table) -> pa.Table:
        has_both_sides = left.num_rows and right.num_rows
        return (
            func(left, right)
            if has_both_sides
            else to_arrow_schema(schema).empty_table()
        )

    row_salt = pmod(xxhash64(*id_cols), "_tiles")
    all_salts = explode(sequence(lit(0).cast("long"), col("_tiles") - 1))
    cogrouped = group_by_tile(df, row_salt).cogroup(group_by_tile(shared_df, all_salts))
    return cogrouped.applyInArrow(apply_if_matched, schema)
