"""Block nested loop join of one table's tiles with another's pages, without materializing pairs.

A shuffle would write each tile once per page. Instead, both tables are serialized and stored once,
and each task holds one tile while streaming its subset of the pages. Disk usage therefore scales
with the combined size of the tables, and memory usage with the size of a tile.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from touchline.workspace import materialize, partition_count

# IDs from ``monotonically_increasing_id`` start at a multiple of this in every partition.
_ROW_IDS_PER_PARTITION = 1 << 33


def pack_blocks(df: DataFrame, block_id: Column, num_blocks: int) -> DataFrame:
    """Serialize the rows of each ``block_id`` into one Arrow IPC value and materialize the result.

    IDs must be below ``num_blocks``, and each block must be small enough to store as one value.
    """

    def serialize_block(block: pa.Table) -> pa.Table:
        payload = block.drop_columns("_piece").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema) as writer:
            writer.write_table(payload)
        return pa.table(
            {"number": block["_piece"][:1], "piece": [sink.getvalue().to_pybytes()]}
        )

    partitioned_df = df.withColumn("_piece", block_id.cast("int")).repartitionById(
        num_blocks, "_piece"
    )
    return materialize(
        partitioned_df.groupBy("_piece").applyInArrow(
            serialize_block, "number int, piece binary"
        )
    )


def sweep(
    tiles_df: DataFrame,
    pages_df: DataFrame,
    func: Callable[[pa.Table, Iterator[pa.Table]], list[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``func(tile, pages)`` so that every pair of packed tile and page is processed once.

    Each call produces its own results for the tile, so the pages are split across several calls
    only when there are fewer tiles than cores.
    """
    num_cores = tiles_df.sparkSession.sparkContext.defaultParallelism
    num_page_partitions = math.ceil(num_cores / max(partition_count(tiles_df), 1))

    def deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
        return pa.ipc.open_stream(payload.as_py()).read_all()

    def apply_per_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for _, tile_pairs in groupby(pairs, itemgetter(0)):
            tile, first_page = map(deserialize_block, next(tile_pairs)[1:])
            yield from func(
                tile,
                chain(
                    [first_page], (deserialize_block(page) for *_, page in tile_pairs)
                ),
            )

    # Spark streams the left side of a cross join and buffers the right, here a single tile.
    streamed_df = pages_df.select(col("piece").alias("page")).coalesce(
        num_page_partitions
    )
    pairs_df = streamed_df.hint("shuffle_replicate_nl").crossJoin(tiles_df)
    tile_on_first_row = when(
        monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0, col("piece")
    )
    return pairs_df.select(
        "number", tile_on_first_row.alias("tile"), "page"
    ).mapInArrow(apply_per_tile, schema)
