"""Process Arrow data in slices so Python worker memory does not scale with batch size."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20

# Spark's default text batches are tens of megabytes, and both the JVM and the worker hold copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Yield non-empty slices in row order, each at most ``SLICE_BYTES`` or a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            mid = len(batch) // 2
            yield from slice_batches([batch.slice(0, mid), batch.slice(mid)])
        elif len(batch):
            yield batch


def slice_on_group_boundaries(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Slice rows sorted by an integer ``key`` only between groups. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        if last_group_start := np.searchsorted(keys, keys[-1]):
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def map_slices(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply the element-wise function ``func`` to slices of ``column`` as an Arrow UDF.

    Sets a small Arrow batch size on the active session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches))

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(column)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()
