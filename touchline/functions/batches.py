"""Helpers for converting between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batch = pa.RecordBatch | pa.Table

# NumPy is fastest on chunks of about this many elements because they fit in the CPU cache.
CHUNK_SIZE = 1 << 15


def column_to_numpy(batch: Batch, name: str) -> np.ndarray:
    """Convert a numeric column to a NumPy array, with nulls as NaN."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def columns_to_matrix(batch: Batch, names: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a float64 matrix, with nulls as NaN."""
    matrix = np.empty((batch.num_rows, len(names)), order="F")
    for i, name in enumerate(names):
        matrix[:, i] = column_to_numpy(batch, name)
    return matrix


def flatten_list_column(batch: Batch, name: str) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    column = batch.column(name)
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(zero_copy_only=False)


def list_column_to_matrix(batch: Batch, name: str) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flatten_list_column(batch, name).reshape(batch.num_rows, -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` without the bounds check, which costs more than the lookup itself."""
    return values.take(indices, axis, mode="wrap")


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    sizes: Sequence[int],
) -> list[np.ndarray]:
    """Sum the vectors returned by ``batch_fn`` across all batches; ``sizes`` gives their lengths.

    Each task emits its partial sums once and the executors aggregate them by index, so the amount
    of data collected to the driver is independent of the number of rows or tasks.
    """
    size = sum(sizes)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (
            np.concatenate(batch_fn(batch)) for batch in batches if batch.num_rows
        )
        yield pa.record_batch(
            {"place": np.arange(size), "amount": sum(vectors, np.zeros(size))}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "place long, amount double")
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.zeros(size)
    sums[column_to_numpy(totals, "place")] = column_to_numpy(totals, "amount")
    return np.split(sums, np.cumsum(sizes)[:-1])
