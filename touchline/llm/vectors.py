"""Shared helpers for embedding DataFrames with ``vec_id`` and ``embedding`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    forall,
    isnotnull,
    lit,
    transform,
    when,
)

from touchline.functions.columns import is_finite
from touchline.llm.batches import list_lengths


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    return coalesce(forall(vector, lambda component: is_finite(component)), lit(False))


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return the smallest valid ``embedding`` per non-null ``vec_id``, or null if none is valid."""
    valid_embedding = when(is_valid_vector("embedding"), col("embedding"))
    with_id_df = embeddings.filter(isnotnull("vec_id"))
    return with_id_df.groupBy("vec_id").agg(F.min(valid_embedding).alias("embedding"))


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Returns null for invalid vectors."""
    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_valid_vector(vector), quantized)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding those shorter than ``width``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < list_lengths(lists)[:, None]] = lists.flatten().to_numpy()
    return matrix


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow and underflow."""
    matrix = to_padded_matrix(vectors, width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
