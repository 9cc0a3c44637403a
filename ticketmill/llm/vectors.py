"""Helpers for validating and sampling embedding tables, and converting them to matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, desc, expr, lit, pmod, when, xxhash64

from ticketmill.llm.arrays import Ragged
from ticketmill.workspace import checkpoint

_IS_VALID_VECTOR_SQL = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def prepare_vectors(
    embeddings: DataFrame, width: int | None = None
) -> tuple[DataFrame, int, int]:
    """Return one `vector` per `vec_id` (null if invalid), the number of valid vectors, and their dimension.

    A vector is invalid if it is null or all zeros, contains a null or non-finite value, or its dimension differs
    from `width`, which defaults to the most common dimension. Rows with a null id are dropped, and duplicate ids
    keep the greatest finite, non-zero vector.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    typed = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    max_valid_vector = expr(f"max(if({_IS_VALID_VECTOR_SQL}, vector, NULL)) AS vector")
    deduplicated = checkpoint(
        typed.where("vec_id IS NOT NULL").groupBy("vec_id").agg(max_valid_vector)
    )
    width_counts = (
        deduplicated.groupBy(array_size("vector").alias("width"))
        .count()
        .where("width IS NOT NULL")
    )
    width_row = (
        (width_counts.where(col("width") == width) if width else width_counts)
        .orderBy(desc("count"), "width")
        .first()
    )
    width, count = width_row or (width or 1, 0)
    return (
        deduplicated.withColumn(
            "vector", when(array_size("vector") == width, col("vector"))
        ),
        count,
        width,
    )


def sample_rows(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample up to `sample_size` of `row_count` rows by id hash, pre-filtering to keep the sort small."""
    hash_bucket = pmod(xxhash64("vec_id", lit("sample")), lit(max(row_count, 1)))
    return (
        df.where(hash_bucket < 2 * sample_size + 32)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return Ragged.of_lists(vectors).values.astype(np.float64).reshape(len(vectors), -1)


def binary_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a byte matrix with one row per value."""
    return Ragged.of_bytes(column).values.reshape(len(column), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()
