"""Training data partitioned into blocks for iterative algorithms.

Each iteration sends a small model to the executors and collects fixed-size aggregates, so communication
cost is independent of the row count. As in Spark ML's own solvers, iterations run on a cached RDD to
avoid repeated query planning.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import InputError
from ticketmill.operators.joins import estimate_size_bytes
from ticketmill.schema import KEY
from ticketmill.sparse import Postings
from ticketmill.workspace import upload_package

BLOCK_ROWS = 100_000
MIN_BLOCKS = 4
MODEL_BYTES_CONF_KEY = "spark.ticketmill.model.maxBytes"
DEFAULT_MODEL_BYTES = 512 << 20
_SIZE_CHECK_ROW_THRESHOLD = 100_000
_MERGE_FAN_IN = 16


class Block(NamedTuple):
    """The features and class codes for one partition of training rows."""

    postings: Postings
    codes: np.ndarray

    COLUMNS = ("indices", "values", "code")

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Block":
        """Build a block from a record batch containing `COLUMNS`."""
        return cls(
            Postings.from_arrow(batch["indices"], batch["values"]),
            batch["code"].to_numpy(),
        )


def check_model_size(spark: SparkSession, size_bytes: int, part_name: str) -> None:
    """Raise `InputError` if a model part is too large to hold on the driver and on every executor."""
    max_bytes = int(spark.conf.get(MODEL_BYTES_CONF_KEY, str(DEFAULT_MODEL_BYTES)))
    if size_bytes > max_bytes:
        raise InputError(
            f"The {part_name} take {size_bytes} bytes, more than the {max_bytes} that {MODEL_BYTES_CONF_KEY} allows"
        )


def collect_model_part(df: DataFrame, part_name: str) -> pa.Table:
    """Collect a model part to the driver. Large tables are size-checked before being collected in full."""
    head = df.limit(_SIZE_CHECK_ROW_THRESHOLD).toArrow()
    is_complete = len(head) < _SIZE_CHECK_ROW_THRESHOLD
    check_model_size(
        df.sparkSession,
        head.nbytes if is_complete else estimate_size_bytes(df),
        part_name,
    )
    return head if is_complete else df.toArrow()


def to_blocks(df: DataFrame, row_count: int) -> RDD:
    """Convert training rows to an RDD with one `Block` per partition.

    Rows are hash-partitioned and sorted by ID, so blocks are balanced regardless of label skew
    and deterministic across clusters and recomputations.
    """
    upload_package(df.sparkSession)
    partitioned = df.repartition(
        max(MIN_BLOCKS, math.ceil(row_count / BLOCK_ROWS)), KEY
    ).sortWithinPartitions(KEY)
    serialized = partitioned.select(*Block.COLUMNS).mapInArrow(
        _serialize, "layout binary, content binary"
    )
    return serialized.rdd.mapPartitions(_deserialize)


def _serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to its own row, so only the worker that builds a block holds all of its rows."""
    for batch in batches:
        buffers = [batch.schema.serialize(), batch.serialize()]
        yield pa.record_batch(
            [[buffer.to_pybytes()] for buffer in buffers], ["layout", "content"]
        )


def _deserialize(packed: Iterator[tuple[bytes, bytes]]) -> list[Block]:
    batches = [
        pa.ipc.read_record_batch(
            pa.py_buffer(batch_bytes), pa.ipc.read_schema(pa.py_buffer(schema_bytes))
        )
        for schema_bytes, batch_bytes in packed
    ]
    if not batches:
        return []
    # Use the system pool: Arrow's default pool would retain this memory for the lifetime of the worker.
    combined_batch = pa.concat_batches(batches, pa.system_memory_pool())
    batches.clear()
    return [Block.from_arrow(combined_batch)]


def sum_by_key(rdd: RDD, num_partitions: int) -> RDD:
    """Sum (integer key, value) pairs on the executors, in source partition order for deterministic rounding."""

    def add_partition_id(partition_id: int, pairs: Iterator[tuple]) -> Iterator[tuple]:
        return (((key, partition_id), value) for key, value in pairs)

    def sum_sorted_pairs(pairs: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(pairs, lambda pair: pair[0][0]):
            yield key, reduce(add, map(itemgetter(1), group))

    shuffled = rdd.mapPartitionsWithIndex(
        add_partition_id
    ).repartitionAndSortWithinPartitions(num_partitions, itemgetter(0))
    return shuffled.mapPartitions(sum_sorted_pairs)


def tree_sum(rdd: RDD):
    """Sum one value per block, merging on the executors until at most `MIN_BLOCKS` remain to collect."""
    while (num_partitions := rdd.getNumPartitions()) > MIN_BLOCKS:
        keyed = rdd.mapPartitionsWithIndex(
            lambda partition_id, values: (
                (partition_id // _MERGE_FAN_IN, x) for x in values
            )
        )
        rdd = sum_by_key(keyed, math.ceil(num_partitions / _MERGE_FAN_IN)).values()
    return rdd.reduce(add)
