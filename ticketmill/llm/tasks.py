"""Helpers for running NumPy code over DataFrame partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ticketmill.llm.arrays import run_starts
from ticketmill.workspace import upload_package

Batches = Iterator[pa.RecordBatch]

SLICE_SIZE = 1 << 20
_ROW_OVERHEAD = 64


def named(name: str) -> Column:
    """Return a column reference with the name quoted, so dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the batch functions expect."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    size: int = SLICE_SIZE,
) -> Batches:
    """Split batches into slices with about `size` bytes or list elements in `column`.

    Rows are never split, so a slice can exceed `size` by one row. Each slice has at most `size / 64 + 1` rows.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD, dtype=np.int64
        )
        for start, end in pairwise([*run_starts(cumulative_sizes // size), len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Upload this package to the executors and apply `func` with `mapInArrow`."""
    upload_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Batches], schema: str
) -> DataFrame:
    """Group by integer key columns and apply `func` to each group. The caller must bound the group size.

    Unlike `applyInArrow`, this sends many groups to Python in one batch, which reduces overhead for small groups.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        for group in iter_key_groups(batches, keys):
            yield from func(group)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )


def iter_key_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with equal integer keys, including groups that span batches."""
    pending, pending_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        starts = np.unique(
            np.concatenate([run_starts(column) for column in key_columns])
        )
        for start, end in pairwise([*starts, len(batch)]):
            key = [column[start] for column in key_columns]
            if pending and key != pending_key:
                yield pa.Table.from_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = key
    if pending:
        yield pa.Table.from_batches(pending)


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols` for every row, followed by the columns that `func` computes from `input_col`.

    A computed column replaces a kept column with the same name. Does not shuffle.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in computed_schema.names
    ]
    input_df = df.select(*map(named, passthrough_cols), input_col)
    output_schema = StructType(input_df.schema.fields[:-1] + computed_schema.fields)

    def compute_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, len(passthrough_cols)):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *func(values)], names=output_schema.names
            )

    return map_batches(_with_positional_names(input_df), compute_columns, output_schema)


def filter_by_text(
    documents: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose `text` satisfies `predicate`, preserving all columns. Does not shuffle."""
    documents = documents.withColumn("text", col("text").cast("string"))
    text_index = documents.columns.index("text")

    def filter_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, text_index):
            yield batch.filter(predicate(batch.column(text_index)))

    positional_df = _with_positional_names(documents)
    return map_batches(positional_df, filter_batches, positional_df.schema).toDF(
        *documents.columns
    )


def sum_counts(
    documents: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Sum count vectors of length `size` over all texts, pre-aggregating within each partition."""

    def count_partition(batches: Batches) -> Batches:
        counts = sum(
            (count_fn(batch["text"]) for batch in slice_batches(batches)),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        documents.select(col("text").cast("string")),
        count_partition,
        "counter long, count long",
    )
    totals = partial_counts.groupBy("counter").sum("count").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, because `mapInArrow` does not support duplicate or dotted names."""
    return df.toDF(*[f"c{index}" for index in range(len(df.columns))])
