"""Top-N selection, ranking and running totals for groups of any size."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from ticketmill.operators.joins import get_shuffle_partitions
from ticketmill.workspace import checkpoint

MERGE_WIDTH = 64


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows of a shuffled DataFrame. Intended for limits in the thousands.

    A plain sort and limit sends `limit` rows from every partition to a single node. When there are many
    partitions, their top rows are first merged into `MERGE_WIDTH` partitions.
    """
    if get_shuffle_partitions(df) > MERGE_WIDTH:
        partition_row_index = monotonically_increasing_id() % 2**33
        df = (
            df.sortWithinPartitions(*order_by)
            .where(partition_row_index < limit)
            .repartition(MERGE_WIDTH)
        )
    return df.orderBy(*order_by).limit(limit)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark plans a rank filter as a partial group limit before the shuffle, so a hot key shuffles
    at most `limit` rows per input partition. This optimization applies to limits up to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, preselecting candidates within each partition before the shuffle."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    max_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `weight_before`, the sum of `weight` over a group's preceding rows, and `weight_total`, the group total.

    `max_columns` maps additional output names to columns whose maximum over the preceding rows is computed.
    `order_by` must be unique within a group.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly
    by (keys, order_by) and each partition is scanned independently. Groups that span multiple partitions
    are then offset by their subtotals from the preceding partitions.
    """
    max_columns, num_partitions = max_columns or {}, get_shuffle_partitions(df)
    partitioned_df = checkpoint(
        df.withColumn("_weight", weight)
        .repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    subtotals_df = partitioned_df.groupBy(range_keys).agg(
        F.sum("_weight").alias("_weight"),
        *[F.max(column).alias(name) for name, column in max_columns.items()],
    )
    # This window processes one subtotal per range, so it stays small even when `keys` is empty.
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = subtotals_df.select(
        *[col(name).alias(f"_carried{name}") for name in range_keys],
        count("*").over(group_window).alias("_ranges"),
        F.sum("_weight").over(group_window).alias("_carried_total"),
        F.sum("_weight").over(preceding_ranges).alias("_carried_before"),
        *[
            F.max(name).over(preceding_ranges).alias(f"_carried{name}")
            for name in max_columns
        ],
    ).where("_ranges > 1")

    # Only a range's first and last groups can span other ranges, so at most two rows per partition are broadcast.
    join_condition = reduce(
        operator.and_, [equal_null(name, f"_carried{name}") for name in range_keys]
    )
    joined_df = partitioned_df.repartitionById(num_partitions, "_range").join(
        broadcast(offsets_df), join_condition, "left"
    )
    range_window = Window.partitionBy(range_keys)
    preceding_rows = range_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return joined_df.select(
        *df.columns,
        (
            zeroifnull("_carried_before")
            + zeroifnull(F.sum("_weight").over(preceding_rows))
        ).alias("weight_before"),
        coalesce("_carried_total", F.sum("_weight").over(range_window)).alias(
            "weight_total"
        ),
        *[
            greatest(f"_carried{name}", F.max(column).over(preceding_rows)).alias(name)
            for name, column in max_columns.items()
        ],
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    numbered_df = with_running_total(df, keys, order_by, lit(1))
    return numbered_df.withColumnRenamed("weight_before", output_column).drop(
        "weight_total"
    )
