"""Exactly-once delivery of micro-batches to a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from ticketmill.session import borrowed_defaults
from ticketmill.sources.stored import StoredTable
from ticketmill.workspace import cached

INTERVAL_SETTING = "spark.ticketmill.stream.interval"

# Writes one micro-batch under a commit label.
BatchWriter = Callable[[DataFrame, str], object]


def start_stream(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, resuming from `table`'s checkpoint if present.

    After a restart, Spark replays the last batch with the same rows and batch ID. The ID labels the commit, so
    replays are idempotent, provided that `write_batch` commits to `table` last. The query stops once it has
    caught up, unless the session configures a trigger interval.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # Stateful operators save their state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, label)

    return _start_query(stream_df, table, process_batch, output_mode)


def start_stateful_stream(
    stream_df: DataFrame,
    state_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, DataFrame, str], object],
) -> StreamingQuery:
    """Like `start_stream`, but `write_batch` also receives the rows of `state_df` updated by the batch.

    `state_df` is an aggregate of the same stream, such as the minimum row number per ID. Only the aggregate is
    kept in state, never the input rows; hot keys are pre-aggregated before the shuffle; and a batch never reads
    the output of earlier batches. Replayed batches are passed to `write_batch` again, where each table skips
    labels it has already committed, so several tables can be written concurrently.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            batch_df.count()
            write_batch(
                *[
                    batch_df.where(isnotnull(column)).select(f"{column}.*")
                    for column in batch_df.columns
                ],
                label,
            )

    combined_df = stream_df.select(struct("*").alias("row")).unionByName(
        state_df.select(struct("*").alias("memory")), allowMissingColumns=True
    )
    return _start_query(combined_df, table, process_batch, "update")


def _start_query(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: BatchWriter,
    output_mode: str,
) -> StreamingQuery:
    interval = stream_df.sparkSession.conf.get(INTERVAL_SETTING, None)
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/_stream"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query captures the session config when it starts.
    with borrowed_defaults(stream_df.sparkSession):
        return writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        ).start()
