"""Streaming queries over web form complaints and the text service's replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ticketmill.functions.numbers import seconds_between
from ticketmill.ml.triage import TriageModels
from ticketmill.operators.junk import JunkDetector
from ticketmill.operators.knowledge import KnowledgeIndex, questions
from ticketmill.sources.stored import StoredTable
from ticketmill.streaming.sink import BatchWriter, start_stream, start_stateful_stream
from ticketmill.workspace import cached

_HOURLY_COUNT_COLUMNS = ("complaints", "empty_complaints", "junk_complaints")
# Number of salt buckets that spread a complaint's replies across tasks. Existing stream state depends on this value.
_REPLY_SALT_BUCKETS = 8


def _start_deduplicated_stream(
    complaints: DataFrame, table: StoredTable, write_batch: BatchWriter
) -> StreamingQuery:
    """Pass each complaint to `write_batch` once, however late its duplicates arrive.

    The state counts deliveries per ID, and a complaint is new if all of them are in the current batch. Unlike
    streaming `dropDuplicates`, this pre-aggregates a hot key's duplicates before the shuffle.
    """
    delivery_count = count("*").alias("deliveries")

    def write_new_complaints(
        batch_df: DataFrame, totals: DataFrame, label: str
    ) -> None:
        deduplicated_df = batch_df.groupBy("complaint_id").agg(
            delivery_count, first(struct("*")).alias("complaint")
        )
        # A broadcast join would send every ID in the stream through the driver, one batch at a time.
        totals = totals.toDF("counted_id", "total").hint("merge")
        # Use >= because equality would add the count to the join key and reshuffle the deduplicated complaints.
        is_new = expr("complaint_id = counted_id AND deliveries >= total")
        write_batch(
            deduplicated_df.join(totals, is_new, "left_semi").select("complaint.*"),
            label,
        )

    return start_stateful_stream(
        complaints,
        complaints.groupBy("complaint_id").agg(delivery_count),
        table,
        write_new_complaints,
    )


def triage(
    complaints: DataFrame,
    models: TriageModels,
    junk_detector: JunkDetector,
    table: StoredTable,
) -> StreamingQuery:
    """Append a verdict for each new complaint, plus a category and priority for valid complaints."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.append(models.triage(batch_df, junk_detector, "submitted_at"), label)

    return _start_deduplicated_stream(complaints, table, write_batch)


def count_junk(
    complaints: DataFrame, junk_detector: JunkDetector, table: StoredTable
) -> StreamingQuery:
    """Maintain hourly counts of total, empty and junk complaints, adding each batch to the stored counts."""
    hour = col("submitted_at").cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour("submitted_at")
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        counts = junk_detector.verdicts(batch_df, "submitted_at").select(
            hour.alias("hour_start"),
            lit(1).alias("complaints"),
            expr("int(verdict = 'empty') AS empty_complaints"),
            expr("int(verdict = 'junk') AS junk_complaints"),
        )
        if table.exists():
            counts = counts.unionByName(table.read().select(counts.columns))
        hourly_counts = counts.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS]
        )
        rejected_share = expr("(empty_complaints + junk_complaints) / complaints")
        table.replace(hourly_counts.withColumn("rejected_share", rejected_share), label)

    return _start_deduplicated_stream(complaints, table, write_batch)


def attach_cases(
    complaints: DataFrame, index: KnowledgeIndex, table: StoredTable
) -> StreamingQuery:
    """Append the IDs and concatenated documents of the nearest cases for each new complaint that has text."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            table.append(
                index.with_sources(batch_df).select(
                    "complaint_id", "case_ids", "context"
                ),
                label,
            )

    return _start_deduplicated_stream(
        questions(complaints).select("complaint_id", "embedding"), table, write_batch
    )


def match_replies(
    complaints: DataFrame, replies: DataFrame, subtotals: StoredTable
) -> StreamingQuery:
    """Join replies to complaints regardless of arrival order, and append per-complaint subtotals for each batch.

    The join keeps IDs and timestamps in state, so a batch's cost depends only on its own rows.
    `compute_reply_latency` aggregates the result.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        by_complaint = batch_df.groupBy("complaint_id", "submitted_at")
        subtotals.append(
            by_complaint.agg(
                count("reply").alias("replies"), F.min("reply").alias("first")
            ),
            label,
        )

    submissions = complaints.select("complaint_id", "submitted_at").dropDuplicates(
        ["complaint_id"]
    )
    salted_replies = replies.select(
        "*", pmod(F.hash("reply_id"), lit(_REPLY_SALT_BUCKETS)).alias("salt")
    )
    matches = (
        submissions.withColumn(
            "salt", explode(sequence(lit(0), lit(_REPLY_SALT_BUCKETS - 1)))
        )
        .join(
            salted_replies.select("complaint_id", "salt", "received_at", "reply_id"),
            ["complaint_id", "salt"],
        )
        .where("received_at >= submitted_at")
        .select(*submissions.columns, struct("received_at", "reply_id").alias("reply"))
    )
    return start_stream(
        matches.unionByName(submissions, allowMissingColumns=True),
        subtotals,
        write_batch,
    )


def compute_reply_latency(subtotals: DataFrame) -> DataFrame:
    """Return each complaint's reply count since submission, first reply ID and time to first reply."""
    return (
        subtotals.groupBy("complaint_id", "submitted_at")
        .agg(F.sum("replies").alias("replies"), F.min("first").alias("first"))
        .withColumn("first_reply_id", col("first.reply_id"))
        .withColumn(
            "wait_seconds",
            seconds_between("submitted_at", "first.received_at").cast("double"),
        )
        .drop("first")
    )
