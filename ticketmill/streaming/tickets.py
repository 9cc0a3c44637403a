"""Streaming queries over export files and raw ticket rows."""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from ticketmill.functions.literals import create_local_df
from ticketmill.functions.parsing import is_missing
from ticketmill.operators.cleaning import cleaned_columns
from ticketmill.operators.identity import (
    PARSED_ID,
    deduplicate_by_id,
    id_violation,
    with_parsed_id,
)
from ticketmill.operators.outliers import Bounds
from ticketmill.operators.ranking import first_per_key
from ticketmill.operators.values import VALUE_RULES, breaks, cleaned, with_parsed_values
from ticketmill.schema import KEY, TICKET_FIELDS
from ticketmill.sources.csv_exports import ACCEPTED_SCHEMA, Exports
from ticketmill.sources.stored import StoredTable
from ticketmill.streaming.sink import start_stream, start_stateful_stream
from ticketmill.workspace import concurrently

STATUS_FIELDS = ("status", "priority")


def ingest_exports(
    files_df: DataFrame, input_dir: str, accepted: StoredTable, quarantine: StoredTable
) -> StreamingQuery:
    """Ingest new files from `input_dir`, appending well-formed records to `accepted` and rejects to `quarantine`."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Safe to collect: a micro-batch holds a bounded number of paths and no file contents.
        exports = Exports.arrived(
            accepted.spark, input_dir, [row.path for row in batch_df.collect()]
        )
        quarantine.append(exports.quarantine(), batch_label)
        accepted.append(exports.accepted().drop("position"), batch_label)

    accepted.create(create_local_df(accepted.spark, [], ACCEPTED_SCHEMA))
    return start_stream(files_df, accepted, write_batch)


def deduplicate_tickets(
    raw_df: DataFrame, table: StoredTable, counts_table: StoredTable
) -> StreamingQuery:
    """Upsert the row with the lowest `row_no` per valid ID into `table`, and each ID's row count into `counts_table`.

    Spark's `dropDuplicates` would keep whichever row arrives first. Tracking the minimum `row_no` in state lets
    a late-arriving row with a lower number replace it.
    """

    def write_batch(
        batch_df: DataFrame, batch_state_df: DataFrame, batch_label: str
    ) -> None:
        deduplicated_df = first_per_key(batch_df, [KEY], ["row_no"]).join(
            batch_state_df, [KEY, "row_no"], "left_semi"
        )
        counts_df = batch_state_df.drop("row_no")
        concurrently(
            batch_df.sparkSession,
            partial(table.upsert, deduplicated_df, batch_label),
            partial(counts_table.upsert, counts_df, batch_label),
        )

    valid_df = (
        with_parsed_id(raw_df)
        .where(isnotnull(PARSED_ID))
        .withColumn(KEY, col(PARSED_ID))
        .select(raw_df.columns)
    )
    state_df = valid_df.groupBy(KEY).agg(
        F.min("row_no").alias("row_no"), count("*").alias("copies")
    )
    return start_stateful_stream(valid_df, state_df, counts_table, write_batch)


def track_status(raw_df: DataFrame, table: StoredTable) -> StreamingQuery:
    """Upsert the standardised status and priority of each ticket's most recently received row."""
    latest_df = (
        with_parsed_id(raw_df)
        .where(isnotnull(PARSED_ID))
        .groupBy(col(PARSED_ID).alias(KEY))
        .agg(F.max(struct("received_at", "row_no", *STATUS_FIELDS)).alias("latest"))
        .select(KEY, "latest.*")
    )
    status_df = with_parsed_values(latest_df, STATUS_FIELDS).select(
        KEY,
        *[cleaned(field).alias(field) for field in STATUS_FIELDS],
        col("row_no").alias("last_row_no"),
        col("received_at").alias("last_received_at"),
    )
    return start_stream(status_df, table, table.upsert, "update")


def count_violations(raw_df: DataFrame, table: StoredTable) -> StreamingQuery:
    """Maintain counts of missing and invalid values per `arrival_day` across all rows, including duplicates."""

    def count_matches(conditions: list[Column]) -> Column:
        return F.sum(
            reduce(operator.add, [condition.cast("int") for condition in conditions])
        )

    def count_rule_violations(*rules: str) -> Column:
        return count_matches(
            [breaks(rule, field) for rule in rules for field in VALUE_RULES[rule]]
        )

    counts_df = (
        with_parsed_values(with_parsed_id(raw_df), TICKET_FIELDS[1:])
        .groupBy(col("received_at").cast("date").alias("arrival_day"))
        .agg(
            count("*").alias("rows_read"),
            count_if(id_violation() == "null_id").alias("null_ids"),
            count_if(id_violation() == "invalid_id").alias("invalid_ids"),
            count_matches([is_missing(field) for field in TICKET_FIELDS]).alias(
                "missing_cells"
            ),
            count_rule_violations("type_mismatch").alias("type_mismatches"),
            count_rule_violations("bad_date", "reversed_dates").alias("invalid_dates"),
            count_rule_violations("invalid_email").alias("invalid_emails"),
        )
    )
    return start_stream(counts_df, table, table.upsert, "update")


def clean_rows(
    raw_df: DataFrame,
    bounds: Mapping[str, Bounds],
    tickets: StoredTable,
    quarantine: StoredTable,
    progress: StoredTable,
) -> StreamingQuery:
    """Clean the row with the lowest `row_no` per valid ID and upsert it into `tickets`, retaining its `row_no`.

    The state tracks the minimum row number per ID. Each micro-batch upserts only rows that set a new minimum.
    """

    def write_batch(
        batch_df: DataFrame, batch_state_df: DataFrame, batch_label: str
    ) -> None:
        deduplicated_df = deduplicate_by_id(batch_df.select(raw_df.columns)).join(
            batch_state_df, [PARSED_ID, "row_no"], "left_semi"
        )
        cleaned_df = with_parsed_values(deduplicated_df, TICKET_FIELDS[1:]).select(
            *cleaned_columns(bounds), "row_no"
        )
        rejected_df = batch_df.where(isnull(PARSED_ID)).select(
            *raw_df.columns, id_violation().alias("reason")
        )
        upserted_df, _, (rows_read, valid_id_count) = concurrently(
            batch_df.sparkSession,
            partial(tickets.upsert, cleaned_df, batch_label),
            partial(quarantine.append, rejected_df, batch_label),
            batch_df.agg(count("*"), count(PARSED_ID)).first,
        )
        counts_df = upserted_df.selectExpr(
            f"'{batch_label}' AS batch",
            f"{rows_read}L AS rows_read",
            f"{rows_read - valid_id_count}L AS rows_quarantined",
            "count(*) AS rows_retained",
        )
        progress.append(counts_df, batch_label)

    parsed_df = with_parsed_id(raw_df)
    return start_stateful_stream(
        parsed_df,
        parsed_df.groupBy(PARSED_ID).agg(F.min("row_no").alias("row_no")),
        progress,
        write_batch,
    )
