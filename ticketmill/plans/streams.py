"""Backfill jobs that replay stored tables through the streaming queries until all available data is processed.

Rerunning a job with the same `output_dir` resumes from its checkpoint and processes only new rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.outliers import fit_bounds, fill_missing_bounds
from ticketmill.plans.retrieval import open_index
from ticketmill.plans.text import load_junk_detector
from ticketmill.plans.triage import open_triage_models
from ticketmill.schema import EMAIL, KEY, TEXT
from ticketmill.sources.csv_exports import watch_folder
from ticketmill.sources.replay import replay_exports, replay_table
from ticketmill.sources.stored import StoredTable
from ticketmill.sources.tables import read_table, write_table
from ticketmill.streaming import complaints, tickets
from ticketmill.workspace import concurrently, resolve_output_dir


def _ingest(export_stream: DataFrame, inbox: str, folder: str) -> DataFrame:
    accepted = StoredTable(export_stream.sparkSession, f"{folder}/streamed_records")
    quarantine = StoredTable(
        export_stream.sparkSession, f"{folder}/streamed_records_quarantine"
    )
    tickets.ingest_exports(
        export_stream, inbox, accepted, quarantine
    ).awaitTermination()
    return accepted.read()


def ingest_inbox(
    spark: SparkSession, inbox: str, output_dir: str, batch_files: int = 1000
) -> DataFrame:
    """Ingest exports added to `inbox` since the last run, quarantining rejected records without failing the job."""
    return _ingest(watch_folder(spark, inbox, batch_files), inbox, output_dir)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived exports in micro-batches, simulating files arriving in an inbox."""
    output_root = resolve_output_dir(spark, output_dir)
    inbox = f"{output_root}/replay/inbox"
    return _ingest(replay_exports(spark, data_dir, inbox), inbox, output_root)


def stream_dedupe_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw stream by ticket id, keeping the first row in export order even if it arrives late."""
    output_root = resolve_output_dir(spark, output_dir)
    raw_stream = replay_table(
        spark,
        data_dir,
        "tickets_raw",
        output_root,
        KEY,
        "row_no",
        "received_at",
        EMAIL,
        "status",
        TEXT,
    )
    table = StoredTable(spark, f"{output_root}/streamed_first_copies", [KEY])
    copy_counts = StoredTable(spark, f"{output_root}/streamed_copy_counts", [KEY])
    tickets.deduplicate_tickets(raw_stream, table, copy_counts).awaitTermination()
    return table.read().join(copy_counts.read(), KEY)


def stream_clean_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw ticket stream.

    Clipping bounds are fitted on the ticket history because quartiles are not available for an unbounded stream.
    """
    output_root = resolve_output_dir(spark, output_dir)
    bounds, raw_stream = concurrently(
        spark,
        partial(fit_bounds, read_table(spark, data_dir, "ticket_history")),
        partial(replay_table, spark, data_dir, "tickets_raw", output_root),
    )
    table = StoredTable(spark, f"{output_root}/streamed_tickets", [KEY])
    quarantine = StoredTable(spark, f"{output_root}/streamed_tickets_quarantine")
    progress = StoredTable(spark, f"{output_root}/streamed_tickets_progress")
    tickets.clean_rows(
        raw_stream, fill_missing_bounds(bounds), table, quarantine, progress
    ).awaitTermination()
    return table.read().drop("row_no")


def stream_quality_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain data-quality counters per arrival day over the raw stream to detect exporter failures."""
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, f"{output_root}/daily_quality_counters", ["arrival_day"])
    tickets.count_violations(
        replay_table(spark, data_dir, "tickets_raw", output_root), table
    ).awaitTermination()
    return table.read()


def stream_upsert_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each ticket's latest status and priority into a table seeded from the ticket history."""
    output_root = resolve_output_dir(spark, output_dir)
    null_tracking_columns = [
        "bigint(NULL) AS last_row_no",
        "CAST(NULL AS timestamp_ntz) AS last_received_at",
    ]
    table = StoredTable(spark, f"{output_root}/ticket_status", [KEY])
    table.create(
        read_table(spark, data_dir, "ticket_history").selectExpr(
            KEY, *tickets.STATUS_FIELDS, *null_tracking_columns
        )
    )
    raw_stream = replay_table(
        spark,
        data_dir,
        "tickets_raw",
        output_root,
        KEY,
        "row_no",
        "received_at",
        *tickets.STATUS_FIELDS,
    )
    tickets.track_status(raw_stream, table).awaitTermination()
    return table.read()


def _replay_complaint_texts(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    return replay_table(
        spark,
        data_dir,
        "complaints",
        folder,
        "complaint_id",
        "submitted_at",
        "complaint_text",
    )


def stream_triage_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Triage the complaint stream, loading the saved models only once."""
    output_root = resolve_output_dir(spark, output_dir)
    models = open_triage_models(spark, data_dir, output_dir)
    junk_detector = load_junk_detector(spark, data_dir)
    table = StoredTable(spark, f"{output_root}/streamed_triage")
    complaints.triage(
        _replay_complaint_texts(spark, data_dir, output_root),
        models,
        junk_detector,
        table,
    ).awaitTermination()
    return table.read()


def stream_junk_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the hourly rate of empty and junk complaints, which rises when the web form is abused."""
    output_root = resolve_output_dir(spark, output_dir)
    table = StoredTable(spark, f"{output_root}/hourly_junk_rate")
    complaint_stream = _replay_complaint_texts(spark, data_dir, output_root)
    complaints.count_junk(
        complaint_stream, load_junk_detector(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_suggest_resolutions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each streamed complaint with its three nearest solved cases, opening the index only once."""
    output_root = resolve_output_dir(spark, output_dir)
    complaint_stream = replay_table(
        spark,
        data_dir,
        "complaints",
        output_root,
        "complaint_id",
        "complaint_text",
        "embedding",
    )
    table = StoredTable(spark, f"{output_root}/streamed_suggestions")
    complaints.attach_cases(
        complaint_stream, open_index(spark, data_dir, output_root), table
    ).awaitTermination()
    return table.read()


def stream_reply_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the complaint and reply streams to measure reply latency and identify unanswered complaints."""
    output_root = resolve_output_dir(spark, output_dir)
    complaint_stream = replay_table(
        spark, data_dir, "complaints", output_root, "complaint_id", "submitted_at"
    )
    reply_stream = replay_table(
        spark,
        data_dir,
        "assistant_replies",
        output_root,
        "complaint_id",
        "reply_id",
        "received_at",
    )
    subtotals = StoredTable(spark, f"{output_root}/reply_subtotals")
    complaints.match_replies(
        complaint_stream, reply_stream, subtotals
    ).awaitTermination()
    return write_table(
        complaints.compute_reply_latency(subtotals.read()), output_root, "reply_latency"
    )


JOBS = (
    ingest_inbox,
    stream_csv_ingest,
    stream_dedupe_tickets,
    stream_clean_tickets,
    stream_quality_counters,
    stream_upsert_status,
    stream_triage_complaints,
    stream_junk_rate,
    stream_suggest_resolutions,
    stream_reply_latency,
)
