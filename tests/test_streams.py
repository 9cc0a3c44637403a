"""Streams that are stopped at the worst moment, fed in the worst order, or resumed on a table that has grown."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import SCHEMAS
from tests.helpers import assert_matches_sql, collect_sorted_rows
from ticketmill.errors import SchemaError
from ticketmill.plans import streams, streams_sql
from ticketmill.sources import files
from ticketmill.sources.stored import StoredTable
from ticketmill.streaming.tickets import clean_rows
from ticketmill.workspace import concurrently

STATEMENTS = {
    streams.stream_csv_ingest: streams_sql.STREAM_CSV_INGEST,
    streams.stream_dedupe_tickets: streams_sql.STREAM_DEDUPE_TICKETS,
    streams.stream_clean_tickets: streams_sql.STREAM_CLEAN_TICKETS,
    streams.stream_quality_counters: streams_sql.STREAM_QUALITY_COUNTERS,
    streams.stream_upsert_status: streams_sql.STREAM_UPSERT_STATUS,
    streams.stream_junk_rate: streams_sql.STREAM_JUNK_RATE,
    streams.stream_suggest_resolutions: streams_sql.STREAM_SUGGEST_RESOLUTIONS,
    streams.stream_reply_latency: streams_sql.STREAM_REPLY_LATENCY,
}


def get_initial_snapshot(name, table):
    """What a table held before it grew."""
    if name == "ticket_csv_records":
        return table.filter(
            pc.is_in(table["file_name"], table["file_name"].unique()[::2])
        )
    return (
        table[1::2]
        if name in ("tickets_raw", "complaints", "assistant_replies")
        else table
    )


@pytest.fixture(scope="class")
def interrupted_runs(spark, awkward_dir, tmp_path_factory):
    """Each stream is stopped just after a commit, its tables grow, and it is resumed. Several run at a time."""
    write_file = files.write_file

    def commit_and_stop(session, path, content):
        write_file(session, path, content)
        if "-batch1/" in path:
            raise RuntimeError("stopped for the test")

    def run(job, folder):
        tables = {
            name: pq.read_table(f"{awkward_dir}/{name}.parquet") for name in SCHEMAS
        }
        for name, table in tables.items():
            pq.write_table(
                get_initial_snapshot(name, table), folder / f"{name}.parquet"
            )
        stops = 0
        while True:
            try:
                result = job(spark, str(folder), str(folder / "out"))
                break
            except StreamingQueryException as error:
                assert "stopped for the test" in str(error)
            stops += 1
            for name, table in tables.items():
                pq.write_table(table, folder / f"{name}.parquet")
        assert stops
        assert_matches_sql(result, STATEMENTS[job], awkward_dir)

    with pytest.MonkeyPatch.context() as patched, ThreadPoolExecutor(4) as pool:
        patched.setattr(files, "write_file", commit_and_stop)
        folders = {job: tmp_path_factory.mktemp(job.__name__) for job in STATEMENTS}
        yield {
            job: pool.submit(concurrently, spark, partial(run, job, folder))
            for job, folder in folders.items()
        }


class TestInterruptedStreams:
    @pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
    def test_stops_and_growth_lose_and_double_nothing(self, interrupted_runs, job):
        interrupted_runs[job].result()


def test_an_inbox_takes_every_file_once(spark, tmp_path):
    inbox = tmp_path / "in box"
    output = tmp_path / "out"
    inbox.mkdir()
    for name, content in (
        ("first [1].csv", "ticket_id\n1\n2,surplus\n"),
        ("é+%.csv", "status,ticket_id\nOpen,3\n"),
    ):
        (inbox / name).write_text(content)
        accepted = streams.ingest_inbox(spark, str(inbox), str(output))
    assert collect_sorted_rows(accepted.select("file_name", "ticket_id")) == [
        ("first [1].csv", "1"),
        ("é+%.csv", "3"),
    ]
    quarantine = StoredTable(spark, str(output / "streamed_records_quarantine")).read()
    assert collect_sorted_rows(quarantine) == [
        ("first [1].csv", "2,surplus", "too_many_fields")
    ]


def write_raw_batches(folder, *batches):
    """Write one file of raw rows (row_no, ticket_id, status) per batch."""
    folder.mkdir(exist_ok=True, parents=True)
    for batch in batches:
        rows = [
            {
                "row_no": number,
                "received_at": datetime(2024, 1, number),
                "ticket_id": ticket,
                "status": status,
            }
            | {"priority": "med"}
            for number, ticket, status in batch
        ]
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{batch[0][0]}.parquet")


@pytest.mark.parametrize("subfolder", ["", "day={}"])
def test_a_folder_may_grow_file_by_file(
    spark, empty_dir, tmp_path, settings, subfolder
):
    settings({"spark.ticketmill.table.tickets_raw": str(tmp_path / "raw")})
    for number in (1, 2, 3):
        write_raw_batches(
            tmp_path / "raw" / subfolder.format(number), [(number, "7", "open")]
        )
        counters = streams.stream_quality_counters(
            spark, empty_dir, str(tmp_path / "out")
        )
        assert collect_sorted_rows(counters.select("rows_read")) == [(1,)] * number


def test_a_job_leaves_the_callers_session_alone(spark, awkward_dir):
    session = spark.newSession()
    before = session.conf.getAll
    streams.stream_upsert_status(session, awkward_dir)
    assert (
        session.conf.getAll == before
        and "spark.sql.streaming.stateStore.providerClass" not in before
    )


def test_an_earlier_row_that_arrives_late_replaces_the_cleaned_ticket(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    tickets = StoredTable(spark, str(tmp_path / "tickets"), ["ticket_id"])
    quarantine, progress = (
        StoredTable(spark, str(tmp_path / name)) for name in ("quarantine", "progress")
    )
    for batch in (
        [(5, "7", "closed"), (6, "8", "open"), (7, "x", "open")],
        [(1, "7.0", "open"), (9, "8", "closed")],
    ):
        write_raw_batches(inbox, batch)
        raw = spark.readStream.schema(
            "row_no bigint, ticket_id string, status string"
        ).parquet(str(inbox))
        with monkeypatch.context() as patched:
            # No batch may read what earlier ones have stored.
            patched.delattr(StoredTable, "read")
            clean_rows(raw, {}, tickets, quarantine, progress).awaitTermination()
    assert (
        "string"
        not in spark.read.format("statestore")
        .load(f"{progress.path}/_stream")
        .schema.simpleString()
    )
    assert collect_sorted_rows(
        tickets.read().select("ticket_id", "row_no", "status")
    ) == [(7, 1, "Open"), (8, 6, "Open")]
    assert collect_sorted_rows(quarantine.read()) == [(7, "x", "open", "invalid_id")]
    assert collect_sorted_rows(progress.read()) == [
        ("batch0", 3, 1, 2),
        ("batch1", 2, 0, 1),
    ]
    with pytest.raises(SchemaError, match="lacks ticket_id"):
        clean_rows(raw.drop("ticket_id"), {}, tickets, quarantine, progress)


def test_a_folder_is_streamed_in_place_and_a_late_old_status_changes_nothing(
    spark, empty_dir, tmp_path, settings
):
    inbox = tmp_path / "inbox"
    settings({"spark.ticketmill.table.tickets_raw": str(inbox)})
    for batches in (
        [[(2, "7", "open")], [(9, "7", "closed")], [(3, "8", "open")]],
        [[(4, "7", "open"), (5, "8", "")]],
    ):
        write_raw_batches(inbox, *batches)
        current = streams.stream_upsert_status(spark, empty_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(current.drop("last_received_at")) == [
        (7, "Closed", "Medium", 9),
        (8, None, "Medium", 5),
    ]
    assert not (tmp_path / "out" / "replay").exists()
