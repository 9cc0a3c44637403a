"""Tests for StoredTable replace, append and upsert operations, including failure handling."""

import pytest

from tests.helpers import collect_sorted_rows
from ticketmill.errors import InputError, LoadError
from ticketmill.functions.literals import create_local_df
from ticketmill.sources import stored
from ticketmill.sources.stored import StoredTable
from ticketmill.sources.tables import read_table


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "odd [name]"), ["ticket_id"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(
        spark, pairs, "ticket_id bigint, status string"
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    def failing_check(written_df):
        raise LoadError("refused")

    table.replace(rows((1, "old")))
    with pytest.raises(LoadError):
        table.replace(rows((2, "half")), check=failing_check)
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(rows((3, "new")))
    assert collect_sorted_rows(table.read()) == [(3, "new")]


def test_append_is_idempotent_per_label(table, rows):
    for label in ("first", "second", "first"):
        table.append(rows((len(label), label)), label)
    assert collect_sorted_rows(table.read()) == [(5, "first"), (6, "second")]


def test_appends_are_compacted_when_commit_count_doubles(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MIN_COMMITS_TO_COMPACT", 2)
    for batch_id in range(6):
        table.append(rows((batch_id, "a")), label=f"batch{batch_id}")
    commits = stored.list_commits(spark, table.path)
    assert [commit.number for commit in commits if commit.kind == stored.REPLACE] == [
        3,
        6,
    ]
    assert collect_sorted_rows(table.read()) == [
        (batch_id, "a") for batch_id in range(6)
    ] and table.has("batch0")


def test_latest_upsert_wins_before_and_after_compaction(
    spark, table, rows, monkeypatch, settings
):
    table.replace(rows((1, "a"), (2, "a")))
    table.upsert(rows((2, "b"), (3, "b")))
    table.upsert(rows((3, None)))
    expected = [(1, "a"), (2, "b"), (3, None)]
    settings({"spark.ticketmill.table.ticket_history": table.path})
    assert (
        collect_sorted_rows(read_table(spark, "elsewhere", "ticket_history"))
        == expected
    )
    monkeypatch.setattr(stored, "MIN_COMMITS_TO_COMPACT", 1)
    table.upsert(rows((4, "c")))
    assert collect_sorted_rows(table.read()) == [*expected, (4, "c")]
    assert [commit.kind for commit in stored.list_commits(spark, table.path)[-2:]] == [
        stored.REPLACE,
        stored.UPSERT,
    ]


def test_missing_and_corrupt_tables_raise_input_error(spark, table, tmp_path):
    (tmp_path / "complaints.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(InputError, match="No table"):
        table.read()
    with pytest.raises(InputError, match="kb_cases was not found"):
        read_table(spark, str(tmp_path), "kb_cases")
    with pytest.raises(InputError, match="complaints .* cannot be read"):
        read_table(spark, str(tmp_path), "complaints")
