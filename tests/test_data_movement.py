"""Tests for how much data jobs collect, shuffle and store. All texts and vectors are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.awkward import write_tables
from tests.helpers import assert_same_rows, get_shuffle_write_bytes, read_table_rows
from ticketmill.functions.literals import create_local_df
from ticketmill.operators import joins
from ticketmill.plans import replies, triage
from ticketmill.rules import EMBEDDING_SIZE
from ticketmill.schema import TARGETS
from ticketmill.search.matching import TILE_SETTING

ASKED, SOLVED = (
    np.random.default_rng(count).random((count, EMBEDDING_SIZE), np.float32)
    for count in (400, 20)
)
EXPECTED_NEIGHBOURS = [
    np.square(SOLVED - row.astype(float)).sum(1).argsort()[:3].tolist() for row in ASKED
]
EXPECTED_SOURCES = [
    [f"Issue: {case}\nResolution: " for case in cases] for cases in EXPECTED_NEIGHBOURS
]


@pytest.fixture
def vectors_dir(tmp_path):
    """Write complaints (ten of them duplicated) and knowledge base cases with incompressible embeddings."""
    complaints = [
        {"complaint_id": key, "complaint_text": "help", "embedding": row}
        for key, row in enumerate(ASKED)
    ]
    kb_cases = [
        {"case_id": key, "issue_description": str(key), "embedding": row}
        for key, row in enumerate(SOLVED)
    ]
    return write_tables(
        tmp_path / "tables", complaints=complaints + complaints[:10], kb_cases=kb_cases
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_report_does_not_broadcast_history_ids(spark, mixed_dir, monkeypatch):
    class PerfectModel:
        def predict(self, df, text):
            return df.withColumns(
                {f"predicted_{target}": col(target) for target in TARGETS}
            )

    monkeypatch.setattr(triage, "open_triage_models", lambda *_: PerfectModel())
    monkeypatch.setattr(triage, "class_report", lambda scored_df, _: scored_df)
    unseen_df = triage.triage_model_report(spark, mixed_dir)
    ids = {row.ticket_id for row in unseen_df.collect()}
    assert ids and ids.isdisjoint(
        row["ticket_id"] for row in read_table_rows(mixed_dir, "ticket_history")
    )
    anti_joins = [
        line for line in get_executed_plan(unseen_df).splitlines() if "LeftAnti" in line
    ]
    assert anti_joins and not any("Broadcast" in line for line in anti_joins)


def run_and_check_vector_shuffles(spark, job, data_dir):
    """Run the job, check its shuffle write volume and return the sorted rows.

    The limit allows three shuffles of the vectors: one to drop duplicate records, one to group identical vectors,
    and one to distribute the distinct vectors across tasks.
    """
    bytes_before = get_shuffle_write_bytes(spark)
    rows = sorted(job(spark, data_dir).collect())
    assert get_shuffle_write_bytes(spark) - bytes_before < 4 * ASKED.nbytes
    return rows


def test_generate_replies_deduplicates_vectors_once(spark, as_if_large, vectors_dir):
    generated = run_and_check_vector_shuffles(
        spark, replies.generate_replies, vectors_dir
    )
    assert [row.sources for row in generated] == EXPECTED_SOURCES


def test_suggest_resolutions_deduplicates_vectors_once(spark, as_if_large, vectors_dir):
    prompts = run_and_check_vector_shuffles(
        spark, replies.suggest_resolutions, vectors_dir
    )
    assert [row.sources for row in prompts] == EXPECTED_SOURCES


def test_assemble_responses_deduplicates_vectors_once(spark, as_if_large, vectors_dir):
    responses = run_and_check_vector_shuffles(
        spark, replies.assemble_responses, vectors_dir
    )
    assert [row.sources for row in responses] == EXPECTED_SOURCES


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [(1 << 20, 1), (0, 2)])
def test_suggest_resolutions_with_large_index_combines_dedup_and_repartition_shuffles(
    spark, settings, vectors_dir, broadcast_bytes, shuffles
):
    settings({TILE_SETTING: "16", joins.BROADCAST_SETTING: str(broadcast_bytes)})
    bytes_before = get_shuffle_write_bytes(spark)
    prompts = sorted(replies.suggest_resolutions(spark, vectors_dir).collect())
    assert (
        get_shuffle_write_bytes(spark) - bytes_before < (shuffles + 0.5) * ASKED.nbytes
    )
    assert [row.sources for row in prompts] == EXPECTED_SOURCES


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
@pytest.mark.parametrize("keys", [[], [1, None], [1, 2, 2, None, 3, None, 2]])
def test_dedup_keeps_one_row_per_key(spark, settings, broadcast_bytes, keys):
    settings({joins.BROADCAST_SETTING: str(broadcast_bytes)})
    rows = [(key, str(key)) for key in keys]
    deduplicated_df = joins.without_repeats(
        create_local_df(spark, rows, "key bigint, text string"), "key"
    )
    assert_same_rows(deduplicated_df.collect(), set(rows))


def test_assemble_responses_broadcasts_documents_without_shuffling_them(
    spark, settings, tmp_path
):
    settings({TILE_SETTING: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [np.random.default_rng(key).bytes(4000).hex() for key in range(len(SOLVED))]
    complaints = [
        {"complaint_id": key, "complaint_text": "help", "embedding": row}
        for key, row in enumerate(ASKED)
    ]
    kb_cases = [
        {"case_id": key, "issue_description": texts[key], "embedding": row}
        for key, row in enumerate(SOLVED)
    ]
    data_dir = write_tables(
        tmp_path / "tables", complaints=complaints, kb_cases=kb_cases
    )
    bytes_before = get_shuffle_write_bytes(spark)
    responses = sorted(replies.assemble_responses(spark, data_dir).collect())
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * ASKED.nbytes
    expected = [
        [f"Issue: {texts[case]}\nResolution: " for case in cases]
        for cases in EXPECTED_NEIGHBOURS
    ]
    assert [row.sources for row in responses] == expected


def test_attach_wide_shuffles_lookup_rows_once_and_splits_hot_key(spark, as_if_large):
    texts = [np.random.default_rng(key).bytes(2000) for key in range(500)]
    lookup = joins.LookupTable(
        create_local_df(spark, enumerate(texts), "key bigint, text binary"), "key"
    )
    df = spark.range(4000).selectExpr("id", "if(id < 1500, id % 500, 0) AS key")
    bytes_before = get_shuffle_write_bytes(spark)
    partitions = lookup.attach_wide(df, "id").rdd.glom().collect()
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * 500 * 2000
    assert max(map(len, partitions)) < 1500
    actual = sorted((row.id, row.text) for partition in partitions for row in partition)
    assert actual == [
        (key, texts[key % 500 if key < 1500 else 0]) for key in range(4000)
    ]
