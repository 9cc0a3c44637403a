"""Tests for the production models, trained once on sample data and applied to edge-case complaints and tickets."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, run_sql, read_table_rows
from ticketmill.errors import MissingArtifactsError
from ticketmill.ml.triage import TriageModels
from ticketmill.plans import cleaning_sql, streams, text_sql, triage
from ticketmill.plans.preparation import training_rows
from ticketmill.sources.stored import save_artifacts


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module", autouse=True)
def trained(spark, sample_dir, models_dir):
    return triage.train_triage_models(spark, sample_dir, models_dir).collect()


@pytest.fixture(scope="module")
def triaged(spark, mixed_dir, models_dir):
    return triage.triage_complaints(spark, mixed_dir, models_dir).collect()


@pytest.mark.parametrize(("target", "lead"), [("category", 0.3), ("priority", 0.15)])
def test_holdout_accuracy_beats_majority_baseline(trained, target, lead):
    test_rows = [row for row in trained if row.split == "test"]
    accuracy = sum(
        row[target] == row[f"predicted_{target}"] for row in test_rows
    ) / len(test_rows)
    assert (
        max(Counter(row[target] for row in test_rows).values()) / len(test_rows) + lead
        <= accuracy
        < 0.95
    )


def test_reloaded_models_reproduce_predictions(spark, sample_dir, models_dir, trained):
    models = triage.open_triage_models(spark, sample_dir, models_dir)
    scored_df = models.predict(training_rows(spark, sample_dir), "issue_description")
    assert_same_rows(
        [(row[0], *row[-2:]) for row in scored_df.collect()],
        [(row[0], *row[-2:]) for row in trained],
    )


def test_only_valid_complaints_get_predictions(mixed_dir, triaged, trained):
    verdicts = {
        row[0]: row[-1] for row in run_sql(text_sql.JUNK_COMPLAINTS, mixed_dir)[1]
    }
    texts = {
        row["complaint_id"]: row["complaint_text"] or ""
        for row in read_table_rows(mixed_dir, "complaints")
    }
    labels = {label for row in trained for label in (row.category, row.priority)}
    predictions_by_text = defaultdict(set)
    assert sorted(row.complaint_id for row in triaged) == sorted(verdicts)
    for complaint_id, verdict, *predictions in triaged:
        assert verdict == (
            verdicts[complaint_id]
            if verdicts[complaint_id] in ("empty", "ok")
            else "junk"
        )
        assert set(predictions) <= (labels if verdict == "ok" else {None})
        predictions_by_text[texts[complaint_id].lower()].add(tuple(predictions))
    assert all(
        len(distinct_predictions) == 1
        for distinct_predictions in predictions_by_text.values()
    )


def test_stream_matches_batch_after_source_grows(
    spark, mixed_dir, models_dir, triaged, settings
):
    complaints = pq.read_table(f"{mixed_dir}/complaints.parquet")
    path = f"{models_dir}/complaints.parquet"
    settings({"spark.ticketmill.table.complaints": path})
    for table in (complaints[::3], complaints):
        pq.write_table(table, path)
        streamed_df = streams.stream_triage_complaints(spark, mixed_dir, models_dir)
    assert_same_rows(streamed_df.drop("submitted_at").collect(), triaged)


def test_new_tickets_with_descriptions_are_scored_and_reported(
    spark, mixed_dir, models_dir
):
    scored = triage.score_new_tickets(spark, mixed_dir, models_dir).collect()
    statement = f"""
        SELECT ticket_id, category, priority FROM ({cleaning_sql.CLEAN_TICKETS}) WHERE issue_description <> ''
    """
    assert_same_rows([row[:3] for row in scored], run_sql(statement, mixed_dir)[1])
    assert all(row.predicted_category and row.predicted_priority for row in scored)

    history_ids = {
        row["ticket_id"] for row in read_table_rows(mixed_dir, "ticket_history")
    }
    unseen = [
        row
        for row in scored
        if row.ticket_id not in history_ids and row.category is not None
    ]
    report_df = triage.triage_model_report(spark, mixed_dir, models_dir)
    metrics = report_df.where("target = 'category' AND row_kind = 'weighted'").first()
    assert metrics.support == len(unseen)
    assert metrics.recall == pytest.approx(
        sum(row.category == row.predicted_category for row in unseen) / len(unseen)
    )


def test_new_ticket_accuracy_beats_majority_baseline(spark, sample_dir, models_dir):
    scored = triage.score_new_tickets(spark, sample_dir, models_dir).collect()
    for target, margin in (("category", 0.3), ("priority", 0.15)):
        labelled = [row for row in scored if row[target] is not None]
        accuracy = sum(
            row[target] == row[f"predicted_{target}"] for row in labelled
        ) / len(labelled)
        assert (
            max(Counter(row[target] for row in labelled).values()) / len(labelled)
            + margin
            <= accuracy
            < 0.95
        )


def test_load_reports_all_missing_artifacts(spark, tmp_path):
    save_artifacts(
        spark,
        str(tmp_path),
        dict.fromkeys(["analyzer", "category_labels"], spark.range(1)),
    )
    with pytest.raises(MissingArtifactsError) as exc_info:
        TriageModels.load(spark, str(tmp_path))
    assert exc_info.value.names == [
        "vocabulary",
        "category_model",
        "priority_model",
        "priority_labels",
    ]
