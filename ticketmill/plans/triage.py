"""Triage jobs: train the production text models and score complaints and new tickets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketmill.ml.evaluation import class_report, report_test_scores
from ticketmill.ml.training_data import with_stratified_split
from ticketmill.ml.triage import PREDICTION_COLUMNS, TriageModels, fit_vocabulary
from ticketmill.operators.cleaning import select_deduplicated_values
from ticketmill.plans.preparation import read_training_texts
from ticketmill.plans.text import load_junk_detector
from ticketmill.schema import KEY, TARGETS, TEXT
from ticketmill.sources.stored import has_commits
from ticketmill.sources.tables import (
    model_path,
    read_complaints,
    read_table,
    write_table,
)
from ticketmill.workspace import concurrently, resolve_output_dir


def _models_path(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    return model_path(
        spark, data_dir, output_dir, "triage_models", "ticket_history", "stop_words"
    )


def _train(
    spark: SparkSession, data_dir: str, path: str
) -> tuple[TriageModels, DataFrame]:
    labelled = read_training_texts(spark, data_dir).select(KEY, TEXT, *TARGETS)
    tickets, weights = concurrently(
        spark,
        partial(with_stratified_split, labelled, "category"),
        partial(fit_vocabulary, labelled, read_table(spark, data_dir, "stop_words")),
    )
    models = TriageModels.fit(tickets, weights)
    models.save(spark, path)
    return models, tickets


def open_triage_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TriageModels:
    """Load the saved models, training them first if none were ever saved. A corrupt version raises an error."""
    path = _models_path(spark, data_dir, output_dir)
    if not has_commits(spark, path):
        _train(spark, data_dir, path)
    return TriageModels.load(spark, path)


def _score_export(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    tickets = select_deduplicated_values(
        read_table(spark, data_dir, "tickets_raw"), (TEXT, *TARGETS)
    ).where(col(TEXT) != "")
    return (
        open_triage_models(spark, data_dir, output_dir)
        .predict(tickets, TEXT)
        .select(KEY, *TARGETS, *PREDICTION_COLUMNS)
    )


def _unpivot_targets(predictions: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{target}', {target}, predicted_{target}" for target in TARGETS
    )
    return predictions.selectExpr(
        "*", f"stack({len(TARGETS)}, {stack_args}) AS (target, label, prediction)"
    )


def train_triage_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees that predict category and priority from ticket text.

    Returns every labelled ticket with its train/test assignment and both predictions, and saves the test metrics.
    """
    models, tickets = _train(spark, data_dir, _models_path(spark, data_dir, output_dir))
    predictions = models.predict(tickets, TEXT).select(
        KEY, *TARGETS, "split", *PREDICTION_COLUMNS
    )
    output_root = resolve_output_dir(spark, output_dir)
    saved_predictions = write_table(
        predictions, output_root, "triage_training_predictions"
    )
    write_table(
        report_test_scores(_unpivot_targets(saved_predictions)),
        output_root,
        "triage_test_scores",
    )
    return saved_predictions


def triage_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per-class metrics for the saved models on labelled export tickets absent from the training history."""
    # Force a sort-merge join: Spark underestimates the size of a single column from a wide, compressed table
    # and would otherwise collect millions of ids for a broadcast join.
    history_ids = (
        read_table(spark, data_dir, "ticket_history").select(KEY).hint("merge")
    )
    unseen_tickets = _score_export(spark, data_dir, output_dir).join(
        history_ids, KEY, "left_anti"
    )
    return class_report(
        _unpivot_targets(unseen_tickets).where(
            "label IS NOT NULL AND prediction IS NOT NULL"
        ),
        ["target"],
    )


def triage_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject empty and junk complaints, and predict a category and priority for the rest."""
    models = open_triage_models(spark, data_dir, output_dir)
    return models.triage(
        read_complaints(spark, data_dir, "complaint_text"),
        load_junk_detector(spark, data_dir),
    )


def score_new_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved models' predictions for the cleaned export alongside the agent-assigned labels."""
    return write_table(
        _score_export(spark, data_dir, output_dir), output_dir, "ticket_predictions"
    )


JOBS = (train_triage_models, triage_model_report, triage_complaints, score_new_tickets)
