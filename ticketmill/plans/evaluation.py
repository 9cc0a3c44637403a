"""Evaluation jobs for the classifiers in the prediction log. Rescored tickets use their latest prediction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from ticketmill.ml import evaluation
from ticketmill.sources.stored import StoredTable
from ticketmill.sources.tables import read_table
from ticketmill.workspace import resolve_output_dir

MODEL_KEYS = ("model_name", "target")
SEGMENT_COLUMNS = ("channel", "language", "customer_segment")
DEFAULT_EXPERIMENT = "ticket_triage"


def _read_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.latest_entries(
        read_table(spark, data_dir, "prediction_log"), MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return evaluation.class_report(
        _read_latest_predictions(spark, data_dir), MODEL_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by true and predicted label for each model."""
    return evaluation.confusion_shares(
        _read_latest_predictions(spark, data_dir), MODEL_KEYS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target's models by macro F1, and report their accuracy and the majority-class baseline."""
    rank_window = Window.partitionBy("target").orderBy(
        F.round("macro_f1", 9).desc(), "model_name"
    )
    return (
        evaluation.summary_scores(_read_latest_predictions(spark, data_dir), MODEL_KEYS)
        .select(
            "target",
            "model_name",
            "tickets",
            "accuracy",
            "baseline_accuracy",
            "macro_f1",
        )
        .withColumn("model_rank", row_number().over(rank_window))
    )


def model_scores_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by channel, language and customer segment to show where it underperforms."""
    history_df = read_table(spark, data_dir, "ticket_history")
    return evaluation.accuracy_by_segment(
        _read_latest_predictions(spark, data_dir),
        MODEL_KEYS,
        history_df,
        SEGMENT_COLUMNS,
    )


def record_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Append each model's daily metrics to the metrics table, skipping runs already recorded for the experiment."""
    run_keys = ["experiment", *MODEL_KEYS, "run_day"]
    predictions_df = read_table(spark, data_dir, "prediction_log").withColumns(
        {"experiment": lit(experiment), "run_day": col("logged_at").cast("date")}
    )
    scores_df = evaluation.summary_scores(
        evaluation.latest_entries(predictions_df, run_keys), run_keys
    )
    metrics_df = scores_df.unpivot(
        run_keys, ["tickets", "accuracy", "macro_f1"], "metric", "value"
    )
    metrics_table = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/run_metrics"
    )
    metrics_table.append(
        metrics_df.join(metrics_table.read(), run_keys, "left_anti")
        if metrics_table.exists()
        else metrics_df
    )
    return metrics_table.read()


JOBS = (
    classification_report,
    confusion_matrix,
    model_leaderboard,
    model_scores_by_segment,
    record_run_metrics,
)
