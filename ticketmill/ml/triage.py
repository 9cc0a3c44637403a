"""Production models that predict category and priority from ticket text alone."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ticketmill.ml.boosting import BoostedTrees, Forest
from ticketmill.ml.classifiers import Classifier
from ticketmill.ml.tfidf import Analyzer, TermWeights
from ticketmill.ml.training_data import TRAIN
from ticketmill.ml.vectors import with_entries
from ticketmill.operators.junk import JunkDetector
from ticketmill.schema import KEY, TARGETS, TEXT
from ticketmill.sources.stored import load_artifacts, save_artifacts
from ticketmill.workspace import checkpoint, concurrently

VOCABULARY_SIZE = 5000
MIN_DOC_FREQUENCY = 2
PRODUCTION_TREES = BoostedTrees(tree_count=300, learning_rate=0.1, max_depth=6)
PREDICTION_COLUMNS = tuple(f"predicted_{target}" for target in TARGETS)


def fit_vocabulary(tickets: DataFrame, stop_words: DataFrame) -> TermWeights:
    """Fit TF-IDF weights for the most frequent unigrams and bigrams in the ticket text."""
    analyzer = Analyzer.without(stop_words, word_pairs=True)
    return TermWeights.fit(tickets, TEXT, analyzer, VOCABULARY_SIZE, MIN_DOC_FREQUENCY)


def forest_to_artifacts(
    spark: SparkSession, target: str, classifier: Classifier
) -> dict[str, DataFrame]:
    """Serialize a boosted classifier's trees and label codes to DataFrames."""
    forest = classifier.model or Forest([])
    return {
        f"{target}_model": forest.to_frame(spark),
        f"{target}_labels": classifier.codes_frame(spark),
    }


def forest_from_artifacts(
    artifacts: Mapping[str, DataFrame], target: str
) -> Classifier:
    """Restore a classifier from the output of `forest_to_artifacts`."""
    labels = [row.label for row in sorted(artifacts[f"{target}_labels"].collect())]
    return Classifier(
        labels, Forest.from_frame(artifacts[f"{target}_model"]) if labels else None
    )


@dataclass(frozen=True)
class TriageModels:
    """One classifier per target, with a shared TF-IDF vocabulary."""

    weights: TermWeights
    classifiers: Mapping[str, Classifier]

    ARTIFACTS = (
        *TermWeights.ARTIFACTS,
        "category_model",
        "category_labels",
        "priority_model",
        "priority_labels",
    )

    @classmethod
    def fit(cls, tickets: DataFrame, weights: TermWeights) -> "TriageModels":
        """Fit a classifier for each target on the training split."""
        vectors = with_entries(weights.with_vectors(tickets.where(TRAIN), TEXT))
        train_df = checkpoint(vectors.select(KEY, *TARGETS, "indices", "values"))
        fit_tasks = [
            partial(Classifier.fit, PRODUCTION_TREES, train_df, target)
            for target in TARGETS
        ]
        return cls(
            weights,
            dict(
                zip(
                    TARGETS,
                    concurrently(train_df.sparkSession, *fit_tasks),
                    strict=True,
                )
            ),
        )

    def predict(self, df: DataFrame, text_col: Column | str) -> DataFrame:
        """Add `predicted_category` and `predicted_priority` to a batch or streaming DataFrame without a shuffle."""
        scored = with_entries(self.weights.with_vectors(df, text_col))
        for target, classifier in self.classifiers.items():
            scored = classifier.predict(scored, f"predicted_{target}")
        return scored.drop("features", "indices", "values")

    def triage(
        self, complaints: DataFrame, junk_detector: JunkDetector, *keep_cols: str
    ) -> DataFrame:
        """Return `complaint_id`, `keep_cols`, `verdict` and the predictions, which are null unless the verdict is ok."""
        # Predict first so that junk detection carries two short labels instead of the full text.
        verdicts = junk_detector.verdicts(
            self.predict(complaints, "complaint_text"), *keep_cols, *PREDICTION_COLUMNS
        )
        masked_predictions = [
            when(col("verdict") == "ok", col(name)).alias(name)
            for name in PREDICTION_COLUMNS
        ]
        return verdicts.select(
            "complaint_id", *keep_cols, "verdict", *masked_predictions
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all artifacts needed for inference as the latest version at `path`."""
        artifacts = self.weights.artifacts(spark)
        for target, classifier in self.classifiers.items():
            artifacts |= forest_to_artifacts(spark, target, classifier)
        save_artifacts(spark, path, artifacts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TriageModels":
        """Load the latest version from `path`, or raise an error listing the missing artifacts."""
        artifacts = load_artifacts(spark, path, cls.ARTIFACTS)
        classifiers = {
            target: forest_from_artifacts(artifacts, target) for target in TARGETS
        }
        return cls(TermWeights.from_artifacts(artifacts), classifiers)
