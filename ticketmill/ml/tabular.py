"""Tabular models for handled tickets. Features include outcome fields, so they suit relabelling, not triage."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, xxhash64

from ticketmill.ml.classifiers import Classifier
from ticketmill.ml.decision_tree import DecisionTree
from ticketmill.ml.encoding import MISSING_LEVEL
from ticketmill.ml.imputing import MedianFill, ModeFill, Standardizer, value_counts
from ticketmill.ml.triage import (
    PRODUCTION_TREES,
    forest_to_artifacts,
    forest_from_artifacts,
)
from ticketmill.schema import (
    CATEGORICAL_FIELDS,
    KEY,
    NUMERIC_FIELDS,
    TARGETS,
    require_columns,
)
from ticketmill.sources.stored import load_artifacts, save_artifacts
from ticketmill.workspace import checkpoint

# Columns excluded from the boosted model; the rest are treated as numeric or categorical by data type.
UNUSED_FIELDS = (
    "ticket_id",
    "customer_name",
    "customer_email",
    "resolution_notes",
    "ticket_created_date",
    "ticket_resolved_date",
)
TREE_DEPTH = 15


def _feature_key(column_name: Column, level: Column | str) -> Column:
    return xxhash64(column_name, level)


def _with_sparse_features(
    tickets: DataFrame, numeric_cols: Collection[str], categorical_cols: Collection[str]
) -> DataFrame:
    """Add numeric and one-hot encoded categorical features as sparse `indices` and `values`.

    Each level is indexed by a 64-bit hash of its column name and value. This avoids joining or broadcasting
    a dictionary of levels, which could have one entry per ticket. Unseen values match no tree split.
    """
    keys = [
        *[xxhash64(lit(name)) for name in numeric_cols],
        *[_feature_key(lit(name), name) for name in categorical_cols],
    ]
    values = array(*numeric_cols, *[lit(1.0)] * len(categorical_cols))
    return tickets.withColumns({"indices": array(*keys), "values": values})


def _checkpoint_training_data(encoded: DataFrame, target: str) -> DataFrame:
    return checkpoint(encoded.select(KEY, target, "indices", "values"))


@dataclass(frozen=True)
class BoostedAttributeModel:
    """Boosted trees on imputed numeric and one-hot features. The full issue text is one categorical feature."""

    target: str
    numbers: MedianFill
    categories: ModeFill
    classifier: Classifier

    @classmethod
    def fit(cls, tickets: DataFrame, target: str) -> "BoostedAttributeModel":
        """Fit the imputers and boosted trees on labelled tickets."""
        require_columns(tickets, UNUSED_FIELDS)
        dtypes = tickets.drop(*UNUSED_FIELDS, *TARGETS).dtypes
        median_imputer = MedianFill.fit(
            tickets, [name for name, dtype in dtypes if dtype != "string"], default=0.0
        )
        mode_imputer = ModeFill.fit(
            tickets, [name for name, dtype in dtypes if dtype == "string"]
        )
        train_df = _checkpoint_training_data(
            cls._encode(tickets, median_imputer, mode_imputer), target
        )
        return cls(
            target,
            median_imputer,
            mode_imputer,
            Classifier.fit(PRODUCTION_TREES, train_df, target),
        )

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Return the tickets with missing values imputed and a `prediction` column."""
        predictions = self.classifier.predict(
            self._encode(tickets, self.numbers, self.categories)
        )
        return predictions.select(*tickets.columns, "prediction")

    def save(self, path: str, train_df: DataFrame) -> None:
        """Save the model, plus a mapping of training levels to feature hashes for interpreting its splits."""
        spark = train_df.sparkSession
        levels = value_counts(train_df, list(self.categories.modes))
        artifacts = {
            "medians": self.numbers.to_frame(spark),
            "modes": self.categories.to_frame(spark),
            "levels": levels.withColumn(
                "feature", _feature_key(col("column_name"), "level")
            ),
        }
        save_artifacts(
            spark,
            path,
            artifacts | forest_to_artifacts(spark, self.target, self.classifier),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, target: str
    ) -> "BoostedAttributeModel":
        """Load the latest version from `path`, or raise an error listing the missing artifacts."""
        artifacts = load_artifacts(
            spark, path, ["medians", "modes", f"{target}_model", f"{target}_labels"]
        )
        imputers = MedianFill.from_frame(artifacts["medians"]), ModeFill.from_frame(
            artifacts["modes"]
        )
        return cls(target, *imputers, forest_from_artifacts(artifacts, target))

    @staticmethod
    def _encode(
        tickets: DataFrame, median_imputer: MedianFill, mode_imputer: ModeFill
    ) -> DataFrame:
        return _with_sparse_features(
            mode_imputer.apply(median_imputer.apply(tickets)),
            median_imputer.medians,
            mode_imputer.modes,
        )


@dataclass(frozen=True)
class AttributeTree:
    """A decision tree on standardised numeric and one-hot categorical features, with null as its own level."""

    numbers: MedianFill
    scales: Standardizer
    classifier: Classifier

    @classmethod
    def fit(cls, tickets: DataFrame, target: str) -> "AttributeTree":
        """Fit the imputer, scaler and decision tree on labelled tickets."""
        imputer = MedianFill.fit(tickets, NUMERIC_FIELDS, default=0.0)
        scaler = Standardizer.fit(imputer.apply(tickets), NUMERIC_FIELDS)
        train_df = _checkpoint_training_data(
            cls._encode(tickets, imputer, scaler), target
        )
        return cls(
            imputer, scaler, Classifier.fit(DecisionTree(TREE_DEPTH), train_df, target)
        )

    def predict(self, tickets: DataFrame) -> DataFrame:
        """Return the imputed and scaled tickets with a `prediction` column."""
        predictions = self.classifier.predict(
            self._encode(tickets, self.numbers, self.scales)
        )
        return predictions.select(*tickets.columns, "prediction")

    @staticmethod
    def _encode(
        tickets: DataFrame, imputer: MedianFill, scaler: Standardizer
    ) -> DataFrame:
        preprocessed = scaler.apply(imputer.apply(tickets)).fillna(
            MISSING_LEVEL, CATEGORICAL_FIELDS
        )
        return _with_sparse_features(preprocessed, NUMERIC_FIELDS, CATEGORICAL_FIELDS)
