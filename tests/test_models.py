"""Tests for the model families: held-out accuracy on sample data and exact checks on small edge-case inputs."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import track_collect_sizes
from ticketmill.errors import SchemaError
from ticketmill.ml.blocks import Block, _deserialize, _serialize, tree_sum
from ticketmill.ml.tabular import BoostedAttributeModel
from ticketmill.sources.tables import read_table
from ticketmill.workspace import upload_package


def assert_beats_baseline(predictions, margins):
    for target, margin in margins.items():
        test_rows = [
            row for row in predictions if row.target == target and row.split == "test"
        ]
        accuracy = sum(row.label == row.prediction for row in test_rows) / len(
            test_rows
        )
        assert (
            max(Counter(row.label for row in test_rows).values()) / len(test_rows)
            + margin
            <= accuracy
            < 0.95
        )


def test_boosted_attribute_model_requires_columns_it_drops(spark, awkward_dir):
    with pytest.raises(SchemaError, match="lacks customer_name"):
        BoostedAttributeModel.fit(
            read_table(spark, awkward_dir, "ticket_history").drop("customer_name"),
            "category",
        )


class ConstantLearner:
    """A learner that always predicts the first label."""

    def fit(self, df, class_counts):
        return self

    def transform(self, df):
        return df.withColumn("prediction", lit(0))


def logistic_objective(coefficients, features, one_hot_labels):
    logits = coefficients @ features
    neg_log_probs = np.logaddexp.reduce(logits) - logits
    weights = coefficients * (np.arange(len(features)) > 0)
    return (
        neg_log_probs[one_hot_labels].sum() + (weights**2).sum() / 2,
        (np.exp(-neg_log_probs) - one_hot_labels) @ features.T + weights,
    )


def svm_objective(coefficients, features, one_hot_labels):
    signs = 2 * one_hot_labels - 1
    hinge_loss = np.maximum(0, 1 - signs * (coefficients @ features))
    return (hinge_loss**2).sum(1) + (coefficients**2).sum(
        1
    ) / 2, -2 * signs * hinge_loss @ features.T + coefficients


def test_block_rows_are_serialized_per_batch():
    batches = (
        pa.record_batch([[[code]], [[0.5]], [code]], Block.COLUMNS) for code in range(3)
    )
    serialized = [tuple(batch.to_pylist()[0].values()) for batch in _serialize(batches)]
    (block,) = _deserialize(serialized)
    assert len(
        serialized
    ) == 3 and block.codes.tolist() == block.postings.features.tolist() == [0, 1, 2]
    assert _deserialize([]) == []


@pytest.mark.parametrize("block_count", [4, 16, 70])
def test_tree_sum_collects_few_partial_sums_regardless_of_block_count(
    spark, monkeypatch, block_count
):
    upload_package(spark)
    partials_rdd = spark.sparkContext.parallelize(range(block_count), block_count).map(
        lambda i: np.full(1000, i)
    )
    collect_sizes = track_collect_sizes(monkeypatch)
    total = tree_sum(partials_rdd)
    assert total.tolist() == [sum(range(block_count))] * 1000
    assert 0 < sum(collect_sizes) < 5 * total.nbytes


def get_tree_depth(tree, node):
    return (
        0
        if node < 0
        else 1 + max(get_tree_depth(tree, child) for child in tree.branches[node])
    )
