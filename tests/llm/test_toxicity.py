"""Tests for GRU gradients and toxicity classification on synthetic and sample data. The insults are made-up words."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import read_table_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from ticketmill.llm import gru, queries
from ticketmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences_and_padding_is_ignored():
    rng = np.random.default_rng(18)
    weights = {
        name: rng.standard_normal(values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 2))
    word_mask = np.arange(5)[:, None] < [5, 3]
    logit_gradients = np.array([1.0, -2.0])
    forward_pass = gru.forward(weights, inputs, word_mask, remember=True)
    assert forward_pass.logits[1] == pytest.approx(
        gru.forward(weights, inputs[:3], word_mask[:3]).logits[1]
    )
    weight_gradients, input_gradients = gru.backward(
        weights, forward_pass, logit_gradients
    )
    for values, gradient in [
        (inputs, input_gradients),
        *[(weights[name], weight_gradients[name]) for name in weights],
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                (gru.forward(weights, inputs, word_mask).logits - forward_pass.logits)
                @ logit_gradients
                / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    rows = [(None, "no id"), (900, None), (901, "")]
    labels = [(None, 1), (900, 1), (901, 1), (902, 1), (1, None)]
    for doc_id in range(400):
        insult = f"grozz{generate_text(rng, 1)}" if doc_id % 4 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(0, 80))} {insult} {generate_text(rng, rng.randint(1, 80))}",
            )
        )
        labels.append((doc_id, int(bool(insult))))
    near_duplicates = [(1000 + i, f"{dict(rows)[0]} bystander {i}") for i in range(60)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    return fit_toxicity(
        documents(spark, rows + rows[:50] + near_duplicates),
        spark.createDataFrame(labels * 2, LABELS_SCHEMA),
    )


def test_detects_unseen_insult_variants_at_any_position(spark, model):
    rng = random.Random(20)
    toxic = [
        f"{generate_text(rng, position)} GROZZISH! {generate_text(rng, 60 - position)}"
        for position in range(61)
    ]
    toxic += ["grozzly", f"{generate_text(rng, 200_000)} grozzed"]
    clean = [*EDGE_CASE_TEXTS, "bystander", generate_text(rng, 20_000)]
    predictions = (
        score_toxicity(documents(spark, enumerate(clean + toxic)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in predictions] == [0] * len(clean) + [1] * len(toxic)
    assert [row.score for row in predictions[:3]] == [0, 0, 0]


def test_drop_toxic_keeps_clean_rows_unchanged(spark, model):
    clean_df = drop_toxic(
        documents(spark, [(None, "kalo"), (None, "kalo"), (1, "grozzka")]), model
    )
    assert (
        clean_df.collect()
        == [(None, "kalo", None, *["extra"] * len(CONFLICTING_COLUMNS))] * 2
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 1)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    df = documents(spark, [(1, "grozzka"), (2, "")])
    scored_df = score_toxicity(
        df, fit_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 0]


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    predictions = (
        queries.predict_toxicity(spark, sample_dir).where("held_out").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
