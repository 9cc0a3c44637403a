"""Test importance weights against reference values, the Gumbel sampling distribution, and held-out accuracy."""

import math
from collections import Counter

import pytest

from tests.helpers import collect_sorted_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from ticketmill.llm import queries
from ticketmill.llm.importance import (
    BUCKETS,
    fit_log_ratios,
    resample,
    compute_importance_weights,
)


def grams(text):
    words = text.lower().split()
    return [*words, *zip([None, *words], words)]


def test_weights_match_ngram_log_likelihood_ratios(spark):
    target_texts = ["good clean text " * 3000, "Clean good words"]
    raw_texts = [*target_texts, "spam buy now " * 5000, "spam text", "spam text"]
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in grams(text))
        for texts in (target_texts, raw_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + BUCKETS)
        return math.log(
            (target_counts[ngram] + BUCKETS * raw_prob)
            / (target_counts.total() + BUCKETS)
            / raw_prob
        )

    df = documents(spark, enumerate(raw_texts))
    actual = (
        compute_importance_weights(df, fit_log_ratios(df.where("doc_id < 2"), df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.log_weight for row in actual] == pytest.approx(
        [sum(map(log_ratio, grams(text))) for text in raw_texts]
    )
    assert [row.score > 0.5 for row in actual] == [True, True, False, False, False]


def test_sampling_follows_weights_regardless_of_partitioning(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "log(1 + 2 * (id % 2)) AS log_weight", "'x' AS draw"
    )
    sample, repartitioned_sample = (
        collect_sorted_rows(resample(df, 2000).where("selected"))
        for df in (weighted_df, weighted_df.repartition(7))
    )
    assert sample == repartitioned_sample and sorted(row[3] for row in sample) == list(
        range(1, 2001)
    )
    assert sum(row[0] % 2 for row in sample) / 2000 == pytest.approx(0.745, abs=0.03)


def test_ranks_edge_case_rows_but_never_selects_blank_texts(spark):
    df = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "tie"), (None, "tie")])
    empty_df = documents(spark, [])
    log_ratios = fit_log_ratios(empty_df, df)
    ranked_rows = (
        resample(compute_importance_weights(df, log_ratios), 100)
        .orderBy("draw")
        .collect()
    )
    assert (
        log_ratios == pytest.approx(0)
        and [row.selected for row in ranked_rows] == [True] * 9 + [False] * 3
    )
    assert [(row.doc_id, row.log_weight, row.score) for row in ranked_rows[9:]] == [
        (0, None, 0),
        (1, None, 0),
        (2, None, 0),
    ]
    assert resample(
        compute_importance_weights(empty_df, fit_log_ratios(empty_df, empty_df)), 5
    ).isEmpty()


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    held_out_rows = [
        row
        for row in queries.resample_by_quality(spark, sample_dir).collect()
        if row.held_out
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.selected)
        for row in held_out_rows
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, True] >= 9 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]
    )
