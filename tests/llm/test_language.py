"""Test language identification on synthetic languages, and held-out accuracy on the sample data."""

import random

import pytest

from tests.helpers import collect_sorted_rows, read_table_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from ticketmill.llm import queries
from ticketmill.llm.language import drop_unidentified, fit_languages, identify_languages

SOFT = ("la", "mi", "no", "sue", "ve", "lu")
HARD = ("krt", "zok", "pf", "gra", "tz", "urk")
OTHER_SCRIPT = ("да", "ни", "ко", "ру", "же")
UNSEEN = ("qw", "yx", "jh", "bbd", "cy")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    language_specs = [("soft", SOFT), ("hard", HARD), ("hard", OTHER_SCRIPT)] * 120 + [
        ("hard", SOFT),
        (None, UNSEEN),
    ] * 3
    rows = [
        (1, generate_text(rng, rng.randint(1, 150), syllables), lang)
        for lang, syllables in language_specs
    ]
    return fit_languages(
        documents(spark, [*rows, (2, None, "void"), (3, "123", "digits")])
    )


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    rng = random.Random(17)
    cases = [
        (generate_text(rng, 80, SOFT).upper(), "soft"),
        (generate_text(rng, 3, HARD), "hard"),
        (generate_text(rng, 80, OTHER_SCRIPT), "hard"),
        (
            f"{generate_text(rng, 2000, HARD)} {generate_text(rng, 200_000, SOFT)}",
            "soft",
        ),
    ]
    texts = [text for text, _ in cases] + [
        generate_text(rng, 80, UNSEEN),
        "日本語のテキストです",
    ]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ["hard", "soft"] and [
        row.lang_pred for row in predictions[:4]
    ] == [lang for _, lang in cases]
    assert [row.rejected for row in predictions] == [False] * 4 + [
        True
    ] * 2 and predictions[5].lang_pred in model.languages
    # A single centroid shared by two scripts would give a cosine similarity of at most 0.71.
    assert predictions[2].score > 0.9


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "→ 🙂 ½"]),
        (None, "lami nola"),
        (None, "lami nola"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted(row for row in predictions if row.lang_pred == "und") == [
        (n, "und", 0, True) for n in (0, 1, 2, 4, 10)
    ]
    filtered_df = drop_unidentified(documents(spark, rows), model).where(
        "doc_id IS NULL OR doc_id < 3"
    )
    assert (
        filtered_df.collect()
        == [(None, "lami nola", None, *["extra"] * len(CONFLICTING_COLUMNS))] * 2
    )


def test_handles_empty_input_and_tied_languages(spark, model):
    single_doc_df = documents(spark, [(1, "text")])
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        identify_languages(single_doc_df, fit_languages(documents(spark, [])))
    ) == [(1, "und", 0.0, True)]
    tied_model = fit_languages(documents(spark, [(1, "text", "b"), (2, "text", "a")]))
    assert identify_languages(single_doc_df, tied_model).first().lang_pred == "a"


def test_held_out_accuracy_and_rejection_rate_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = (
        queries.predict_languages(spark, sample_dir).where("held_out").collect()
    )
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions
    ) >= 0.97 * len(predictions)
    assert sum(row.rejected for row in predictions) <= 0.02 * len(predictions)
