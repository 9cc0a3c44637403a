"""Tests on small synthetic tables. Expected values are hand-computed, independently of the library's rules and SQL."""

import math
from datetime import date, datetime

import pytest

from tests.awkward import write_tables
from tests.helpers import assert_same_rows
from ticketmill.plans import cleaning, dashboard, evaluation, text


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


RAW = table(
    "row_no ticket_id customer_email priority escalated customer_age ticket_created_date ticket_resolved_date",
    (1, "7", "a@b.example", " med ", "y", "20", "2024-01-02", "2024-01-01"),
    (2, "7.0", "later copy", "nonsense", "maybe", "ten", "nonsense", None),
    (3, "8", "no address", "whenever", "Yes", "30", "2024-02-30", "2024-03-01"),
    (4, "9", None, "HIGH", "0", "40", None, None),
    (5, "10", "c@d.example", None, None, "50", None, None),
    (6, "11", "c@d.example", None, None, "400", None, None),
    (7, "12", "c@d.example", None, None, "3d", None, None),
    (8, "N/A", None, None, None, None, None, None),
    (9, "TKT-1", None, None, None, None, None, None),
)
SATURDAY = datetime(2023, 1, 7)
MONDAY = datetime(2023, 1, 9)
MARCH = datetime(2023, 3, 1)
HISTORY = table(
    "ticket_id issue_description category priority status sla_breached customer_satisfaction_score"
    " resolution_time_hours ticket_created_date ticket_resolved_date",
    (
        1,
        "Card declined, the card",
        "Billing",
        "High",
        "Closed",
        "Yes",
        2.0,
        24.0,
        SATURDAY,
        MONDAY,
    ),
    (2, "card the declined", "Billing", "High", "Open", "No", 5.0, 74.0, MONDAY, None),
    (3, "my CARD", "Billing", "Low", "Resolved", None, None, None, MARCH, MARCH),
    (4, "declined", None, "Low", None, "Yes", math.nan, 1.0, None, None),
)
LOG = table(
    "entry_id logged_at model_name target ticket_id label prediction",
    (1, MONDAY, "m", "t", 1, "a", "a"),
    (2, SATURDAY, "m", "t", 1, "a", "b"),
    (3, MONDAY, "m", "t", 2, "a", "a"),
    (4, MONDAY, "m", "t", 3, "a", "c"),
    (5, MONDAY, "m", "t", 4, "b", "a"),
    (6, MONDAY, "m", "t", 5, "b", "b"),
    (7, MONDAY, "m", "t", 6, "b", None),
)


@pytest.fixture(scope="module")
def desk(tmp_path_factory):
    tables = {
        "tickets_raw": RAW,
        "ticket_history": HISTORY,
        "prediction_log": LOG,
        "stop_words": [{"word": "the"}],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


def test_cleaned_tickets(spark, desk):
    # For customer_age, Q1 = 30 and Q3 = 50, so the upper IQR fence is 80.
    df = cleaning.clean_tickets(spark, desk).select(
        "ticket_id", "priority", "escalated", "customer_age"
    )
    expected = [
        (7, "Medium", "Yes", 20.0),
        (8, "Whenever", "Yes", 30.0),
        (9, "High", "No", 40.0),
    ]
    assert sorted(df.collect()) == [
        *expected,
        (10, None, None, 50),
        (11, None, None, 80),
        (12, None, None, None),
    ]


def test_quality_counters(spark, desk):
    counters = {
        (metric, column): value
        for metric, column, value in cleaning.quality_report(spark, desk).collect()
    }
    missing = {
        key[1]: counters.pop(key)
        for key in list(counters)
        if key[0] == "missing_values"
    }
    assert (
        len(missing),
        missing["ticket_id"],
        missing["priority"],
        missing["region"],
    ) == (30, 1, 5, 9)
    assert {key: value for key, value in counters.items() if value} == {
        ("rows_read", "*"): 9,
        ("null_ids", "*"): 1,
        ("invalid_ids", "*"): 1,
        ("duplicates_removed", "*"): 1,
        ("rows_removed", "*"): 3,
        ("rows_retained", "*"): 6,
        ("emails_validated", "*"): 6,
        ("invalid_emails", "*"): 2,
        ("invalid_dates", "*"): 2,
        ("dates_corrected", "*"): 1,
        ("type_mismatches", "customer_age"): 1,
        ("outliers_clipped", "customer_age"): 1,
        ("invalid_categories", "priority"): 1,
        ("booleans_standardized", "escalated"): 2,
    }


def test_approximate_fences_match_reported_quartiles(spark, sample_dir):
    valid_ranges = {
        "customer_age": (0, 120),
        "customer_tenure_months": (0, 720),
        "previous_tickets": (0, 500),
        "customer_satisfaction_score": (1, 5),
        "first_response_time_hours": (0, 500),
        "resolution_time_hours": (0, 2000),
        "issue_complexity_score": (1, 10),
    }
    for column, _, q1, q3, *bounds in cleaning.outlier_fences_approx(
        spark, sample_dir
    ).collect():
        lower, upper = valid_ranges.pop(column)
        assert bounds == pytest.approx(
            sorted([max(lower, q1 - 1.5 * (q3 - q1)), min(upper, q3 + 1.5 * (q3 - q1))])
        )
    assert not valid_ranges


@pytest.mark.parametrize(
    ("job", "condition", "expected"),
    [
        (
            dashboard.dashboard_overview,
            "grouped_by IN ('total', 'category')",
            [
                ("total", "(all)", "(all)", "(all)", 4, 2, 2, 0, 3.5, 33.0),
                ("category", "Billing", "(all)", "(all)", 3, 2, 1, 0, 3.5, 49.0),
                ("category", "(none)", "(all)", "(all)", 1, 0, 1, 0, None, 1.0),
            ],
        ),
        (
            dashboard.dashboard_monthly_trend,
            "true",
            [
                (date(2023, 1, 1), "Billing", 2, 2, 1, 0.5, 2, 2),
                (date(2023, 3, 1), "Billing", 1, 0, 0, 0.0, 1, 3),
            ],
        ),
        (
            dashboard.dashboard_band_breakdown,
            "feature = 'resolution_speed'",
            [
                ("resolution_speed", "Fast", 2, 0.5, 1.0, 2.0),
                ("resolution_speed", "Slow", 1, 0.25, 0.0, 5.0),
                ("resolution_speed", "(none)", 1, 0.25, 0.0, None),
            ],
        ),
        (
            dashboard.dashboard_time_percentiles,
            "priority = 'High'",
            [
                ("High", "(none)", "resolution_time_hours", 2, 49.0, 69.0, 73.5),
                ("High", "(none)", "resolution_hours_calculated", 1, 48.0, 48.0, 48.0),
            ],
        ),
        (
            dashboard.dashboard_daily_backlog,
            "true",
            [
                ("High", SATURDAY.date(), 1, 0, 1),
                ("High", MONDAY.date(), 1, 1, 1),
                ("Low", MARCH.date(), 1, 1, 0),
            ],
        ),
    ],
    ids=["overview", "trend", "bands", "percentiles", "backlog"],
)
def test_dashboards(spark, desk, job, condition, expected):
    assert_same_rows(job(spark, desk).where(condition).collect(), expected)


def test_tfidf_weights(spark, desk):
    # "card" appears in all three labelled documents; the other two terms appear in two.
    idf = math.log(4 / 3) + 1
    expected = [(3, "card", 1, 1.0)]
    for ticket_id, card_tf in ((1, 2), (2, 1)):
        l2_norm = math.hypot(card_tf, idf, idf)
        expected += [
            (ticket_id, term, 1, idf / l2_norm)
            for term in ("declined", "card declined")
        ]
        expected.append((ticket_id, "card", card_tf, card_tf / l2_norm))
    assert_same_rows(text.tfidf_weights(spark, desk).collect(), expected)


def test_classification_report(spark, desk):
    expected = [
        ("class", "a", 2 / 3, 2 / 3, 2 / 3, 3),
        ("class", "b", 1.0, 0.5, 2 / 3, 2),
        ("class", "c", 0.0, 0.0, 0.0, 0),
        ("macro", "*", 5 / 9, 7 / 18, 4 / 9, 5),
        ("weighted", "*", 0.8, 0.6, 2 / 3, 5),
    ]
    assert_same_rows(
        evaluation.classification_report(spark, desk)
        .drop("model_name", "target")
        .collect(),
        expected,
    )
