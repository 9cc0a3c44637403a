"""Tests for column expressions on hand-picked and random inputs."""

import csv
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from ticketmill.functions import parsing, text
from ticketmill.functions.literals import create_local_df
from ticketmill.functions.numbers import bucketize, rounded_percentage
from ticketmill.rules import BANDINGS


@pytest.fixture
def check(spark):
    """Return a helper that checks a single-column expression against an {input: expected output} mapping."""

    def assert_expression_output(expression, expected, schema="x string"):
        df = create_local_df(spark, [(value,) for value in expected], schema)
        actual = dict(df.select("*", expression).collect())
        assert not [
            (value, actual[value], output)
            for value, output in expected.items()
            if actual[value] != output
        ]

    return assert_expression_output


def test_trim_removes_only_unicode_whitespace(check):
    padded = {f"{space}a{space}b{space}": f"a{space}b" for space in text.WHITE_SPACE}
    unchanged = ["", "a", "~a", "é", "à", "\u200ba\u200b", "\x1fa\x00", None]
    check(
        text.trim("x"),
        padded | {value: value for value in unchanged} | {"a\xa0": "a", " \t": ""},
    )


def test_missing_markers_match_exactly(check):
    expected = {
        None: True,
        "": True,
        "#N/A N/A": True,
        "nan": True,
        " N/A": False,
        "none": False,
        " ": False,
    }
    check(parsing.is_missing("x"), expected)


def test_parse_id_accepts_only_positive_integers_without_precision_loss(check):
    valid = {
        "007": 7,
        "+7": 7,
        "7.": 7,
        "7.00": 7,
        "9007199254740993": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    check(
        parsing.parse_id(col("x")),
        valid | dict.fromkeys(["0", "-7", "7.5", "7d", "1e3", "", str(2**63)]),
    )


def test_parse_number_is_stricter_than_cast(check):
    invalid = ["3d", "2f", "12,5", "1_0", "0x1F", "inf", "NaN", "1e999", ".", ""]
    check(
        parsing.parse_number(col("x")),
        {".5": 0.5, "5.": 5, "-1E2": -100} | dict.fromkeys(invalid),
    )


def test_parse_timestamp_accepts_only_valid_timezone_naive_values(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        "31/01/2024",
        "2024-01-01 24:00:00",
        "9999-12-31",
        "2024-01-01 10:00:00Z",
    ]
    check(parsing.parse_timestamp(col("x")), valid | dict.fromkeys(invalid))


def test_parse_email_rejects_invalid_addresses(check):
    invalid = ["a@b", "a@@b.test", "a b@c.test", "zoë@mail.example", "a@b.test\n"]
    check(
        parsing.parse_email(col("x")),
        {"A.b+c@x-y.co.test": "A.b+c@x-y.co.test"} | dict.fromkeys(invalid),
    )


def test_parse_flag_normalizes_to_yes_or_no(check):
    check(
        parsing.parse_flag(col("x")),
        {"TRUE": "Yes", "1.0": "Yes", "n": "No", "1.00": None, "maybe": None},
    )


def test_unknown_categories_are_kept_in_title_case(check):
    expected = {
        "INPROGRESS": "In Progress",
        "on-hold": "On-Hold",
        "won't": "Won'T",
        "ÉLEVÉE 2x": "Élevée 2X",
        "": "",
    }
    check(parsing.standardize_category(col("x"), "status"), expected)


def test_bucketize_upper_bounds_are_inclusive(check):
    ages = {
        0.0: None,
        0.5: "Below 18",
        18.0: "Below 18",
        18.5: "18-25",
        120.0: "60+",
        121.0: None,
        None: None,
    }
    check(bucketize(BANDINGS["customer_age_group"]), ages, "customer_age double")
    scores = {-1.0: None, 0.0: "Poor", 2.0: "Poor", 2.1: "Average", 5.0: "Excellent"}
    check(
        bucketize(BANDINGS["satisfaction_category"]),
        scores,
        "customer_satisfaction_score double",
    )


def test_percentages_round_half_to_even(check):
    check(
        rounded_percentage(col("x"), lit(800), 2),
        {1: 0.12, 3: 0.38, 800: 100.0},
        "x bigint",
    )


def test_normalize_lowercases_and_strips_urls_and_special_characters(check):
    expected = {
        "See HTTP://x.y a_b!": "see a b",
        "xwww.a b": "x b",
        "http café": "http caf",
        "!!": "",
        None: None,
    }
    check(text.normalize("x"), expected)


def test_stop_words_may_contain_special_characters(spark):
    stop_words = ["it's", "back\\slash", "${spark.app.name}", "'); --", "é"]
    words_df = create_local_df(
        spark, [(["a", *stop_words, "a", "b"],)], "words array<string>"
    )
    filtered_df = words_df.select(text.remove_words("words", stop_words).alias("words"))
    assert filtered_df.select(text.with_bigrams("words")).first()[0] == [
        "a",
        "a",
        "b",
        "a a",
        "a b",
    ]


def random_texts(fragments, max_fragments, count=3000):
    rng = random.Random(11)
    return {
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    }


def test_title_case_matches_str_title_on_random_texts(check):
    check(
        text.title_case("x"),
        {value: value.title() for value in random_texts("aZéÉñЖж'-_ 1😀", 8)},
    )
