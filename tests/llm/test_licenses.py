"""Test license scanning against hand-labelled cases and a pure Python reference implementation."""

import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from ticketmill.llm.license_rules import BASE_PHRASES, MAX_KEYWORD_DISTANCE, RULES
from ticketmill.llm.licenses import WORD_PATTERN, scan_licenses

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": (["cc-by-nc-sa"], "cc-by", "cc-by,cc-by-nc-sa"),
    "under the GNU Lesser General Public License": (["lgpl"], "", "lgpl"),
    "the GNU\nGeneral   Public LICENSE, version 3": (["gpl"], "gpl", "gpl"),
    "This is not licensed under the GPL.": ([], "", ""),
    "It was never released under the MIT License": ([], "mit", "mit"),
    "// SPDX-License-Identifier: MIT-0": (["mit-0"], "", "mit-0"),
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": (
        ["ofl"],
        "",
        "ofl",
    ),
    "Apache License; All Rights Reserved; mit_license": (
        ["apache", "all-rights-reserved", "mit"],
        "apache,mit",
        "all-rights-reserved,apache,mit",
    ),
    "Tous droits réservés": (["all-rights-reserved"], "", "all-rights-reserved"),
    "submit license, écc by, mit licenseé, M\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}T license": (
        [],
        "",
        "",
    ),
}


def split_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_scan(text):
    """Try every rule at every word of the full text, then resolve overlapping matches pairwise."""
    words, matches = split_words(text), []
    for position, word in enumerate(words):
        marked_text = " ".join(
            ["", *words[:position], f"@{word}", *words[position + 1 :], ""]
        )
        for rule_index, rule in enumerate(RULES):
            if word == rule.keyword and (
                regex_match := re.search(f" (?:{rule.pattern})(?= )", marked_text)
            ):
                start = marked_text[: regex_match.start()].count(" ")
                matches.append(
                    (
                        rule.label,
                        start,
                        start + regex_match[0].count(" "),
                        rule.priority,
                        rule_index,
                    )
                )

    def suppresses(other, match):
        if other[3] != match[3]:
            return other[3] > match[3] and other[1] < match[2] and match[1] < other[2]
        return (
            other[1] <= match[1]
            and match[2] <= other[2]
            and (other[1:3] != match[1:3] or other[4] < match[4])
        )

    return [
        match[:4]
        for match in matches
        if match[0] and not any(suppresses(other, match) for other in matches)
    ]


def test_specific_rules_suppress_general_rules_but_preserve_base_labels(spark):
    actual = (
        scan_licenses(documents(spark, enumerate(NOTICES))).orderBy("doc_id").collect()
    )
    labels = [
        ([detection.label for detection in row.detections], row.base_labels, row.labels)
        for row in actual
    ]
    assert labels == list(NOTICES.values())
    assert actual[0].detections == [("cc-by-nc-sa", 2, 6, 85)] and (
        actual[0].score,
        actual[3].score,
    ) == (0.85, 0)


def test_random_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *NOTICES,
        *BASE_PHRASES,
        *[" ".join(split_words(rule.pattern)) for rule in RULES],
        "cc",
        "by",
        "nc",
        "x",
    ]
    texts = EDGE_CASE_TEXTS + [
        rng.choice(" -\n").join(rng.choices(fragments, k=8)) for _ in range(120)
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for row, text in zip(actual, texts, strict=True):
        words = split_words(text)
        positions = [
            start
            for start in range(len(words))
            for phrase in map(str.split, BASE_PHRASES)
            if words[start : start + len(phrase)] == phrase
        ]
        assert row[1:5] == (
            len(words),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        assert row.detections == brute_force_scan(text)


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, "word " * 200_000 + "MIT license"),
        (2, "cc by " * 10_000),
        (None, "cc by"),
        (None, "cc by"),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    actual = (
        scanned_df.select("doc_id", "n_base", "last_word").orderBy("doc_id").collect()
    )
    assert actual == [(None, 1, 0), (None, 1, 0), (1, 1, 200_000), (2, 10_000, 19_998)]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_every_rule_has_one_keyword_and_respects_max_keyword_distance():
    for rule in RULES:
        prefix, suffix = rule.pattern.split("@")
        assert max(
            prefix.count(" "), suffix.count(" ")
        ) <= MAX_KEYWORD_DISTANCE and not re.search("[A-Z]", rule.pattern)


def test_physical_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
