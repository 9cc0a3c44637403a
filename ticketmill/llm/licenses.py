"""License detection with prioritised signature rules, using only built-in expressions and no shuffle.

Each word is first checked against the keyword set. A keyword's few regular expressions run only on the window around
it, so the cost per word is independent of the number of rules. Overlaps are then resolved between neighbouring
keywords, which keeps the work linear even for a text made up entirely of license names.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from ticketmill.llm.license_rules import MAX_KEYWORD_DISTANCE, RULES, LicenseRule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "struct<label: string, priority: int, pattern: string, is_base: boolean, place: int>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Detect the licenses mentioned anywhere in each row's text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.
    A match is suppressed by an overlapping match of higher priority, by a match of equal priority that contains
    it, or by an earlier rule of equal priority that matches the same span.

    - `detections`: the unsuppressed matches, each with `label`, `start`, `end` (exclusive) and `priority`.
    - `n_words`: the word count.
    - `n_base`, `base_labels`: the count and labels of base phrase matches, including suppressed ones.
    - `first_word`, `last_word`: the minimum and maximum start position of those matches.
    - `labels`: the distinct labels of the detections and base phrases, sorted and comma-separated.
    - `score`: the highest priority among the detections and base phrases, scaled to the range 0 to 1.

    Null or empty text yields no words, null positions, empty labels and a score of 0. Null and duplicate ids pass
    through, other columns are ignored, and empty input returns an empty result.
    """
    lowercase_text = translate(
        coalesce(col("text").cast("string"), lit("")), ascii_uppercase, ascii_lowercase
    )
    matched = (
        documents.select(
            "doc_id",
            regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _matches_by_keyword(rules).alias("matches"),
        )
        .select(
            "doc_id",
            "n_words",
            F.filter(flatten("matches"), lambda match: match.is_base).alias("base"),
            _drop_suppressed_matches(col("matches")).alias("found"),
        )
    )
    return matched.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS LONG) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, found.label)), ',') AS labels",
        "coalesce(array_max(concat(base.priority, found.priority)), 0) / 100 AS score",
        "transform(found, hit -> struct(hit.label, hit.start, hit.end, hit.priority)) AS detections",
    )


def _matches_by_keyword(rules: Sequence[LicenseRule]) -> Column:
    """Return an array of rule matches for each keyword occurrence in `words`, in text order."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            rule._asdict()
            | {"pattern": f" (?:{rule.pattern})(?= )", "place": rule_index}
        )
    rule_map = from_json(
        lit(json.dumps(rules_by_keyword)), f"map<string, array<{_RULE_TYPE}>>"
    )
    words = col("words")

    def find_matches_at(position: Column) -> Column:
        preceding_words = F.slice(
            words,
            greatest(position - MAX_KEYWORD_DISTANCE, lit(0)) + 1,
            least(position, lit(MAX_KEYWORD_DISTANCE)),
        )
        marked_keyword = concat(lit("@"), words[position])
        window = concat_ws(
            " ",
            lit(""),
            preceding_words,
            marked_keyword,
            F.slice(words, position + 2, MAX_KEYWORD_DISTANCE),
            lit(""),
        )
        candidates = transform(
            rule_map[words[position]],
            lambda rule: struct(
                rule.alias("rule"), regexp_substr(window, rule.pattern).alias("text")
            ),
        )
        return transform(
            F.filter(candidates, lambda match: isnotnull(match.text)),
            lambda match: _to_word_span(match, position),
        )

    keyword_positions = array_compact(
        transform(
            words, lambda word, position: when(word.isin(*rules_by_keyword), position)
        )
    )
    return transform(keyword_positions, find_matches_at)


def _to_word_span(match: Column, keyword_position: Column) -> Column:
    """Convert a match to a span of word positions. The matched text has a space before every word."""
    start = (
        keyword_position.cast("long")
        + 1
        - regexp_count(substring_index(match.text, "@", 1), lit(" "))
    )
    fields = [
        match.rule[name].alias(name)
        for name in ("label", "priority", "is_base", "place")
    ]
    return struct(
        *fields,
        start.alias("start"),
        (start + regexp_count(match.text, lit(" "))).alias("end"),
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Return the labelled matches that are not suppressed. Only matches of nearby keywords can overlap."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        contains = (other.start <= match.start) & (match.end <= other.end)
        wins_tiebreak = (other.end - other.start > match.end - match.start) | (
            other.place < match.place
        )
        return when(
            other.priority == match.priority, contains & wins_tiebreak
        ).otherwise(overlaps & (other.priority > match.priority))

    def keep_unsuppressed(keyword_matches: Column, index: Column) -> Column:
        nearby_matches = flatten(
            F.slice(
                matches,
                greatest(index - 2 * MAX_KEYWORD_DISTANCE, lit(0)) + 1,
                4 * MAX_KEYWORD_DISTANCE + 1,
            )
        )
        return F.filter(
            keyword_matches,
            lambda match: isnotnull(match.label)
            & ~exists(nearby_matches, lambda other: suppresses(other, match)),
        )

    return flatten(transform(matches, keep_unsuppressed))
