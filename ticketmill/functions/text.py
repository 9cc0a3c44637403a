"""Column expressions for trimming, normalizing and tokenizing free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from ticketmill.functions.literals import format_sql_in_list

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def trim(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` only removes spaces."""
    # Trimming by a character list is slow, so skip it when a value starts and ends with visible ASCII, as most do.
    is_trimmed = expr(
        f"`{column}` BETWEEN '!' AND '~' AND substr(binary(`{column}`), -1) BETWEEN X'21' AND X'7E'"
    )
    return call_function("if", is_trimmed, column, btrim(column, lit(WHITE_SPACE)))


def has_content(text: Column | str) -> Column:
    """Check whether a string contains a non-whitespace character. Returns false for null."""
    return coalesce(rlike(text, lit(r"\P{IsWhite_Space}")), lit(False))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters. Unlike `initcap`, this converts "on-hold" to "On-Hold"."""

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    parts = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(
        transform(
            parts,
            lambda part: when(part.rlike(r"\A\p{L}"), capitalize(part)).otherwise(part),
        ),
        "",
    )


def normalize(text: Column | str) -> Column:
    """Lowercase the text, remove URLs and keep only ASCII alphanumeric tokens separated by single spaces."""
    without_urls = regexp_replace(lower(text), r"(?:http|www\.)\P{IsWhite_Space}+", "")
    return F.trim(regexp_replace(without_urls, "[^a-z0-9]+", " "))


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def dictionary_words(text: Column | str) -> Column:
    """Extract lowercase words (a-z and apostrophes) for English dictionary lookup."""
    return _extract_all(lower(text), "[a-z']+")


def normalized_tokens(text: Column | str) -> Column:
    """Extract tokens of two or more characters from the normalized text."""
    return _extract_all(normalize(text), "[a-z0-9]{2,}")


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numerals or underscores."""
    return _extract_all(lower(text), r"[\p{L}\p{N}_]{2,}")


def remove_words(column: str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array. Unlike `array_except`, this preserves duplicates."""
    return expr(
        f"filter(`{column}`, word -> word NOT IN ({format_sql_in_list(stop_words)}))"
    )


def with_bigrams(column: str) -> Column:
    """Append space-joined bigrams to a token array."""
    bigram_count = greatest(size(column) - 1, lit(0))
    left_tokens = F.slice(column, 1, bigram_count)
    right_tokens = F.slice(column, 2, bigram_count)
    return concat(
        column,
        zip_with(
            left_tokens, right_tokens, lambda left, right: concat_ws(" ", left, right)
        ),
    )
