"""Parse exported strings into typed values. Each parser expects trimmed input and returns null if it is invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lower,
    substring,
    substring_index,
    try_element_at,
    when,
)

from ticketmill import rules
from ticketmill.functions.literals import map_literal, format_sql_in_list
from ticketmill.functions.numbers import finite_or_null
from ticketmill.functions.text import matches_fully, title_case, trim

# Spark's casts are more lenient than the export format: they accept "3d", "inf" and "2024-1".
ID_PATTERN = r"\+?[0-9]+(?:\.0*)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DATE_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)

# Dates outside this year range are treated as sentinel values, such as 9999-12-31.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def _is_missing_marker_sql(column: str) -> str:
    """Build a SQL predicate that matches missing-value markers.

    A SQL string is sent to the JVM in one call. The length check skips the lookup for long values.
    """
    max_length = max(map(len, rules.MISSING_MARKERS))
    return f"(octet_length(`{column}`) <= {max_length} AND `{column}` IN ({format_sql_in_list(rules.MISSING_MARKERS)}))"


def is_missing(column: str) -> Column:
    """Check whether a raw field is null, empty or one of the exporters' missing-value markers."""
    return expr(f"`{column}` IS NULL OR {_is_missing_marker_sql(column)}")


def missing_to_null(column: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return expr(f"if({_is_missing_marker_sql(column)}, NULL, `{column}`)")


def trimmed_field(column: str) -> Column:
    """Return the trimmed raw field, or null if it is missing. Use this to prepare input for the parsers."""
    return when(expr(f"NOT {_is_missing_marker_sql(column)}"), trim(column))


def parse_id(text: Column) -> Column:
    """Parse an integer ID from 1 to 2^63-1. Avoids casting to double so that large IDs keep their precision."""
    value = substring_index(text, ".", 1).try_cast("bigint")
    return when(matches_fully(text, ID_PATTERN) & (value > 0), value)


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return when(
        matches_fully(text, NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time into a `timestamp_ntz`."""
    is_valid_year = substring(text, 1, 4).between(str(FIRST_YEAR), str(LAST_YEAR))
    return when(
        matches_fully(text, DATE_PATTERN) & is_valid_year,
        text.try_cast("timestamp_ntz"),
    )


def parse_email(text: Column) -> Column:
    """Return the email address if it is syntactically valid, preserving case."""
    return when(matches_fully(text, rules.EMAIL_PATTERN), text)


def parse_flag(text: Column) -> Column:
    """Map known boolean spellings to "Yes" or "No"."""
    flags = dict.fromkeys(rules.YES_SPELLINGS, "Yes") | dict.fromkeys(
        rules.NO_SPELLINGS, "No"
    )
    return try_element_at(map_literal(flags), lower(text))


def parse_category(text: Column, field: str) -> Column:
    """Map a value to its canonical spelling in the field's controlled vocabulary."""
    return try_element_at(map_literal(rules.get_spelling_map(field)), lower(text))


def standardize_category(text: Column, field: str) -> Column:
    """Map known values to their canonical spelling and convert unknown values to title case."""
    return coalesce(parse_category(text, field), title_case(text))
