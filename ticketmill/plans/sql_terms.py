"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Callable, Iterable

from ticketmill import rules
from ticketmill.functions.text import WHITE_SPACE
from ticketmill.schema import (
    CREATED,
    DATE_FIELDS,
    EMAIL,
    FLAG_FIELDS,
    KEY,
    NUMERIC_FIELDS,
    RESOLVED,
)

WHITESPACE_CHARS = "".join(rf"\x{{{ord(character):X}}}" for character in WHITE_SPACE)


def join_fragments(items: Iterable, template: Callable, separator: str = ", ") -> str:
    """Render each item with `template` and join the fragments with `separator`."""
    return separator.join(map(template, items))


def quote_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return join_fragments(values, lambda value: f"'{value}'")


def field_names_where(fields: Iterable[str], condition: Callable[[str], str]) -> str:
    """Build an expression that lists the names of the fields matching `condition`."""
    name_exprs = join_fragments(
        fields, lambda field: f"CASE WHEN {condition(field)} THEN '{field}' END"
    )
    return f"list_filter([{name_exprs}], lambda name: name IS NOT NULL)"


def trimmed(value: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({value}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def has_content(value: str) -> str:
    """Build a predicate that is true when a string is neither null nor blank."""
    return f"coalesce({trimmed(value)} <> '', false)"


def missing(field: str) -> str:
    """Build a predicate that is true when a raw field is null, empty or a missing-value marker."""
    return f"({field} IS NULL OR {field} IN ({quote_literals(rules.MISSING_MARKERS)}))"


def present(field: str) -> str:
    """Build an expression that replaces missing values in a raw field with null."""
    return f"CASE WHEN NOT {missing(field)} THEN {field} END"


def text(field: str) -> str:
    """Build an expression that trims a raw field, or yields null if it is missing."""
    return trimmed(present(field))


def as_number(value: str) -> str:
    """Build an expression that parses a trimmed string as a finite double, or yields null."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"TRY_CAST({value} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') AND isfinite({number}) THEN {number} END"


def as_timestamp(value: str) -> str:
    """Build an expression that parses a trimmed string as a timestamp in the years 1678-2261, or yields null."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    timestamp = f"TRY_CAST({value} AS TIMESTAMP)"
    is_in_range = f"year({timestamp}) BETWEEN 1678 AND 2261"
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') AND {is_in_range} THEN {timestamp} END"


def as_category(value: str, field: str) -> str:
    """Build an expression that maps a trimmed string to its canonical spelling, falling back to title case."""
    when_clauses = join_fragments(
        rules.get_spelling_map(field).items(),
        lambda pair: f"WHEN '{pair[0]}' THEN '{pair[1]}'",
        " ",
    )
    segments = rf"regexp_extract_all({value}, '\pL+|\PL+')"
    title_case = f"array_to_string(list_transform({segments}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE lower({value}) {when_clauses} WHEN '' THEN '' ELSE {title_case} END"


def parsed_value_expr(field: str) -> str:
    """Build an expression that parses a field from its trimmed `t_<field>` column, without clipping outliers."""
    value = f"t_{field}"
    if field == KEY:
        digits = rf"regexp_extract({value}, '^\+?0*([1-9][0-9]*)(\.0*)?$', 1)"
        return f"TRY_CAST({digits} AS BIGINT)"
    if field in NUMERIC_FIELDS:
        return as_number(value)
    if field in DATE_FIELDS:
        return as_timestamp(value)
    if field == EMAIL:
        return f"CASE WHEN regexp_full_match({value}, '{rules.EMAIL_PATTERN}') THEN {value} END"
    if field in FLAG_FIELDS:
        return (
            f"CASE WHEN lower({value}) IN ({quote_literals(rules.YES_SPELLINGS)}) THEN 'Yes'"
            f" WHEN lower({value}) IN ({quote_literals(rules.NO_SPELLINGS)}) THEN 'No' END"
        )
    return as_category(value, field) if field in rules.STANDARDIZED_FIELDS else value


def finite(number: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def label_nulls(value: str) -> str:
    """Build an expression that replaces null with the label "(none)"."""
    return f"coalesce({value}, '(none)')"


def document_expr(
    issue: str = "issue_description", resolution: str = "resolution_notes"
) -> str:
    """Build an expression that formats a solved case as a knowledge-base document."""
    return f"'Issue: ' || coalesce({issue}, '') || chr(10) || 'Resolution: ' || coalesce({resolution}, '')"


RESOLUTION_HOURS = f"(epoch_us({RESOLVED}) - epoch_us({CREATED})) / 3600e6"
LABELLED_TICKETS = """
    SELECT * FROM ticket_history
    WHERE issue_description IS NOT NULL AND category IS NOT NULL AND priority IS NOT NULL
"""
DISTINCT_COMPLAINTS = (
    "SELECT * FROM complaints QUALIFY row_number() OVER (PARTITION BY complaint_id) = 1"
)
