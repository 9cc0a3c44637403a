"""Column expressions for cleaning and validating raw fields.

`with_parsed_values` keeps the raw columns and adds each field's trimmed text and, if it has a parser, its
parsed value. The expressions here read those columns, so cleaning, metrics and the audit trail share one
definition of each rule. Spark prunes any columns a job does not use. Expressions are cached because
building them takes many JVM calls.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from ticketmill.functions import parsing
from ticketmill.functions.literals import matching_condition_names
from ticketmill.rules import STANDARDIZED_FIELDS
from ticketmill.schema import (
    CREATED,
    DATE_FIELDS,
    EMAIL,
    FLAG_FIELDS,
    KEY,
    NUMERIC_FIELDS,
    RESOLVED,
)

# Maps each value-level validation rule to the fields it applies to.
VALUE_RULES = {
    "type_mismatch": NUMERIC_FIELDS,
    "bad_date": DATE_FIELDS,
    "reversed_dates": (RESOLVED,),
    "invalid_email": (EMAIL,),
    "boolean_recoded": FLAG_FIELDS,
    "invalid_category": STANDARDIZED_FIELDS,
}

_PARSERS = {
    KEY: parsing.parse_id,
    EMAIL: parsing.parse_email,
    **dict.fromkeys(NUMERIC_FIELDS, parsing.parse_number),
    **dict.fromkeys(DATE_FIELDS, parsing.parse_timestamp),
    **dict.fromkeys(FLAG_FIELDS, parsing.parse_flag),
}


@cache
def text(field: str) -> Column:
    """Return the field's trimmed text, or null if it is missing."""
    return col(f"text_{field}")


@cache
def parsed(field: str) -> Column:
    """Return the field's typed value, or null if it is missing or cannot be parsed."""
    return col(f"parsed_{field}")


@cache
def _parse(field: str) -> Column:
    return _PARSERS[field](text(field))


def with_parsed_values(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the columns that `text` and `parsed` reference for `fields`. Missing input columns are treated as null."""
    missing_columns = {
        field: lit(None).cast("string")
        for field in set(fields).difference(raw_df.columns)
    }
    return (
        raw_df.withColumns(missing_columns)
        .withColumns(
            {f"text_{field}": parsing.trimmed_field(field) for field in fields}
        )
        .withColumns(
            {f"parsed_{field}": _parse(field) for field in fields if field in _PARSERS}
        )
    )


@cache
def cleaned(field: str) -> Column:
    """Return the field's cleaned value, before outlier clipping."""
    if field == RESOLVED:
        return when(~breaks("reversed_dates", field), parsed(field))
    if field in STANDARDIZED_FIELDS:
        return parsing.standardize_category(text(field), field)
    return parsed(field) if field in _PARSERS else text(field)


@cache
def breaks(rule: str, field: str) -> Column:
    """Check whether the field violates the given rule from `VALUE_RULES`. The result is never null."""
    match rule:
        case "type_mismatch" | "bad_date":
            return text(field).isNotNull() & parsed(field).isNull()
        case "reversed_dates":
            return coalesce(parsed(field) < parsed(CREATED), lit(False))
        case "invalid_email":
            return parsed(field).isNull()
        case "boolean_recoded":
            return coalesce(~lower(text(field)).isin("yes", "no"), lit(False))
        case "invalid_category":
            return (
                text(field).isNotNull()
                & parsing.parse_category(text(field), field).isNull()
            )
    raise ValueError(f"Unknown rule {rule}")


def fields_violating(rule: str) -> Column:
    """Return the names of the row's fields that violate `rule`, in schema order."""
    return matching_condition_names(
        {field: breaks(rule, field) for field in VALUE_RULES[rule]}
    )
