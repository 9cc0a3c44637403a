"""Ticket ID validation, deduplication and duplicate analysis for raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from ticketmill.functions.literals import matching_condition_names
from ticketmill.functions.parsing import missing_to_null
from ticketmill.operators.joins import broadcast_if_small, with_group_minimum
from ticketmill.operators.ranking import first_per_key
from ticketmill.operators.values import text, with_parsed_values
from ticketmill.schema import KEY, TICKET_FIELDS, require_columns
from ticketmill.workspace import checkpoint

PARSED_ID = f"parsed_{KEY}"
_NON_KEY_FIELDS = TICKET_FIELDS[1:]


def with_parsed_id(raw_df: DataFrame) -> DataFrame:
    """Add the `PARSED_ID` column, which is null for missing or invalid IDs. The raw ID column is unchanged."""
    require_columns(raw_df, [KEY])
    return with_parsed_values(raw_df, [KEY])


def id_violation() -> Column:
    """Return "null_id", "invalid_id", or null for a valid ID. Requires the columns from `with_parsed_id`."""
    return when(text(KEY).isNull(), "null_id").when(isnull(PARSED_ID), "invalid_id")


def deduplicate_by_id(
    raw_df: DataFrame, order_by: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return the first raw row for each valid ID, according to `order_by`."""
    return first_per_key(
        with_parsed_id(raw_df).where(isnotnull(PARSED_ID)), [PARSED_ID], order_by
    )


def classify_rows_by_id(raw_df: DataFrame) -> DataFrame:
    """Label each raw row as kept or with its drop reason, and add the row number retained for its ID."""
    ids_df = with_parsed_id(raw_df).select(
        "row_no",
        col(KEY).alias("raw_id"),
        id_violation().alias("fault"),
        col(PARSED_ID).alias(KEY),
    )
    dedup_status = when(col("row_no") == col("kept_row_no"), "kept").otherwise(
        "duplicate"
    )
    return with_group_minimum(
        ids_df, KEY, "row_no", "kept_row_no", unique_column="row_no"
    ).select(
        "row_no",
        coalesce("fault", dedup_status).alias("verdict"),
        KEY,
        "kept_row_no",
        "raw_id",
    )


def find_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Count the distinct ticket versions and list the conflicting fields for each duplicated ID.

    Duplicates are detected using only the ID column, so only their rows need a full comparison.
    """
    valid_df = (
        with_parsed_id(raw_df)
        .where(isnotnull(PARSED_ID))
        .select(
            col(PARSED_ID).alias(KEY),
            "row_no",
            *[missing_to_null(field).alias(field) for field in _NON_KEY_FIELDS],
        )
    )
    duplicate_ids_df = checkpoint(
        valid_df.groupBy(KEY).count().where("count > 1").select(KEY)
    )
    versions_df = (
        valid_df.join(broadcast_if_small(duplicate_ids_df), KEY, "left_semi")
        .groupBy(*TICKET_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
        )
    )

    def has_conflict(field: str) -> Column:
        value = coalesce(field, lit(""))
        return F.min(value) != F.max(value)

    return versions_df.groupBy(KEY).agg(
        F.sum("copies").alias("copies"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
        count("*").alias("versions"),
        matching_condition_names(
            {field: has_conflict(field) for field in _NON_KEY_FIELDS}
        ).alias("differing_fields"),
    )


def deduplicate_identical_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate on all ticket fields, returning each group's first `row_no` and row count."""
    return (
        raw_df.groupBy(
            *[missing_to_null(field).alias(field) for field in TICKET_FIELDS]
        )
        .agg(F.min("row_no").alias("row_no"), count("*").alias("copies"))
        .select("row_no", "copies", *TICKET_FIELDS)
    )
