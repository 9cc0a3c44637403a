"""Read-only data quality audits of the ticket tables."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import profiling
from ticketmill.operators.cleaning import select_deduplicated_values
from ticketmill.operators.customers import get_prior_ticket_stats
from ticketmill.schema import CREATED, EMAIL
from ticketmill.sources.tables import read_table, repartition_for_parallelism


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an export in one row: missing rate, retention and the eight fields with the most missing values."""
    return profiling.summarize_quality(read_table(spark, data_dir, "tickets_raw"))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw fields by missing count, distinguishing nulls from empty strings and placeholders such as N/A."""
    return profiling.missing_values(read_table(spark, data_dir, "tickets_raw"))


def field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw string field's data type and count its values by type to reveal mismatches."""
    return profiling.profile_value_types(
        repartition_for_parallelism(
            read_table(spark, data_dir, "tickets_raw"), "row_no"
        )
    )


def allow_list_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values outside the controlled vocabularies, as candidates for new synonyms."""
    return profiling.find_disallowed_values(read_table(spark, data_dir, "tickets_raw"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per ticket history column, and flag the columns that can be dummy-encoded."""
    return profiling.count_distinct_values(
        read_table(spark, data_dir, "ticket_history")
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per raw field and arrival month, to detect identifiers and drift cheaply."""
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "tickets_raw")
    )


def recount_previous_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new ticket's reported number of previous tickets with the number on record."""
    new_tickets_df = select_deduplicated_values(
        read_table(spark, data_dir, "tickets_raw"), (EMAIL, CREATED, "previous_tickets")
    )
    return get_prior_ticket_stats(
        new_tickets_df, read_table(spark, data_dir, "ticket_history")
    )


JOBS = (
    quality_summary,
    missing_value_audit,
    field_type_profile,
    allow_list_violations,
    column_profile,
    column_profile_approx,
    recount_previous_tickets,
)
