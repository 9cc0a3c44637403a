"""Cleaning jobs for the raw ticket table, covering the full pipeline and individual rules."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, when

from ticketmill.functions.literals import create_local_df
from ticketmill.operators import chunks, identity, outliers
from ticketmill.operators.cleaning import CleaningRun, select_deduplicated_values
from ticketmill.operators.report import COUNTER_SCHEMA, QualityReport
from ticketmill.operators.values import (
    breaks,
    cleaned,
    fields_violating,
    text,
    with_parsed_values,
)
from ticketmill.rules import CHUNK_ROWS, STANDARDIZED_FIELDS
from ticketmill.schema import DATE_FIELDS, EMAIL, FLAG_FIELDS, NUMERIC_FIELDS, RESOLVED
from ticketmill.sources import files
from ticketmill.sources.tables import (
    read_table,
    repartition_for_parallelism,
    write_table,
)
from ticketmill.workspace import checkpoint, concurrently, resolve_output_dir

logger = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets_raw")


def save_report_text(spark: SparkSession, content: str, folder: str, name: str) -> None:
    """Write a report to a timestamped file and log it."""
    path = f"{folder}/reports/{name}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}.txt"
    files.write_file(spark, path, content.encode())
    logger.info("Saved to %s\n%s", path, content)


def save_report(spark: SparkSession, report: QualityReport, folder: str) -> DataFrame:
    """Write the report text to a timestamped file and its counters to a table. Return the counters."""
    save_report_text(spark, report.render(), folder, "data_quality_report")
    return write_table(
        create_local_df(spark, report.counters(), COUNTER_SCHEMA),
        folder,
        "quality_counters",
    )


def clean_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the cleaned ticket table and save the run's data quality report.

    Tickets are deduplicated by ID, keeping the earliest row. Rows are dropped only for a missing, invalid
    or duplicate ID. Invalid emails, dates, flags and numbers become null, categories are standardized
    and outliers are clipped.
    """
    folder = resolve_output_dir(spark, output_dir)
    run = CleaningRun(_raw(spark, data_dir))
    write_tickets = partial(write_table, run.tickets(), folder, "tickets_clean")
    tickets_df, _ = concurrently(
        spark, write_tickets, lambda: save_report(spark, run.report(), folder)
    )
    return tickets_df


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the data quality report without writing the cleaned table."""
    return save_report(
        spark,
        CleaningRun(_raw(spark, data_dir)).report(),
        resolve_output_dir(spark, output_dir),
    )


def rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality report's audit trail: every removed row and repaired value, with its raw text."""
    return write_table(
        CleaningRun(_raw(spark, data_dir)).violations(), output_dir, "rule_violations"
    )


def ticket_id_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw row as kept, duplicate, missing ID or invalid ID."""
    return identity.classify_rows_by_id(_raw(spark, data_dir)).drop("raw_id")


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and their conflicting fields to show what deduplication discards."""
    return identity.find_duplicate_conflicts(_raw(spark, data_dir))


def drop_identical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows that match on every ticket field, so no information is lost."""
    return identity.deduplicate_identical_rows(_raw(spark, data_dir))


def chunk_progress(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Report rows read, removed and retained per chunk to locate data quality issues in an export."""
    return chunks.summarize_progress_by_chunk(_raw(spark, data_dir), chunk_rows)


def _apply_cleaning_rule(
    raw_df: DataFrame, fields: tuple[str, ...], **audit_columns
) -> DataFrame:
    """Return the row number, cleaned `fields` and audit columns for each raw row."""
    return with_parsed_values(
        repartition_for_parallelism(raw_df, "row_no"), fields
    ).select(
        "row_no",
        *[cleaned(field).alias(field) for field in fields],
        *[column.alias(name) for name, column in audit_columns.items()],
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's numeric fields without clipping, and list those with type mismatches."""
    return _apply_cleaning_rule(
        _raw(spark, data_dir),
        NUMERIC_FIELDS,
        mismatched_fields=fields_violating("type_mismatch"),
    )


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's dates. A resolution date before the creation date is invalid and becomes null."""
    return _apply_cleaning_rule(
        _raw(spark, data_dir),
        DATE_FIELDS,
        unparsable_dates=size(fields_violating("bad_date")),
        corrected=breaks("reversed_dates", RESOLVED),
    )


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw row's email syntax, setting invalid addresses to null without dropping the row."""
    email_status = when(text(EMAIL).isNull(), "missing").when(
        breaks("invalid_email", EMAIL), "malformed"
    )
    return _apply_cleaning_rule(
        _raw(spark, data_dir), (EMAIL,), verdict=email_status.otherwise("valid")
    )


def standardize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both flags in each raw row to Yes, No or null, and mark the recoded values."""
    recoded_columns = {
        f"{field}_recoded": breaks("boolean_recoded", field) for field in FLAG_FIELDS
    }
    return _apply_cleaning_rule(_raw(spark, data_dir), FLAG_FIELDS, **recoded_columns)


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's categories to their canonical spelling, and list the fields with unknown values."""
    return _apply_cleaning_rule(
        _raw(spark, data_dir),
        STANDARDIZED_FIELDS,
        invalid_fields=fields_violating("invalid_category"),
    )


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and clipping bounds used in cleaning, with outlier counts."""
    return outliers.compute_fences_with_outlier_counts(
        checkpoint(select_deduplicated_values(_raw(spark, data_dir), NUMERIC_FIELDS))
    )


def outlier_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clipping bounds from approximate quantiles, with a relative rank error of at most 0.0001."""
    return outliers.compute_approximate_fences(
        select_deduplicated_values(_raw(spark, data_dir), NUMERIC_FIELDS)
    )


def clip_outliers_by_chunk(
    spark: SparkSession, data_dir: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Clip each ticket's numeric fields to per-chunk bounds to account for drift within an export."""
    return chunks.clip_numbers_by_chunk(_raw(spark, data_dir), chunk_rows)


JOBS = (
    clean_tickets,
    quality_report,
    rule_violations,
    ticket_id_verdicts,
    duplicate_id_conflicts,
    drop_identical_rows,
    chunk_progress,
    coerce_numbers,
    repair_dates,
    validate_emails,
    standardize_flags,
    standardize_categories,
    outlier_fences,
    outlier_fences_approx,
    clip_outliers_by_chunk,
)
