"""Ticket schema and column groups."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ticketmill.errors import SchemaError

KEY = "ticket_id"
EMAIL = "customer_email"
TEXT = "issue_description"
CREATED = "ticket_created_date"
RESOLVED = "ticket_resolved_date"
TARGETS = ("category", "priority")

# The columns of a ticket export, in their standard order.
TICKET_FIELDS = (
    "ticket_id",
    "customer_name",
    "customer_email",
    "product",
    "category",
    "issue_description",
    "resolution_notes",
    "priority",
    "status",
    "channel",
    "region",
    "customer_age",
    "customer_gender",
    "subscription_type",
    "customer_tenure_months",
    "previous_tickets",
    "customer_satisfaction_score",
    "first_response_time_hours",
    "resolution_time_hours",
    "ticket_created_date",
    "ticket_resolved_date",
    "escalated",
    "sla_breached",
    "operating_system",
    "browser",
    "payment_method",
    "language",
    "preferred_contact_time",
    "issue_complexity_score",
    "customer_segment",
)
NUMERIC_FIELDS = (
    "customer_age",
    "customer_tenure_months",
    "previous_tickets",
    "customer_satisfaction_score",
    "first_response_time_hours",
    "resolution_time_hours",
    "issue_complexity_score",
)
HOUR_FIELDS = ("first_response_time_hours", "resolution_time_hours")
DATE_FIELDS = (CREATED, RESOLVED)
FLAG_FIELDS = ("escalated", "sla_breached")
CATEGORICAL_FIELDS = (
    "product",
    "status",
    "channel",
    "region",
    "customer_gender",
    "subscription_type",
    "escalated",
    "sla_breached",
    "operating_system",
    "browser",
    "payment_method",
    "language",
    "preferred_contact_time",
    "customer_segment",
)

# Columns known only after a ticket is handled (data leakage), and columns that only identify it.
# Models that triage incoming tickets must not use either group as features.
OUTCOME_FIELDS = (
    "resolution_notes",
    "status",
    "resolution_time_hours",
    "ticket_resolved_date",
    "escalated",
    "sla_breached",
    "customer_satisfaction_score",
    "first_response_time_hours",
)
IDENTIFIER_FIELDS = ("customer_name", "customer_email", "ticket_created_date")


def _cleaned_type(field: str) -> str:
    if field == KEY:
        return "bigint"
    if field in NUMERIC_FIELDS:
        return "double"
    return "timestamp_ntz" if field in DATE_FIELDS else "string"


CLEANED_SCHEMA = ", ".join(f"{field} {_cleaned_type(field)}" for field in TICKET_FIELDS)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a SchemaError listing any `required` columns that are missing from `df`."""
    available = df.columns
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(
            f"The input lacks {', '.join(missing)}; its columns are {', '.join(available)}"
        )
