"""Dashboard extracts built from the ticket history."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import dashboard
from ticketmill.sources.tables import read_table, write_table


def dashboard_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of totals by category, priority and region, so each filter combination is a lookup."""
    totals_df = dashboard.build_overview(read_table(spark, data_dir, "ticket_history"))
    return write_table(totals_df, output_dir, "dashboard_overview")


def dashboard_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket volume, high-priority count and SLA breach rate per category and month.

    Includes the month-over-month change and running total of ticket volume.
    """
    return dashboard.compute_monthly_trend(
        read_table(spark, data_dir, "ticket_history")
    )


def dashboard_band_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SLA breach rate and satisfaction across the bands of each engineered feature."""
    return dashboard.compute_band_breakdown(
        read_table(spark, data_dir, "ticket_history")
    )


def dashboard_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 response and resolution times per priority and channel."""
    return dashboard.compute_duration_percentiles(
        read_table(spark, data_dir, "ticket_history")
    )


def dashboard_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily opened, resolved and backlog ticket counts per priority."""
    return dashboard.compute_daily_backlog(
        read_table(spark, data_dir, "ticket_history")
    )


JOBS = (
    dashboard_overview,
    dashboard_monthly_trend,
    dashboard_band_breakdown,
    dashboard_time_percentiles,
    dashboard_daily_backlog,
)
