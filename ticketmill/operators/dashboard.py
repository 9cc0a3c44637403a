"""Aggregations for the ticket dashboard. Window functions run on pre-aggregated totals, never on ticket rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    grouping,
    isnotnull,
    lit,
    month,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from ticketmill.functions.literals import fill_null_label
from ticketmill.functions.numbers import finite_or_null, hours_between
from ticketmill.operators.features import (
    is_breached,
    is_from_weekend,
    is_high_priority,
    is_resolved,
    with_features,
)
from ticketmill.operators.quantiles import (
    compute_exact_quantiles,
    unpivot_finite_values,
)
from ticketmill.rules import BANDINGS
from ticketmill.schema import CREATED, HOUR_FIELDS, RESOLVED

FILTER_COLUMNS = ("category", "priority", "region")
BANDED_FEATURES = (*BANDINGS, "created_day", "weekend_ticket")


def _fill_null_labels(tickets: DataFrame, *columns: str) -> DataFrame:
    return tickets.withColumns({column: fill_null_label(column) for column in columns})


def _breach_rate() -> Column:
    return (count_if(is_breached()) / F.count("*")).alias("breach_rate")


def _average_satisfaction() -> Column:
    return avg(finite_or_null("customer_satisfaction_score")).alias("avg_satisfaction")


def build_overview(tickets: DataFrame) -> DataFrame:
    """Compute totals for every filter combination. Tickets are pre-aggregated at the finest grain before the cube."""
    count_metrics = {
        "tickets": F.count("*"),
        "resolved": count_if(is_resolved()),
        "breached": count_if(is_breached()),
        "escalated": count_if(col("escalated") == "Yes"),
    }
    mean_metrics = {
        "avg_satisfaction": "customer_satisfaction_score",
        "avg_resolution_hours": "resolution_time_hours",
    }
    pre_aggregated = (
        _fill_null_labels(tickets, *FILTER_COLUMNS)
        .groupBy(*FILTER_COLUMNS)
        .agg(
            *[count.alias(name) for name, count in count_metrics.items()],
            *[
                F.sum(finite_or_null(column)).alias(f"{name}_sum")
                for name, column in mean_metrics.items()
            ],
            *[
                F.count(finite_or_null(column)).alias(f"{name}_count")
                for name, column in mean_metrics.items()
            ],
        )
    )
    grouped_by = concat_ws(
        "+", *[when(grouping(column) == 0, column) for column in FILTER_COLUMNS]
    )
    totals = pre_aggregated.cube(*FILTER_COLUMNS).agg(
        when(grouped_by == "", "total").otherwise(grouped_by).alias("grouped_by"),
        *[F.sum(name).alias(name) for name in count_metrics],
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in mean_metrics
        ],
    )
    dimension_cols = [
        coalesce(column, lit("(all)")).alias(column) for column in FILTER_COLUMNS
    ]
    return totals.select("grouped_by", *dimension_cols, *count_metrics, *mean_metrics)


def compute_monthly_trend(tickets: DataFrame) -> DataFrame:
    """Compute volume, high-priority count and SLA breach rate per category and month, with month-over-month change."""
    monthly_totals = (
        _fill_null_labels(tickets.where(isnotnull(CREATED)), "category")
        .groupBy(trunc(CREATED, "month").alias("month_start"), "category")
        .agg(
            F.count("*").alias("tickets"),
            count_if(is_high_priority()).alias("high_priority"),
            count_if(is_from_weekend()).alias("weekend_tickets"),
            _breach_rate(),
        )
    )
    month_window = Window.partitionBy("category").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    prev_month_tickets = zeroifnull(
        F.sum("tickets").over(month_window.rangeBetween(-1, -1))
    )
    return monthly_totals.withColumns(
        {
            "monthly_change": col("tickets") - prev_month_tickets,
            "tickets_to_date": F.sum("tickets").over(month_window),
        }
    )


def compute_band_breakdown(tickets: DataFrame) -> DataFrame:
    """Compute ticket share, SLA breach rate and average satisfaction per band of each engineered feature."""
    band_stats = (
        with_features(tickets)
        .unpivot(
            ["sla_breached", "customer_satisfaction_score"],
            list(BANDED_FEATURES),
            "feature",
            "band",
        )
        .groupBy("feature", fill_null_label("band").alias("band"))
        .agg(F.count("*").alias("tickets"), _breach_rate(), _average_satisfaction())
    )
    share = col("tickets") / F.sum("tickets").over(Window.partitionBy("feature"))
    return band_stats.select(
        "feature",
        "band",
        "tickets",
        share.alias("ticket_share"),
        "breach_rate",
        "avg_satisfaction",
    )


def compute_duration_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of each duration, per priority and channel."""
    segment_cols = ["priority", "channel"]
    enriched = _fill_null_labels(tickets, *segment_cols).withColumn(
        "resolution_hours_calculated", hours_between(CREATED, RESOLVED)
    )
    durations = unpivot_finite_values(
        enriched, [*HOUR_FIELDS, "resolution_hours_calculated"], segment_cols
    )
    return compute_exact_quantiles(
        durations.withColumnRenamed("column_name", "measure"),
        [*segment_cols, "measure"],
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def compute_daily_backlog(tickets: DataFrame) -> DataFrame:
    """Compute opened and resolved ticket counts and the running backlog per priority and day."""
    ticket_dates = tickets.where(isnotnull(CREATED)).select(
        fill_null_label("priority").alias("priority"),
        col(CREATED).cast("date").alias("opened"),
        when(col(RESOLVED) >= col(CREATED), col(RESOLVED).cast("date")).alias(
            "resolved"
        ),
    )
    events = ["opened", "resolved"]
    return (
        ticket_dates.unpivot("priority", events, "event", "day")
        .where("day IS NOT NULL")
        .groupBy("priority", "day")
        .agg(*[count_if(col("event") == event).alias(event) for event in events])
        .withColumn(
            "backlog",
            F.sum(expr("opened - resolved")).over(
                Window.partitionBy("priority").orderBy("day")
            ),
        )
    )
