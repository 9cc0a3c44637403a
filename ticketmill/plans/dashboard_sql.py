"""DuckDB SQL equivalents of the dashboard jobs."""

from ticketmill.operators.dashboard import BANDED_FEATURES, FILTER_COLUMNS
from ticketmill.plans.sql_terms import (
    RESOLUTION_HOURS,
    join_fragments,
    finite,
    label_nulls,
)
from ticketmill.plans.warehouse_sql import ENGINEER_FEATURES

_TICKETS_CTE = f"""
    labelled AS (
        SELECT * REPLACE ({join_fragments((*FILTER_COLUMNS, "channel"), lambda column: f"{label_nulls(column)} AS {column}")})
        FROM ticket_history
    )"""
_BREACH_RATE = "count(*) FILTER (sla_breached = 'Yes') / count(*) AS breach_rate"
_AVG_SATISFACTION = f"avg({finite('customer_satisfaction_score')}) AS avg_satisfaction"
_GROUPED_FILTER_NAMES = join_fragments(
    FILTER_COLUMNS, lambda column: f"if(grouping({column}) = 0, '{column}', NULL)"
)
_FILTER_VALUES = join_fragments(
    FILTER_COLUMNS, lambda column: f"coalesce({column}, '(all)') AS {column}"
)


def _band_breakdown_sql(feature: str) -> str:
    return f"""
        SELECT '{feature}' AS feature, {label_nulls(feature)} AS band, count(*) AS tickets,
            count(*) / (SELECT count(*) FROM ticket_history) AS ticket_share, {_BREACH_RATE}, {_AVG_SATISFACTION}
        FROM features GROUP BY band"""


DASHBOARD_OVERVIEW = f"""
    WITH {_TICKETS_CTE}
    SELECT coalesce(nullif(concat_ws('+', {_GROUPED_FILTER_NAMES}), ''), 'total') AS grouped_by, {_FILTER_VALUES},
        count(*) AS tickets, count(*) FILTER (status IN ('Closed', 'Resolved')) AS resolved,
        count(*) FILTER (sla_breached = 'Yes') AS breached, count(*) FILTER (escalated = 'Yes') AS escalated,
        {_AVG_SATISFACTION}, avg({finite("resolution_time_hours")}) AS avg_resolution_hours
    FROM labelled GROUP BY CUBE (category, priority, region) HAVING count(*) > 0
"""

DASHBOARD_MONTHLY_TREND = f"""
    WITH {_TICKETS_CTE},
    months AS (
        SELECT date_trunc('month', ticket_created_date)::DATE AS month_start, category, count(*) AS tickets,
            count(*) FILTER (priority IN ('High', 'Urgent')) AS high_priority,
            count(*) FILTER (isodow(ticket_created_date) >= 6) AS weekend_tickets, {_BREACH_RATE}
        FROM labelled WHERE ticket_created_date IS NOT NULL GROUP BY ALL
    )
    SELECT months.*, months.tickets - coalesce(earlier.tickets, 0) AS monthly_change,
        (sum(months.tickets) OVER (PARTITION BY months.category ORDER BY months.month_start))::BIGINT
            AS tickets_to_date
    FROM months LEFT JOIN months earlier
        ON earlier.category = months.category AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
"""

DASHBOARD_BAND_BREAKDOWN = f"WITH features AS ({ENGINEER_FEATURES}) {join_fragments(BANDED_FEATURES, _band_breakdown_sql, ' UNION ALL ')}"

DASHBOARD_TIME_PERCENTILES = f"""
    WITH {_TICKETS_CTE},
    durations AS (
        UNPIVOT (SELECT *, {RESOLUTION_HOURS} AS resolution_hours_calculated FROM labelled)
        ON first_response_time_hours, resolution_time_hours, resolution_hours_calculated INTO NAME measure VALUE x
    )
    SELECT priority, channel, measure, count(*) AS n,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99
    FROM durations WHERE isfinite(x) GROUP BY ALL
"""

DASHBOARD_DAILY_BACKLOG = f"""
    WITH {_TICKETS_CTE},
    changes AS (
        SELECT priority, ticket_created_date::DATE AS day, 1 AS change
        FROM labelled WHERE ticket_created_date IS NOT NULL
        UNION ALL
        SELECT priority, ticket_resolved_date::DATE, -1 FROM labelled WHERE ticket_resolved_date >= ticket_created_date
    )
    SELECT priority, day, count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS resolved,
        (sum(sum(change)) OVER (PARTITION BY priority ORDER BY day))::BIGINT AS backlog
    FROM changes GROUP BY priority, day
"""
