"""DuckDB SQL equivalents of the feature and warehouse jobs."""

from itertools import pairwise

from ticketmill.plans.cleaning_sql import CLEANING_CTES
from ticketmill.plans.sql_terms import RESOLUTION_HOURS, join_fragments
from ticketmill.plans.warehouse import SOURCE_TABLES
from ticketmill.rules import BANDINGS
from ticketmill.schema import (
    DATE_FIELDS,
    FLAG_FIELDS,
    HOUR_FIELDS,
    NUMERIC_FIELDS,
    TICKET_FIELDS,
)


def _band_expr(name: str) -> str:
    source, edges, labels, include_lowest = BANDINGS[name]
    cases = [
        f"WHEN {source} > {low} AND {source} <= {high} THEN '{label}'"
        for (low, high), label in zip(pairwise(edges), labels, strict=True)
    ]
    if include_lowest:
        cases.append(f"WHEN {source} = {edges[0]} THEN '{labels[0]}'")
    return f"CASE {' '.join(cases)} END AS {name}"


def features_sql(source: str) -> str:
    """Build a query that adds the derived feature columns to the cleaned tickets in `source`."""
    return f"""
        SELECT *, floor({RESOLUTION_HOURS} / 24)::BIGINT AS resolution_days,
            {RESOLUTION_HOURS} AS resolution_hours_calculated,
            monthname(ticket_created_date) AS created_month, year(ticket_created_date)::INT AS created_year,
            dayname(ticket_created_date) AS created_day,
            if(isodow(ticket_created_date) >= 6, 'Yes', 'No') AS weekend_ticket,
            {join_fragments(BANDINGS, _band_expr)},
            if(priority IN ('High', 'Urgent'), 1, 0) AS high_priority,
            if(sla_breached = 'Yes', 'Breached', 'Within SLA') AS sla_status,
            if(status IN ('Closed', 'Resolved'), 'Resolved', 'Pending') AS ticket_status,
            if(customer_satisfaction_score >= 4 AND NOT isnan(customer_satisfaction_score),
                'Good', 'Needs Improvement') AS resolution_efficiency
        FROM {source}"""


def _to_decimal(field: str) -> str:
    return f"TRY_CAST({field}::VARCHAR AS DECIMAL(38, 9))"


def _cast_to_warehouse_type(field: str) -> str:
    if field in HOUR_FIELDS:
        return f"if(abs({_to_decimal(field)}) < 99999999.995, {_to_decimal(field)}, NULL)::DECIMAL(10, 2)"
    if field in NUMERIC_FIELDS:
        return f"TRY_CAST(round({_to_decimal(field)}) AS INT)"
    if field in FLAG_FIELDS:
        return f"CASE {field} WHEN 'Yes' THEN true WHEN 'No' THEN false END"
    return f"{field}::DATE" if field in DATE_FIELDS else field


def _warehouse_rows_sql(source: str) -> str:
    columns = join_fragments(
        TICKET_FIELDS, lambda field: f"{_cast_to_warehouse_type(field)} AS {field}"
    )
    return f"SELECT {columns} FROM {source}"


def _conversion_problems_sql(field: str) -> str:
    problem_expr = f"if({field} NOT IN ('Yes', 'No'), 'not_boolean', NULL)"
    if field in NUMERIC_FIELDS:
        problem_expr = f"""
            CASE WHEN NOT isfinite({field}) THEN 'not_finite' WHEN {_cast_to_warehouse_type(field)} IS NULL THEN 'overflow'
                WHEN {_cast_to_warehouse_type(field)} <> {_to_decimal(field)} THEN 'fraction' END"""
    return f"""
        SELECT '{field}' AS column_name, {problem_expr} AS problem, count(*) AS bad_values,
            min(ticket_id) AS first_ticket_id
        FROM ticket_history WHERE {field} IS NOT NULL AND problem IS NOT NULL GROUP BY problem"""


def _column_inventory_sql(table: str) -> str:
    return f"""
        SELECT table_name, ordinal_position::INT AS ordinal_position, column_name,
            CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'FLOAT[]' THEN 'array<float>' ELSE lower(data_type) END AS data_type,
            (SELECT count(*) FROM {table}) AS row_count, non_null
        FROM information_schema.columns
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
            USING (column_name)
        WHERE table_name = '{table}'"""


def _upsert_impact_sql(field: str) -> str:
    old, new = f"stored.{field}", f"batch.{field}"
    return f"""
        SELECT '{field}' AS column_name, {TICKET_FIELDS.index(field) + 1} AS ordinal_position,
            replace(replace(lower(typeof(min({old}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
            (SELECT count({field}) FROM stored) AS non_null,
            count(*) FILTER ({old} IS NOT DISTINCT FROM {new}) AS unchanged,
            count({new}) FILTER ({old} IS NULL) AS filled, count({old}) FILTER ({new} IS NULL) AS emptied,
            count(*) FILTER ({old} <> {new}) AS changed
        FROM stored JOIN batch ON stored.ticket_id = batch.ticket_id"""


ENGINEER_FEATURES = features_sql("ticket_history")

LOAD_WAREHOUSE = _warehouse_rows_sql("ticket_history")

PREVIEW_TICKETS = _warehouse_rows_sql(
    "(SELECT * FROM ticket_history ORDER BY ticket_created_date DESC NULLS LAST, ticket_id DESC LIMIT 5)"
)

WAREHOUSE_LOAD_CHECK = join_fragments(
    (*NUMERIC_FIELDS, *FLAG_FIELDS), _conversion_problems_sql, " UNION ALL "
)

INSPECT_WAREHOUSE = join_fragments(SOURCE_TABLES, _column_inventory_sql, " UNION ALL ")

REFRESH_ALL_TABLES = f"""
    WITH {CLEANING_CTES}, features AS ({features_sql("cleaned")}), loaded AS ({_warehouse_rows_sql("cleaned")})
    SELECT coalesce(strftime(features.ticket_created_date, '%Y-%m'), 'none') AS created_month,
        count(*) AS feature_rows, count(*) FILTER (high_priority = 1) AS high_priority_tickets,
        count(*) FILTER (ticket_status = 'Resolved') AS resolved_tickets,
        count(*) FILTER (resolution_speed = 'Slow') AS slow_tickets,
        count(*) AS warehouse_rows, count(*) FILTER (loaded.sla_breached) AS breached_tickets,
        sum(loaded.resolution_time_hours)::DECIMAL(20, 2) AS resolution_hours
    FROM features JOIN loaded USING (ticket_id) GROUP BY 1
"""

APPEND_NEW_TICKETS = f"""
    WITH {CLEANING_CTES}
    SELECT *, 'history' AS origin FROM ticket_history
    UNION ALL SELECT *, 'added' FROM cleaned ANTI JOIN ticket_history USING (ticket_id)
"""

UPSERT_TICKETS = f"""
    WITH {CLEANING_CTES}, batch AS ({_warehouse_rows_sql("cleaned")}), stored AS ({LOAD_WAREHOUSE})
    SELECT *, if(ticket_id IN (SELECT ticket_id FROM stored), 'updated', 'inserted') AS action FROM batch
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN batch USING (ticket_id)
"""

AUDIT_LOADED_WAREHOUSE = f"""
    WITH {CLEANING_CTES}, batch AS MATERIALIZED ({_warehouse_rows_sql("cleaned")}), stored AS MATERIALIZED ({LOAD_WAREHOUSE})
    {join_fragments(TICKET_FIELDS, _upsert_impact_sql, " UNION ALL ")}
"""
