"""DuckDB SQL equivalents of the audit jobs."""

from ticketmill import rules
from ticketmill.plans.cleaning_sql import parsed_rows_ctes
from ticketmill.plans.sql_terms import (
    as_number,
    as_timestamp,
    join_fragments,
    missing,
    quote_literals,
    text,
    trimmed,
)
from ticketmill.schema import DATE_FIELDS, KEY, NUMERIC_FIELDS, TICKET_FIELDS


def _missing_counts_sql(field: str) -> str:
    return f"""
        SELECT '{field}' AS column_name, {TICKET_FIELDS.index(field)} AS place, count(*) AS rows_read,
            count(*) - count({field}) AS null_values, count(*) FILTER ({missing(field)}) AS missing_values
        FROM tickets_raw"""


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Return a SQL expression that divides two integers and rounds half to even."""
    quotient = f"(({numerator}) // ({denominator}))"
    return f"({quotient} + (2 * (({numerator}) % ({denominator})) + {quotient} % 2 > {denominator})::INT)"


def _type_counts_sql(field: str) -> str:
    value_types = ("missing", "integer", "decimal", "date", "text")
    counts = join_fragments(
        value_types,
        lambda dtype: f"count(*) FILTER (kind = '{dtype}') AS {dtype}_values",
    )
    return f"""
        SELECT '{field}' AS column_name, {counts} FROM (
            SELECT CASE WHEN t IS NULL THEN 'missing' WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'integer'
                WHEN {as_number("t")} IS NOT NULL THEN 'decimal'
                WHEN {as_timestamp("t")} IS NOT NULL THEN 'date' ELSE 'text' END AS kind
            FROM (SELECT {text(field)} AS t FROM tickets_raw)
        )"""


def _disallowed_values_sql(field: str) -> str:
    return f"""
        SELECT '{field}' AS column_name, lower({text(field)}) AS value, count(*) AS occurrences,
            min(row_no) AS first_row_no
        FROM tickets_raw WHERE value NOT IN ({quote_literals(rules.get_spelling_map(field))}) GROUP BY value"""


def _column_profile_sql(field: str) -> str:
    value_expr = (
        f"if(isnan({field}), NULL, {field})" if field in NUMERIC_FIELDS else field
    )
    return f"""
        SELECT '{field}' AS column_name, {field not in (KEY, *NUMERIC_FIELDS, *DATE_FIELDS)} AS is_text,
            count(*) - count({value_expr}) AS null_values, count(DISTINCT {value_expr}) AS distinct_values,
            is_text AND distinct_values < 100 AS encodable
        FROM ticket_history"""


_MISSING_COUNTS_CTE = f"""
    gaps AS (
        SELECT *, row_number() OVER (ORDER BY missing_values DESC, place)::INT AS missing_rank
        FROM ({join_fragments(TICKET_FIELDS, _missing_counts_sql, " UNION ALL ")})
    )"""

MISSING_VALUE_AUDIT = f"""
    WITH {_MISSING_COUNTS_CTE}
    SELECT column_name, null_values, missing_values, missing_values / greatest(rows_read, 1) AS missing_share,
        missing_rank
    FROM gaps
"""

QUALITY_SUMMARY = f"""
    WITH {parsed_rows_ctes()}, {_MISSING_COUNTS_CTE},
    totals AS (
        SELECT max(rows_read) AS rows_read, sum(missing_values)::BIGINT AS missing_cells,
            (SELECT count(*) FROM kept) AS rows_retained,
            list(column_name ORDER BY missing_rank) FILTER (missing_rank <= 8 AND missing_values > 0) AS emptiest
        FROM gaps
    )
    SELECT rows_read, 30 AS total_columns, missing_cells,
        {_divide_half_even("100000 * missing_cells", "30 * greatest(rows_read, 1)")} / 1000 AS missing_pct,
        rows_retained, {_divide_half_even("10000 * rows_retained", "nullif(rows_read, 0)")} / 100 AS retention_pct,
        coalesce(emptiest, []) AS top_missing
    FROM totals
"""

FIELD_TYPE_PROFILE = f"""
    SELECT *,
        CASE greatest(integer_values, decimal_values, date_values, text_values) WHEN 0 THEN NULL
            WHEN text_values THEN 'text' WHEN date_values THEN 'date' WHEN decimal_values THEN 'decimal'
            ELSE 'integer' END AS main_type
    FROM ({join_fragments(TICKET_FIELDS, _type_counts_sql, " UNION ALL ")})
"""

ALLOW_LIST_VIOLATIONS = join_fragments(
    rules.ALLOWED_VALUES, _disallowed_values_sql, " UNION ALL "
)

COLUMN_PROFILE = join_fragments(TICKET_FIELDS, _column_profile_sql, " UNION ALL ")

RECOUNT_PREVIOUS_TICKETS = f"""
    WITH {parsed_rows_ctes()},
    fresh AS (
        SELECT v_ticket_id AS ticket_id, lower(v_customer_email) AS customer, v_ticket_created_date AS created,
            v_previous_tickets AS stated_previous
        FROM kept WHERE v_customer_email IS NOT NULL AND v_ticket_created_date IS NOT NULL
    ),
    on_record AS (
        SELECT customer, created FROM fresh
        UNION ALL
        SELECT lower({trimmed("customer_email")}), ticket_created_date
        FROM ticket_history ANTI JOIN fresh USING (ticket_id)
    )
    SELECT ticket_id, fresh.customer, stated_previous, count(earlier.created) AS earlier_tickets,
        (epoch_us(fresh.created) - epoch_us(max(earlier.created))) / 3600e6 AS hours_since_last
    FROM fresh LEFT JOIN on_record earlier ON earlier.customer = fresh.customer AND earlier.created < fresh.created
    GROUP BY ticket_id, fresh.customer, stated_previous, fresh.created
"""
